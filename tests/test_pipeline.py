"""Build, export, streaming and upsert: round trips and failure behaviour."""

from __future__ import annotations

import glob
import json
import uuid

import pytest
from pyspark.sql import functions as F

from builders import ident, obs, sources, write_sources
from compare import diff_rows
from listingpulse.operators import panel as panel_ops
from listingpulse.plans import build
from listingpulse.plans.tables import DerivedTables
from listingpulse.plans.upsert import upsert_panel
from listingpulse.sources.readers import MissingSourceError, read_sources
from listingpulse.sources.sinks import read_table
from listingpulse.streaming import ingest


@pytest.fixture()
def out(scratch) -> str:
    return f"{scratch}/out-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_build_writes_and_commits_every_table(spark, small, out):
    meta = build.build_derived_tables(spark, small, out).collect()[0]
    panel = read_table(spark, out, "listing_week_panel")
    assert meta.source_path == small
    assert meta.listing_week_rows == panel.count()
    assert meta.snapshot_weeks == panel.select("snapshot_week_id").distinct().count()
    for name in build.DERIVED_TABLE_NAMES:
        read_table(spark, out, name).count()
    week = read_table(spark, out, "week_calendar").agg(F.max("snapshot_week_id")).first()[0]
    one = read_table(spark, out, "listing_week_panel", week)
    assert one.select("snapshot_week_id").distinct().collect()[0][0] == week
    assert "PartitionFilters: [isnotnull(folder_snapshot_week_id" in one._jdf.queryExecution().executedPlan().toString()


def test_rebuild_gives_same_tables_and_failed_build_keeps_previous(spark, small, out, scratch):
    build.build_derived_tables(spark, small, out)
    first = rows(read_table(spark, out, "project_week_metrics"))
    build.build_derived_tables(spark, small, out)
    assert not diff_rows(rows(read_table(spark, out, "project_week_metrics")), first)
    with pytest.raises(MissingSourceError):
        build.build_derived_tables(spark, f"{scratch}/missing-sources", out)
    assert not diff_rows(rows(read_table(spark, out, "project_week_metrics")), first)


def test_export_counts_match_written_rows_and_keep_nulls(spark, small, out):
    manifest = build.refresh_and_export(spark, small, out).collect()[0]
    bundle = build.current_bundle(spark, out)
    for column, section in build.MANIFEST_SECTIONS.items():
        written = spark.read.json(f"{bundle}/{section}").count() if glob.glob(
            f"{bundle.replace('file:', '')}/{section}/*.json") else 0
        assert manifest[column] == written, section
    latest = read_table(spark, out, "listing_week_panel").agg(F.max("snapshot_week_id")).first()[0]
    assert manifest.latest_week == latest
    columns = set(read_table(spark, out, "district_week_metrics").columns)
    lines = [json.loads(line) for f in glob.glob(f"{bundle.replace('file:', '')}/districts/*.json") for line in open(f)]
    assert lines and all(set(line) == columns for line in lines)
    assert any(v is None for line in lines for v in line.values())


def test_stream_ingest_restarts_without_loss_or_repeats(spark, small, out):
    state = f"{out}/ingest"
    first = ingest.stream_snapshot_ingest(spark, small, state)
    again = ingest.stream_snapshot_ingest(spark, small, state)
    batch = panel_ops.latest_observation(read_sources(spark, small).observations)
    assert not diff_rows(rows(first), rows(batch.select(*first.columns)))
    assert not diff_rows(rows(again), rows(first))


def test_stream_counts_match_batch_counts(spark, small, out):
    got = ingest.stream_week_listing_counts(spark, small, f"{out}/counts")
    o = read_sources(spark, small).observations.where(panel_ops.regular_week())
    want = o.groupBy("snapshot_week_id", "listing_type").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.countDistinct(F.when(F.col("price_value").isNotNull(), F.col("listing_id"))).alias("priced_listings"),
        F.count_if(F.col("price_value").isNull()).alias("null_price_rows"),
    )
    assert not diff_rows(rows(got), rows(want.select(*got.columns)))


def test_upsert_matches_full_rebuild_and_is_idempotent(spark, small, out):
    src = read_sources(spark, small)
    store = f"{out}/store"
    dates = sorted(r[0] for r in src.observations.select("snapshot_date").where("snapshot_date IS NOT NULL")
                   .distinct().collect())
    cut = dates[len(dates) // 2]
    early = src.observations.where(F.col("snapshot_date") < cut)
    late = src.observations.where((F.col("snapshot_date") >= cut) | F.col("snapshot_date").isNull())
    upsert_panel(spark, store, early, src.identities, src.projects)
    merged = upsert_panel(spark, store, late, src.identities, src.projects)
    full = DerivedTables(src).panel
    assert not diff_rows(rows(merged), rows(full.select(*merged.columns)))
    commits = spark.read.json(f"{store}/_commits")
    panel_versions = commits.where("dataset = 'panel'").select("version").distinct().count()
    again = upsert_panel(spark, store, late, src.identities, src.projects)
    assert spark.read.json(f"{store}/_commits").where("dataset = 'panel'").select(
        "version").distinct().count() == panel_versions
    assert not diff_rows(rows(again), rows(merged))


def test_upsert_rewrites_earlier_week_when_identity_changes(spark, scratch):
    w1, w2 = "sg-week-2026-04-04", "sg-week-2026-04-11"
    # Made-up listing for the test.
    observations = [obs(w1, "2026-04-04", 1, 100.0), obs(w2, "2026-04-11", 1, 90.0)]
    before = sources(spark, observations, [ident(1, district_text="Old")])
    after = sources(spark, observations, [ident(1, district_text="New", last="2026-05-01 00:00:00")])
    store = f"{scratch}/store-{uuid.uuid4().hex[:8]}"
    upsert_panel(spark, store, before.observations, before.identities)
    merged = upsert_panel(spark, store, after.observations.limit(0), after.identities)
    assert {r.district_text for r in merged.collect()} == {"New"}


def test_sources_round_trip_through_files(spark, scratch):
    src = sources(spark, [obs("sg-week-2026-04-04", "2026-04-04", 1, 10.0)], [ident(1)])
    folder = write_sources(src, f"{scratch}/src-{uuid.uuid4().hex[:8]}")
    back = read_sources(spark, folder)
    assert back.projects is None and back.observations.count() == 1 and back.identities.count() == 1


def test_published_table_is_replaced_as_a_whole(spark, out):
    from listingpulse.sources.sinks import publish_table, read_published
    first = spark.createDataFrame([("w1", 1), ("w2", 2)], "snapshot_week_id string, n int")
    second = spark.createDataFrame([("w2", 3)], "snapshot_week_id string, n int")
    publish_table(first, out, "example", ["snapshot_week_id"])
    assert sorted(tuple(r) for r in read_published(spark, out, "example").collect()) == [("w1", 1), ("w2", 2)]
    publish_table(second, out, "example", ["snapshot_week_id"])
    assert [tuple(r) for r in read_published(spark, out, "example").collect()] == [("w2", 3)]


def test_load_report_lists_sources_and_fails_on_missing_column(spark, small, scratch):
    from listingpulse.sources.readers import load_report
    report = {r.source: r for r in load_report(spark, small).collect()}
    assert report["search_snapshot"].present and report["search_snapshot"].row_count > 0
    assert report["listing_identity"].missing_columns == []
    folder = f"{scratch}/narrow-{uuid.uuid4().hex[:8]}"
    # Made-up rows for the test: an observation file that lacks most columns.
    spark.createDataFrame([(1, "w1")], "listing_id bigint, snapshot_week_id string").write.parquet(
        f"{folder}/search_snapshot.parquet")
    spark.read.parquet(f"{small}/listing_identity.parquet").write.parquet(f"{folder}/listing_identity.parquet")
    with pytest.raises(MissingSourceError):
        load_report(spark, folder)
    with pytest.raises(MissingSourceError):
        read_sources(spark, folder)
