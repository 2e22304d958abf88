"""The parts that rollups are made of, latest rows, and search, over rows made up for the tests."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from builders import frame, ident, obs, sources
from listingpulse.operators import panel as panel_ops
from listingpulse.operators import rollups, signals
from listingpulse.plans import tables as derived
from listingpulse.plans.staging import stage
from listingpulse.plans.tables import DerivedTables
from listingpulse.sources.readers import read_sources
from listingpulse.sources.schemas import OBSERVATION_SCHEMA
from listingpulse.sources.sinks import default_output_root
from listingpulse.streaming import ingest


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merged_bitmaps_count_ids_however_far_apart(spark):
    ids = [None, -70_000, -1, 0, 1, 32_768, 32_769, 999_999, 2**40, 2**40 + 1]
    rows = [("w", "SALE", "HDB", "D01", "One" if i % 2 else "Two", "R", agent, i % 3) for i, agent in enumerate(ids * 3)]
    names = ("snapshot_week_id string, listing_type string, property_segment string, district_code string, "
             "district_text string, region_text string, agent_id long, agency_id long")
    bitmaps = rollups.id_bitmaps(spark.createDataFrame(rows, names))
    market = rollups.distinct_ids(bitmaps, rollups.MARKET_KEYS, "agent", "n").collect()
    assert [r.n for r in market] == [len(ids) - 1]
    by_district = rollups.distinct_ids(bitmaps, rollups.DISTRICT_KEYS, "agent", "n").collect()
    assert {r.district_text: r.n for r in by_district} == {"One": 5, "Two": 4}
    assert [r.n for r in rollups.distinct_ids(bitmaps, rollups.MARKET_KEYS, "agency", "n").collect()] == [3]
    none = rollups.id_bitmaps(spark.createDataFrame([(*rows[0][:6], None, None)], names))
    assert [r.n for r in rollups.distinct_ids(none, rollups.REGION_KEYS, "agent", "n").collect()] == [0]


def test_rollups_add_up_one_pass_over_the_panel(spark, data_root):
    """No level copies rows for its distinct counts, and areas never read the panel themselves."""
    tables = DerivedTables(read_sources(spark, f"{data_root}/sf0.001"))
    for level in (tables.projects, tables.districts, tables.regions, tables.markets):
        assert "Expand" not in plan_text(level)
    panel_only = "is_clean_price_cut"
    assert panel_only in plan_text(rollups.listing_totals(tables.panel))
    for level in (tables.projects, tables.districts, tables.regions, tables.markets):
        assert panel_only not in plan_text(level)


def test_projects_of_areas_are_counted_once_per_level(spark):
    # Made-up listings: project a lies in two districts and regions, b twice in one, and d has no listing type.
    rows = [
        ("w", "SALE", "HDB", "D01", "One", "North", "a"), ("w", "SALE", "HDB", "D01", "One", "South", "a"),
        ("w", "SALE", "HDB", None, "Two", "South", "a"), ("w", "SALE", "HDB", "D01", "One", "North", "b"),
        ("w", "SALE", "HDB", "D01", "One", "North", "b"), ("w", "RENT", "HDB", "D01", "One", "North", "b"),
        ("w", None, "HDB", "D01", "One", "North", "d"), ("w", "SALE", "HDB", "D01", "One", "North", None),
    ]
    names = ("snapshot_week_id string, listing_type string, property_segment string, district_code string, "
             "district_text string, region_text string, project_uid string")
    panel = spark.createDataFrame(rows, names)
    marks = rollups.project_marks(panel)
    for keys in (rollups.DISTRICT_KEYS, rollups.REGION_KEYS, rollups.MARKET_KEYS):
        counted = rollups.distinct_projects(marks, keys).collect()
        assert sorted(map(str, counted)) == sorted(map(str, rollups.distinct_values(panel, keys, "project_uid", "distinct_projects").collect()))


def test_areas_are_made_without_the_rows_of_projects(spark, data_root, monkeypatch):
    kept = {}

    def noted(df, name):
        kept[name] = df.columns
        return stage(df, name)

    monkeypatch.setattr(derived, "stage", noted)
    tables = derived.DerivedTables(read_sources(spark, f"{data_root}/sf0.001"))
    for level in (tables.districts, tables.regions, tables.markets):
        assert level.columns
    assert [name for name, columns in kept.items() if "project_uid" in columns] == ["listing_week_panel"]


def test_latest_rows_are_chosen_before_the_shuffle(spark, data_root):
    source = read_sources(spark, f"{data_root}/sf0.001")
    plan = plan_text(panel_ops.latest_identity(source.identities))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    before = plan[plan.index("Exchange"):]  # plans print from the last step to the first
    assert "WindowGroupLimit" in before


def test_rows_without_an_id_are_one_group(spark):
    week = "sg-week-2026-04-04"
    made = [obs(week, "2026-04-04", None, float(p), scraped=f"2026-04-04 00:{p:02d}:00") for p in range(1, 50)]
    kept = panel_ops.latest_observation(frame(spark, OBSERVATION_SCHEMA, made + [obs(week, "2026-04-04", 7, 1.0)])).collect()
    assert {(r.listing_id, r.price_value) for r in kept} == {(None, 49.0), (7, 1.0)}


@pytest.mark.parametrize("query, found", [
    ("", {"a", "b", "c"}), ("park", {"a", "b"}), ("PARK  north", {"a"}), ("0181 park", {"b"}), ("park absent", set()), ("north marina", set()),
])
def test_search_needs_every_word(spark, query, found):
    rows = [
        ("w", "SALE", "HDB", "a", "Park Heights", "018956", "D01 North", "Central", 5.0, 1, 3),
        ("w", "SALE", "HDB", "b", "Parkside", "018111", None, "Central", 4.0, 2, 3),
        ("w", "SALE", "HDB", "c", None, None, "D02 Marina", "Central", None, 3, 3),
        ("w", "RENT", "HDB", "d", "Park Heights", "018956", "D01 North", "Central", 5.0, 1, 3),
    ]
    names = ("snapshot_week_id string, listing_type string, property_segment string, project_uid string, project_name string, "
             "postal_code string, district_text string, region_text string, pressure_score double, pressure_rank int, active_listings long")
    out = signals.search_projects(spark.createDataFrame(rows, names), query, "w", "SALE", "HDB").collect()
    assert {r.project_uid for r in out} == found and [r.project_uid for r in out] == sorted(found)


def test_stream_reads_the_same_layouts_as_batch_jobs(spark, scratch):
    made = sources(spark, [obs("sg-week-2026-04-04", "2026-04-04", n, 10.0) for n in range(3)], [ident(1)])
    for name in ("search_snapshot.parquet", "search_snapshot"):
        folder = f"{scratch}/layout-{uuid.uuid4().hex[:8]}"
        made.observations.write.parquet(f"{folder}/{name}")
        assert ingest.stream_snapshot_ingest(spark, folder, f"{folder}/state").count() == 3
    with pytest.raises(FileNotFoundError):
        ingest.observation_stream(spark, f"{scratch}/nothing-here")


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, name, default=None):
            return default

    class Session:
        conf = Conf()
        sparkContext = type("Context", (), {"master": "spark://host:7077"})()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_output_root(Session())
