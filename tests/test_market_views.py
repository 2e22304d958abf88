"""The leaderboard, the market report and the district audit against the tables they are drawn from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from listingpulse import jobs
from listingpulse.operators import reports, signals
from listingpulse.operators.rollups import DISTRICT_KEYS, PROJECT_KEYS
from listingpulse.plans.tables import shared_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_leaderboard_holds_every_signal_with_its_reasons_and_gap(spark, folder):
    board = jobs.pressure_leaderboard(spark, folder).cache()
    assert board.columns == ["level", *signals.LEADERBOARD_COLUMNS]
    for level, job, keys in (("region", jobs.region_signals, ["snapshot_week_id", "listing_type", "region_text"]),
                             ("district", jobs.district_signals, DISTRICT_KEYS),
                             ("project", jobs.project_signals, PROJECT_KEYS)):
        columns = [*keys, "pressure_score", "pressure_rank", "rank_move", "confidence", "direction"]
        part = board.where(F.col("level") == level)
        assert not diff_rows(rows(part.select(*columns)), rows(job(spark, folder).select(*columns)))
    districts = board.where("level = 'district'").select(*DISTRICT_KEYS, "reasons")
    assert not diff_rows(rows(districts), rows(jobs.signal_reasons(spark, folder)))
    projects = board.where("level = 'project'").select(*PROJECT_KEYS, "district_gap")
    assert not diff_rows(rows(projects), rows(jobs.project_district_gap(spark, folder)))


def test_market_report_numbers_the_rows_of_each_report(spark, folder):
    lines = [r for r in jobs.market_report(spark, folder).collect()]
    t = shared_tables(spark, folder)
    market, week = (jobs.DEFAULT_TYPE, jobs.DEFAULT_SEGMENT), reports.latest_week(t.markets)
    expected = {
        "projects": [(r.project_uid, r.active_listings) for r in
                     reports.project_report(t.projects, week, market=market).collect()],
        "districts": [(r.district_text, r.active_listings) for r in
                      reports.district_report(t.districts, week, market=market).collect()],
        "price_cuts": [(r.listing_id, r.price_change_pct) for r in
                       reports.price_cut_report(t.price_cuts, week, market=market).collect()],
        "duplicates": [(r.agent_id, r.candidate_listing_count) for r in
                       reports.duplicate_report(t.clusters, week, market=market).collect()],
        "agents": [(r.agent_id, r.active_listings) for r in
                   reports.agent_report(t.agents, week, market=market).collect()],
    }
    shown = {"projects": ("project_uid", "listings"), "districts": ("district_text", "listings"),
             "price_cuts": ("listing_id", "price_change_pct"), "duplicates": ("agent_id", "listings"),
             "agents": ("agent_id", "listings")}
    for report, want in expected.items():
        got = [r for r in lines if r.report == report]
        assert [r.position for r in got] == list(range(1, len(want) + 1))
        assert [tuple(r[c] for c in shown[report]) for r in got] == want
        assert {r.listing_type for r in got} <= {None, "", market[0]}


def test_district_audit_names_the_drift(spark):
    base = ("2026-W01", "SALE", "HDB")
    districts = spark.createDataFrame(
        [(*base, "D01", "Harbour", 50.0, 9), (*base, "D02", "Hill", 40.0, 9)],
        "snapshot_week_id string, listing_type string, property_segment string, district_code string, "
        "district_text string, pressure_score double, active_listings bigint")
    labels = {"same": ("D01", "Harbour"), "text": ("D01", "harbour"), "code": ("D09", "Hill"), "none": ("D09", "Lake")}
    projects = spark.createDataFrame(
        [(*base, uid, uid, "actual_project", code, text, "North", 45.0) for uid, (code, text) in labels.items()],
        ", ".join(f"{c} string" for c in PROJECT_KEYS) + ", pressure_score double")
    found = {r.project_uid: (r.drift, r.benchmark_code, r.district_gap)
             for r in signals.project_district_gap_audit(projects, districts).collect()}
    assert found == {"text": ("other_text", "D01", -5.0), "code": ("other_code", "D02", 5.0),
                     "none": ("no_district", None, None)}
