"""One small hand-built case per tricky rule; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import frame, ident, obs, project, sources, write_sources
from listingpulse.operators import events, panel, reports, signals
from listingpulse.config import AREA_WEIGHTS, PROJECT_WEIGHTS
from listingpulse.operators.rollups import DISTRICT_KEYS, pressure_score
from listingpulse.plans.tables import DerivedTables
from listingpulse.sources.readers import load_report
from listingpulse.sources.schemas import OBSERVATION_SCHEMA
from listingpulse.sources.sinks import publish_table, read_published

W1, W2, W3 = "sg-week-2026-04-04", "sg-week-2026-04-11", "sg-week-2026-04-18"
D1, D2, D3 = "2026-04-04", "2026-04-11", "2026-04-18"


def panel_rows(spark, observations, identities, projects=None):
    src = sources(spark, observations, identities, projects)
    return {(r.snapshot_week_id, r.listing_id): r for r in DerivedTables(src).panel.collect()}


def test_eligible_weeks_prefer_regular_labels(spark):
    rows = [obs(W1, D1, 1, 10.0), obs("w1", D1, 2, 10.0), obs(W2 + " ", D2, 3, 10.0),
            obs(W2 + "\n", D2, 4, 10.0), obs("SG-WEEK-2026-04-11", D2, 5, 10.0), obs(None, D2, 6, 10.0)]
    got = {r[0] for r in panel.eligible_weeks(frame(spark, OBSERVATION_SCHEMA, rows)).collect()}
    assert got == {W1}


def test_eligible_weeks_fall_back_to_all_labels(spark):
    rows = [obs("w1", D1, 1, 10.0), obs("w2", D2, 2, 10.0), obs(None, D2, 3, 10.0)]
    got = {r[0] for r in panel.eligible_weeks(frame(spark, OBSERVATION_SCHEMA, rows)).collect()}
    assert got == {"w1", "w2"}


def test_latest_priced_scrape_wins(spark):
    rows = [obs(W1, D1, 1, 100.0, scraped="2026-04-04 01:00:00", run="r1"),
            obs(W1, D1, 1, None, scraped="2026-04-04 09:00:00", run="r2"),
            obs(W1, D1, 2, 100.0, scraped="2026-04-04 01:00:00", run="r1"),
            obs(W1, D1, 2, 120.0, scraped="2026-04-04 01:00:00", run="r9"),
            obs(W1, D1, 3, 100.0, scraped=None, run="r1"),
            obs(W1, D1, 3, 130.0, scraped="2026-04-04T00:00:00Z", run="r0")]
    got = {r.listing_id: r.price_value
           for r in panel.latest_observation(frame(spark, OBSERVATION_SCHEMA, rows)).collect()}
    assert got == {1: 100.0, 2: 120.0, 3: 130.0}


def test_project_resolution_falls_back_to_listing(spark):
    p = panel_rows(
        spark,
        [obs(W1, D1, 1, 10.0), obs(W1, D1, 2, 10.0), obs(W1, D1, 3, 10.0)],
        [ident(1, uid="p1", postal="  ", title="   "), ident(2, uid="p2", postal=" 012345 ", title="x"),
         ident(3, uid="p3", postal=None, title=" Sunny Flat ")],
        [project("p1", "   "), project("p2", "Named"), project("p3", "Heur", "heuristic")],
    )
    assert (p[(W1, 1)].project_uid, p[(W1, 1)].project_name, p[(W1, 1)].project_group_type) == (
        "listing:1", "Unknown listing title", "listing_title")
    assert (p[(W1, 2)].project_uid, p[(W1, 2)].project_name) == ("p2", "Named")
    assert (p[(W1, 3)].project_uid, p[(W1, 3)].project_name) == ("listing:3", "Sunny Flat")
    assert p[(W1, 1)].postal_code is None and p[(W1, 2)].postal_code == "012345"


def test_age_is_elapsed_time(spark):
    p = panel_rows(
        spark,
        [obs(W1, "2026-03-02", 1, 10.0), obs(W1, "2026-03-02", 2, 10.0), obs(W1, "2026-03-02", 3, 10.0)],
        [ident(1, first="2026-01-01 12:00:00"), ident(2, first="unknown"),
         ident(3, first="2026-01-01T00:00:00Z")],
    )
    assert (p[(W1, 1)].age_days, p[(W1, 1)].is_stale_60d) == (59, 0)
    assert (p[(W1, 2)].age_days, p[(W1, 2)].is_stale_60d, p[(W1, 2)].is_stale_90d) == (None, 0, 0)
    assert (p[(W1, 3)].age_days, p[(W1, 3)].is_stale_60d) == (60, 1)


def cut_case(spark, ltype, before, after, beds=2, area=800.0, psf_before=None, psf_after=None):
    src = sources(spark, [obs(W1, D1, 1, before, ltype, psf_before), obs(W2, D2, 1, after, ltype, psf_after)],
                  [ident(1, beds=beds, area=area)])
    t = DerivedTables(src)
    row = t.panel.where(f"snapshot_week_id = '{W2}'").collect()[0]
    flags = [r.quality_flag for r in t.price_cuts.collect()]
    return row, flags


def test_clean_flag_and_quality_flag_differ_on_unknown_rule(spark):
    row, flags = cut_case(spark, "SALE", 1_000_000.0, 200_000.0)
    assert (row.is_price_cut, row.is_clean_price_cut, flags) == (1, 0, ["ok"])


@pytest.mark.parametrize("ltype,before,after,beds,area,psf,flag", [
    ("SALE", 10_000_000.0, 1_000_000.0, 2, 800.0, (12500.0, 1250.0), "likely_extra_digit_or_parser_correction"),
    ("RENT", 30_000.0, 29_000.0, 2, 800.0, (37.5, 36.25), "likely_parser_outlier_correction"),
    ("RENT", 2_000.0, 1_200.0, 0, 350.0, (5.71, 3.43), "possible_room_rent_basis_change"),
    ("rent", 30_000.0, 29_000.0, 2, 800.0, (37.5, 36.25), "ok"),
])
def test_artefact_rules(spark, ltype, before, after, beds, area, psf, flag):
    row, flags = cut_case(spark, ltype, before, after, beds, area, *psf)
    assert flags == [flag]
    assert row.is_clean_price_cut == (1 if flag == "ok" else 0)


def test_price_falling_to_zero_does_not_fail(spark):
    row, flags = cut_case(spark, "SALE", 500_000.0, 0.0, psf_before=500.0, psf_after=0.0)
    assert row.is_price_cut == 1 and row.price_change_pct == -1.0 and flags == ["ok"]


def test_gap_disappearance_newness_and_prior_price(spark):
    src = sources(spark, [obs(W1, D1, 1, 100.0), obs(W2, D2, 2, 50.0), obs(W3, D3, 1, 90.0), obs(W3, D3, 2, 50.0)],
                  [ident(1), ident(2)])
    t = DerivedTables(src)
    p = {(r.snapshot_week_id, r.listing_id): r for r in t.panel.collect()}
    assert p[(W3, 1)].is_new_this_week == 0 and p[(W3, 1)].prior_price_value == 100.0
    assert p[(W3, 1)].is_price_cut == 1
    gone = [(r.snapshot_week_id, r.listing_id, r.last_price_value) for r in t.disappeared.collect()]
    assert gone == [(W2, 1, 100.0)]


def test_null_type_disappears_but_is_not_scored(spark):
    src = sources(spark, [obs(W1, D1, 1, 100.0, None), obs(W2, D2, 1, 100.0, None)],
                  [ident(1, district_code="D01", district_text="D01 Somewhere")])
    t = DerivedTables(src)
    assert [(r.snapshot_week_id, r.listing_type) for r in t.disappeared.collect()] == [(W2, None)]
    assert t.districts.count() == 0 and t.projects.count() == 0 and t.regions.count() == 0
    markets = t.markets.collect()
    assert len(markets) == 2 and all(m.listing_type is None and m.disappeared_listings == 0 for m in markets)


def test_duplicate_buckets_round_half_away(spark):
    src = sources(
        spark,
        [obs(W1, D1, i, 1_000_000.0) for i in (1, 2, 3)],
        [ident(1, uid="p1", area=724.0), ident(2, uid="p1", area=725.0), ident(3, uid="p1", area=774.0)],
        [project("p1", "Alpha")],
    )
    rows = DerivedTables(src).clusters.collect()
    assert [(r.area_bucket_sqft, r.listing_ids, r.candidate_listing_count, r.agent_id) for r in rows] == [
        (750, "2,3", 2, None)]


def test_lost_last_listing_leaves_no_project_row(spark):
    src = sources(
        spark,
        [obs(W1, D1, 1, 100.0), obs(W1, D1, 2, 100.0), obs(W2, D2, 2, 100.0)],
        [ident(1, uid="p1"), ident(2, uid="p2")],
        [project("p1", "One"), project("p2", "Two")],
    )
    t = DerivedTables(src)
    assert t.projects.where(f"snapshot_week_id = '{W2}' AND project_uid = 'p1'").count() == 0
    market = t.markets.where(f"snapshot_week_id = '{W2}'").collect()[0]
    assert market.disappeared_listings == 1


def test_split_project_repeats_duplicate_total(spark):
    rows = [obs(W1, D1, i, 1_000_000.0, agent=7) for i in (1, 2, 3)]
    src = sources(spark, rows, [
        ident(1, uid="p1", district_code="D01", district_text="D01 A"),
        ident(2, uid="p1", district_code="D01", district_text="D01 A"),
        ident(3, uid="p1", district_code="D02", district_text="D02 B"),
    ], [project("p1", "Split")])
    t = DerivedTables(src)
    got = sorted((r.district_code, r.duplicate_candidate_listings, r.duplicate_cluster_count)
                 for r in t.projects.collect())
    assert got == [("D01", 3, 1), ("D02", 3, 1)]
    ranks = {r.pressure_rank for r in signals.rank_signals(t.projects, signals.PROJECT).collect()}
    assert ranks == {2}


def metrics_frame(spark, rows):
    cols = ["snapshot_week_id", "listing_type", "property_segment", "district_code", "district_text",
            "active_listings", "pressure_score", "price_cut_rate", "stale_60d_share",
            "duplicate_candidate_listings"]
    schema = ("snapshot_week_id string, listing_type string, property_segment string, district_code string, "
              "district_text string, active_listings bigint, pressure_score double, price_cut_rate double, "
              "stale_60d_share double, duplicate_candidate_listings bigint")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def district(week, code, active, score, rate=0.0, stale=0.0, dup=0):
    return {"snapshot_week_id": week, "listing_type": "SALE", "property_segment": "HDB", "district_code": code,
            "district_text": f"{code} Town", "active_listings": active, "pressure_score": score,
            "price_cut_rate": rate, "stale_60d_share": stale, "duplicate_candidate_listings": dup}


def test_ties_follow_active_then_grain(spark):
    df = metrics_frame(spark, [district(W1, "D01", 4, 50.0), district(W1, "D02", 9, 50.0)])
    got = {r.district_code: (r.pressure_rank, r.pressure_percentile)
           for r in signals.rank_signals(df, signals.DISTRICT).collect()}
    assert got == {"D02": (1, 0.0), "D01": (2, 1.0)}


def reasons_of(spark, before, after):
    df = metrics_frame(spark, [before, after])
    sig = signals.rank_signals(df, signals.DISTRICT)
    return {r.snapshot_week_id: r.reasons for r in signals.signal_reasons(sig).collect()}


def test_raw_double_delta_below_threshold_gives_no_reason(spark):
    got = reasons_of(spark, district(W1, "D01", 10, 20.0, rate=0.04), district(W2, "D01", 10, 20.0, rate=0.06))
    assert got[W2] == "monitor for next snapshot"


def test_top_row_reads_top_zero_percent(spark):
    rows = [district(W1, "D01", 10, 30.0), district(W1, "D02", 10, 20.0)]
    sig = signals.rank_signals(metrics_frame(spark, rows), signals.DISTRICT)
    got = {r.district_code: r.reasons for r in signals.signal_reasons(sig).collect()}
    assert got == {"D01": "top 0% pressure", "D02": "monitor for next snapshot"}


def test_at_most_three_reasons(spark):
    before = district(W1, "D01", 10, 10.0, rate=0.0, stale=0.0, dup=0)
    after = district(W2, "D01", 10, 70.25, rate=0.5, stale=0.5, dup=5)
    got = reasons_of(spark, before, after)
    assert got[W2] == "pressure +60.3; cut rate +50 pp; stale share +50 pp"


def test_delta_watchlists_do_not_test_sign(spark):
    rows = []
    for i in range(3):
        rows.append({"snapshot_week_id": W1, "listing_type": "SALE", "property_segment": "HDB",
                     "project_uid": f"p{i}", "project_name": f"P{i}", "project_group_type": "actual_project",
                     "district_code": "D01", "district_text": "D01 Town", "region_text": "R",
                     "active_listings": 5, "pressure_score": 50.0 + i, "price_cut_rate": 0.0,
                     "stale_60d_share": 0.0, "duplicate_candidate_listings": 0})
        rows.append({**rows[-1], "snapshot_week_id": W2, "pressure_score": 40.0 + i})
    cols = list(rows[0])
    schema = ", ".join(f"{c} {'bigint' if c in ('active_listings', 'duplicate_candidate_listings') else 'double' if c in ('pressure_score', 'price_cut_rate', 'stale_60d_share') else 'string'}" for c in cols)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    sig = signals.rank_signals(df, signals.PROJECT)
    worse = signals.watch_deterioration(sig).where(f"snapshot_week_id = '{W2}'").collect()
    assert len(worse) == 3 and all(r.pressure_delta < 0 for r in worse)
    assert [r.position for r in worse] == [1, 2, 3]


def test_without_lookup_one_row_per_listing_and_week(spark):
    src = sources(spark, [obs(W1, D1, 1, 10.0), obs(W1, D1, 2, 10.0)],
                  [ident(1, uid="u1", title="Zeta"), ident(2, uid="u1", title="Alpha")], None)
    p = DerivedTables(src).panel.collect()
    assert len(p) == 2
    assert {r.project_name for r in p} == {"Alpha"}


def test_empty_inputs(spark, scratch):
    src = sources(spark, [], [], None)
    t = DerivedTables(src)
    assert t.panel.count() == 0 and t.calendar.count() == 0 and t.projects.count() == 0
    with pytest.raises(reports.EmptyPanelError):
        reports.latest_week(t.panel)
    weeks = reports.available_weeks(t.calendar).count()
    assert weeks == 0


def test_week_calendar_is_ordinal(spark):
    src = sources(spark, [obs(W1, D1, 1, 10.0), obs(W3, D3, 1, 10.0)], [ident(1)])
    cal = events.week_calendar(DerivedTables(src).panel).orderBy("week_index").collect()
    assert [(r.snapshot_week_id, r.week_index, r.next_snapshot_week_id) for r in cal] == [
        (W1, 1, W3), (W3, 2, None)]


def test_missing_required_source_fails(spark, scratch):
    from listingpulse.sources.readers import MissingSourceError, read_sources
    folder = write_sources(sources(spark, [obs(W1, D1, 1, 10.0)], [ident(1)], None), f"{scratch}/no-lookup")
    read_sources(spark, folder)
    with pytest.raises(MissingSourceError):
        read_sources(spark, f"{scratch}/does-not-exist")


def test_district_signal_key_falls_back_to_text(spark):
    rows = [district(W1, None, 5, 10.0), district(W1, "", 4, 20.0)]
    rows[0]["district_text"], rows[1]["district_text"] = "Unknown district", "Other"
    sig = signals.rank_signals(metrics_frame(spark, rows), signals.DISTRICT).select(*DISTRICT_KEYS, "pressure_rank")
    assert sig.count() == 2
    assert sig.where(F.col("district_code").isNull()).collect()[0].pressure_rank == 2


@pytest.mark.parametrize("weights,active,rate,duplicates,share,expected", [
    (AREA_WEIGHTS, 3, 0.0006, 3, None, 35.02),  # 10/3 + 70/3 + 25/3 + 0.015
    (PROJECT_WEIGHTS, 2, 0.0005, 2, "share", 25.02),  # 20/9 + 175/9 + 30/9 + 0.015
])
def test_exact_ties_of_the_score_round_away_from_zero(spark, weights, active, rate, duplicates, share, expected):
    top = 9
    schema = ("snapshot_week_id string, listing_type string, property_segment string, active_listings bigint, "
              "price_cut_rate double, stale_60d_share double, duplicate_candidate_listings bigint, share double")
    rows = [(W1, "SALE", "HDB", active, rate, 0.0005, duplicates, 0.0),
            (W1, "SALE", "HDB", top, 0.0009, 0.0, top, 0.0)]
    scored = pressure_score(spark.createDataFrame(rows, schema), weights, share)
    assert {r.active_listings: r.pressure_score for r in scored.collect()}[active] == expected


def test_blank_week_labels_survive_week_folders(spark, scratch):
    df = spark.createDataFrame([("", 1), (W1, 2), ("2025-10-04", 3)], "snapshot_week_id string, n int")
    publish_table(df, f"{scratch}/blank", "example", ["snapshot_week_id"])
    back = read_published(spark, f"{scratch}/blank", "example")
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == [("", 1), ("2025-10-04", 3), (W1, 2)]


def test_incomplete_lookup_reports_its_rows(spark, scratch):
    folder = write_sources(sources(spark, [obs(W1, D1, 1, 10.0)], [ident(1)]), f"{scratch}/incomplete")
    spark.range(3).selectExpr("CAST(id AS STRING) AS project_uid").write.parquet(f"{folder}/detail_project.parquet")
    report = {r.source: r for r in load_report(spark, folder).collect()}["detail_project"]
    assert (report.present, report.row_count) == (True, 3)
    assert "project_name" in report.missing_columns
