"""Laws that hold for any input, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from listingpulse.plans.tables import DerivedTables
from listingpulse.sources.readers import read_sources


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return DerivedTables(read_sources(spark, f"{data_root}/sf0.01"))


def test_panel_grain_is_unique(tables):
    p = tables.panel
    assert p.count() == p.select("snapshot_week_id", "listing_id").distinct().count()


def test_clean_cuts_never_exceed_raw_cuts(tables):
    assert tables.panel.where("is_clean_price_cut > is_price_cut").count() == 0
    again = tables.panel.groupBy("listing_id", "listing_type").agg(F.sum("is_new_this_week").alias("n"))
    assert again.where("n > 1").count() == 0


def test_scores_within_bounds(tables):
    for t in (tables.projects, tables.districts, tables.regions):
        lo, hi = t.agg(F.min("pressure_score"), F.max("pressure_score")).first()
        assert 0 <= lo <= hi <= 100


def test_active_listings_add_up_across_levels(tables):
    def total(df):
        return df.where("listing_type IS NOT NULL").agg(F.sum("active_listings")).first()[0]
    assert total(tables.projects) == total(tables.districts) == total(tables.regions) == total(tables.markets)
    assert total(tables.markets) == tables.panel.where("listing_type IS NOT NULL").count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    baseline = [tuple(r) for r in DerivedTables(src, materialize=False).districts.collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = DerivedTables(read_sources(spark, f"{data_root}/sf0.01")).districts
        other = [tuple(r) for r in shuffled.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not diff_rows(other, baseline)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_stays_in_the_jvm_and_prunes_the_scan(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    plan = plan_text(DerivedTables(src, materialize=False).panel)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(snapshot_week_id), IsNotNull(price_value), IsNotNull(listing_id)]" in plan
    assert "mrt_text" not in plan and "badge_json" not in plan


def test_rollup_plans_have_no_nested_loop_or_python(tables):
    for df in (tables.projects, tables.districts, tables.regions, tables.markets, tables.agents):
        plan = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_and_history_share_one_exchange_by_listing(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    plan = plan_text(DerivedTables(src, materialize=False).panel)
    assert "hashpartitioning(listing_id" in plan
    assert "hashpartitioning(snapshot_week_id, listing_id" not in plan
    assert "hashpartitioning(listing_id#" in plan and "listing_type#" in plan
    assert plan.count("REPARTITION_BY_COL") == 1


def test_distributed_ranking_equals_window_ranking(tables):
    from dataclasses import replace

    from listingpulse.operators import signals

    columns = ["snapshot_week_id", "listing_type", "property_segment", "project_uid", "project_name",
               "project_group_type", "district_code", "district_text", "region_text", "pressure_rank",
               "pressure_percentile", "prev_pressure_rank", "rank_move", "pressure_delta"]
    by_window = signals.rank_signals(tables.projects, replace(signals.PROJECT, distributed=False)).select(*columns)
    by_sort = signals.rank_signals(tables.projects, signals.PROJECT)
    assert "_mid" not in by_sort.columns
    assert not diff_rows([tuple(r) for r in by_sort.select(*columns).collect()],
                         [tuple(r) for r in by_window.collect()])


def test_approximate_distinct_counts_within_five_percent(tables):
    from listingpulse.operators.rollups import approx_slice_distinct_counts

    approx = {tuple(r[:3]): r for r in approx_slice_distinct_counts(tables.panel).collect()}
    exact = tables.panel.groupBy("snapshot_week_id", "listing_type", "property_segment").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("project_uid").alias("p"),
        F.countDistinct("district_text").alias("d"), F.countDistinct("agent_id").alias("a"),
        F.countDistinct("agency_id").alias("g")).collect()
    for e in exact:
        a = approx[tuple(e[:3])]
        assert a.listing_rows == e.rows
        for got, want in ((a.approx_distinct_projects, e.p), (a.approx_distinct_districts, e.d),
                          (a.approx_distinct_agents, e.a), (a.approx_distinct_agencies, e.g)):
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want


def test_drilldown_matches_signals_over_the_trend_population(tables):
    from collections import Counter

    from listingpulse.operators import signals

    trends = tables.top_project_trends
    latest = tables.projects.agg(F.max("snapshot_week_id")).first()[0]
    uid = (tables.projects.where(f"snapshot_week_id = '{latest}' AND listing_type = 'SALE' "
                                 "AND property_segment = 'PRIVATE_NON_LANDED'")
           .orderBy(F.col("active_listings").desc(), F.col("pressure_score").desc(), "project_uid")
           .first().project_uid)
    drill = signals.project_drilldown(trends, tables.districts, uid, "SALE", "PRIVATE_NON_LANDED").collect()
    expected = signals.rank_signals(trends, signals.PROJECT).where(
        f"project_uid = '{uid}' AND listing_type = 'SALE' AND property_segment = 'PRIVATE_NON_LANDED'").collect()
    key = ("snapshot_week_id", "district_code", "district_text", "region_text", "project_name")
    got = Counter((tuple(r[k] for k in key), r.pressure_rank, r.pressure_delta) for r in drill)
    want = Counter((tuple(r[k] for k in key), r.pressure_rank, r.pressure_delta) for r in expected)
    assert got == want and got
    summaries = [r for r in drill if r.is_summary]
    assert len(summaries) == 1 and summaries[0].snapshot_week_id == max(r.snapshot_week_id for r in drill)
    assert all(r.reasons for r in drill)
