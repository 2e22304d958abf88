"""How much data the panel and the project rollup move, read from their plans."""

from __future__ import annotations

import builders as b
from pyspark.sql import functions as F

from listingpulse.operators import panel
from listingpulse.operators.events import disappeared_listings, duplicate_clusters
from listingpulse.operators.rollups import PROJECT_KEYS, agent_project_week_metrics, project_totals
from listingpulse.operators.signals import DISTRICT, rank_signals
from listingpulse.plans.staging import stage
from listingpulse.plans.tables import DerivedTables
from listingpulse.plans.upsert import _changed_weeks


def made_up_sources(spark):
    weeks = ["2026-04-04", "2026-04-11"]
    rows = [b.obs(w, w, i, 100.0 + i, psf=10.0, agent=i % 2, agency=7, scraped=f"{w} 08:00:00") for w in weeks for i in range(4)]
    return b.sources(spark, rows, [b.ident(i, uid="p1", postal="123456", district_text="D1", region_text="R1") for i in range(4)],
                     [b.project("p1", "Made-up Towers")])


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_is_joined_before_listings_meet_their_observations(spark):
    src = made_up_sources(spark)
    joins = [line for line in plan(panel.listing_week_panel(src.observations, src.identities, src.projects)).splitlines() if "Join " in line]
    assert [("LeftOuter" in line, "Inner" in line) for line in joins] == [(False, True), (True, False)]


def test_project_groups_meet_in_one_aggregate(spark):
    tables = DerivedTables(made_up_sources(spark))
    rows = tables.projects.select(*PROJECT_KEYS, "snapshot_date", "active_listings", "distinct_agents", "distinct_agencies", "top_agent_share", "postal_code").orderBy("snapshot_week_id").collect()
    assert [(r.snapshot_date, r.active_listings, r.distinct_agents, r.distinct_agencies, r.top_agent_share, r.postal_code) for r in rows] == [
        ("2026-04-04", 4, 2, 1, 0.5, "123456"), ("2026-04-11", 4, 2, 1, 0.5, "123456")]
    assert "Join " not in plan(agent_project_week_metrics(tables.panel))
    assert plan(tables.projects).count("Join ") == 1  # the slice maxima


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listings_travel_once_for_all_groups_of_a_project(spark):
    tables = DerivedTables(made_up_sources(spark))
    for df in (project_totals(tables.panel), duplicate_clusters(tables.panel), agent_project_week_metrics(tables.panel)):
        text = executed(df)
        assert text.count("Exchange hashpartitioning") == 1
        assert "Aggregate" not in text[text.index("Exchange hashpartitioning"):]  # plans print from the last step to the first


def test_disappearances_are_filtered_from_the_panel(spark):
    """The panel's own window finds the next week, so the listings are not moved and sorted for it again."""
    weeks = {1: "012", 2: "02", 3: "0", 4: "12"}
    rows = [b.obs(f"2026-04-{4 + 7 * int(w):02}", f"2026-04-{4 + 7 * int(w):02}", i, 100.0, ltype=None if i == 1 else "SALE")
            for i, seen in weeks.items() for w in seen]
    tables = DerivedTables(b.sources(spark, rows, [b.ident(i) for i in weeks]))
    assert "Window" not in plan(tables.disappeared)
    found = sorted((r.listing_id, r.snapshot_week_id) for r in tables.disappeared.collect())
    assert found == [(1, "2026-04-11"), (1, "2026-04-18"), (2, "2026-04-11"), (3, "2026-04-11")]
    assert sorted(disappeared_listings(tables.panel, tables.calendar).collect()) == sorted(tables.disappeared.collect())


def test_listings_without_a_duplicate_do_not_travel(spark):
    src = made_up_sources(spark)  # prices differ by less than a bucket, and listings share two agents
    alone = src.observations.withColumn("agent_id", F.expr("CASE WHEN listing_id < 2 THEN 7 ELSE listing_id END"))
    clusters = duplicate_clusters(panel.listing_week_panel(alone, src.identities, src.projects))
    text = executed(clusters)
    assert "LeftSemi" in text[text.index("Exchange hashpartitioning"):]  # below the exchange, so before it
    assert sorted((r.snapshot_week_id, r.listing_ids) for r in clusters.collect()) == [("2026-04-04", "0,1"), ("2026-04-11", "0,1")]


def test_project_groups_are_added_up_once(spark):
    assert plan(project_totals(DerivedTables(made_up_sources(spark)).panel)).count("Aggregate ") == 1


def test_dates_are_read_without_a_pattern(spark):
    """Formatters that follow a pattern cost more than the rest of a date's arithmetic."""
    src = made_up_sources(spark)
    assert "gettimestamp" not in plan(panel.listing_week_panel(src.observations, src.identities, src.projects))


def test_signals_find_previous_weeks_without_a_join(spark):
    ranked = rank_signals(stage(DerivedTables(made_up_sources(spark)).districts, "districts"), DISTRICT)
    assert "Join " not in plan(ranked)
    assert executed(ranked).count("Exchange hashpartitioning") == 2  # by slice for the ranks, then by entity


def test_changed_weeks_are_found_without_moving_the_panel(spark):
    panel_rows = DerivedTables(made_up_sources(spark)).panel
    first, second = "2026-04-04", "2026-04-11"

    def changed(new):
        return sorted(r.snapshot_week_id for r in _changed_weeks(new, panel_rows).collect())

    assert "SortMergeJoin [listing_id" not in executed(_changed_weeks(panel_rows, panel_rows))
    assert changed(panel_rows) == []
    assert changed(panel_rows.where(f"snapshot_week_id = '{first}'")) == [second]
    assert changed(panel_rows.where(f"snapshot_week_id = '{first}' OR listing_id > 0")) == [second]
    # A value that moves to the next column leaves the same values in the row.
    moved = panel_rows.withColumns({
        "district_code": F.expr(f"CASE WHEN snapshot_week_id = '{first}' THEN 'x' END"), "full_address": F.lit(None).cast("string")})
    back = panel_rows.withColumns({
        "full_address": F.expr(f"CASE WHEN snapshot_week_id = '{first}' THEN 'x' END"), "district_code": F.lit(None).cast("string")})
    assert [r.snapshot_week_id for r in _changed_weeks(moved, back).collect()] == [first]
