"""Every job with reference SQL equals DuckDB's result over the same tables.

Runs at sf0.01 and over the small copy with NULLs, repeated rows and repeated
keys. Ordered reports are compared in order, the rest as multisets.
"""

from __future__ import annotations

import pytest

from compare import compare_ordered, diff_rows, duckdb_over
from listingpulse import jobs
from listingpulse.operators import reference as R

# job name -> reference statement
CASES = {
    "eligible_weeks": R.ELIGIBLE_WEEKS_SQL,
    "latest_observation": R.LATEST_OBSERVATION_SQL,
    "latest_identity": R.LATEST_IDENTITY_SQL,
    "project_lookup": R.PROJECT_LOOKUP_SQL,
    "observations_with_identity": R.OBSERVATIONS_WITH_IDENTITY_SQL,
    "property_segment": R.PROPERTY_SEGMENT_SQL,
    "listing_week_panel": R.LISTING_WEEK_PANEL_SQL,
    "resolved_project": R.RESOLVED_PROJECT_SQL,
    "normalised_labels": R.NORMALISED_LABELS_SQL,
    "listing_age": R.LISTING_AGE_SQL,
    "price_changes": R.PRICE_CHANGES_SQL,
    "clean_price_cuts": R.CLEAN_PRICE_CUTS_SQL,
    "new_listing_flags": R.NEW_LISTING_FLAGS_SQL,
    "week_calendar": R.WEEK_CALENDAR_SQL,
    "disappeared_listings": R.DISAPPEARED_LISTINGS_SQL,
    "price_cut_events": R.PRICE_CUT_EVENTS_SQL,
    "duplicate_clusters": R.DUPLICATE_CLUSTERS_SQL,
    "project_top_agent_share": R.PROJECT_TOP_AGENT_SHARE_SQL,
    "project_psf_variance": R.PROJECT_PSF_VARIANCE_SQL,
    "project_week_metrics": R.PROJECT_WEEK_METRICS_SQL,
    "district_week_metrics": R.DISTRICT_WEEK_METRICS_SQL,
    "region_week_metrics": R.REGION_WEEK_METRICS_SQL,
    "market_week_metrics": R.MARKET_WEEK_METRICS_SQL,
    "agent_project_week_metrics": R.AGENT_PROJECT_WEEK_METRICS_SQL,
    "top_projects": R.TOP_PROJECTS_SQL,
    "top_project_trends": R.TOP_PROJECT_TRENDS_SQL,
    "top_price_cuts": R.TOP_PRICE_CUTS_SQL,
    "top_duplicate_clusters": R.TOP_DUPLICATE_CLUSTERS_SQL,
    "top_agents": R.TOP_AGENTS_SQL,
    "available_weeks": R.AVAILABLE_WEEKS_SQL,
    "market_trend": R.MARKET_TREND_SQL,
    "project_report": R.PROJECT_REPORT_SQL,
    "district_report": R.DISTRICT_REPORT_SQL,
    "price_cut_report": R.PRICE_CUT_REPORT_SQL,
    "project_options": R.PROJECT_OPTIONS_SQL,
    "duplicate_report": R.DUPLICATE_REPORT_SQL,
    "agent_report": R.AGENT_REPORT_SQL,
    "headline_totals": R.HEADLINE_TOTALS_SQL,
    "latest_district_pressure": R.LATEST_DISTRICT_PRESSURE_SQL,
    "price_cut_quality_summary": R.PRICE_CUT_QUALITY_SUMMARY_SQL,
    "dashboard_slice": R.DASHBOARD_SLICE_SQL,
    "listing_history": R.LISTING_HISTORY_SQL,
    "region_signals": R.REGION_SIGNALS_SQL,
    "district_signals": R.DISTRICT_SIGNALS_SQL,
    "project_signals": R.PROJECT_SIGNALS_SQL,
    "project_district_gap": R.PROJECT_DISTRICT_GAP_SQL,
    "market_pulse": R.MARKET_PULSE_SQL,
    "district_movers": R.DISTRICT_MOVERS_SQL,
    "watch_new_stress": R.WATCH_NEW_STRESS_SQL,
    "watch_persistent": R.WATCH_PERSISTENT_SQL,
    "watch_deterioration": R.WATCH_DETERIORATION_SQL,
    "watch_easing": R.WATCH_EASING_SQL,
    "watch_low_confidence": R.WATCH_LOW_CONFIDENCE_SQL,
    "stream_snapshot_ingest": R.STREAM_SNAPSHOT_INGEST_SQL,
    "stream_week_listing_counts": R.STREAM_WEEK_LISTING_COUNTS_SQL,
    "observation_drop_audit": R.OBSERVATION_DROP_AUDIT_SQL,
    "project_trend": R.PROJECT_TREND_SQL,
    "project_cut_history": R.PROJECT_CUT_HISTORY_SQL,
    "region_trend_grid": R.REGION_TREND_GRID_SQL,
    "search_projects": R.SEARCH_PROJECTS_SQL,
    "agency_week_metrics": R.AGENCY_WEEK_METRICS_SQL,
    "listing_type_switches": R.LISTING_TYPE_SWITCHES_SQL,
    "relisted_units": R.RELISTED_UNITS_SQL,
    "time_on_market": R.TIME_ON_MARKET_SQL,
    "matched_price_index": R.MATCHED_PRICE_INDEX_SQL,
    "crawl_run_coverage": R.CRAWL_RUN_COVERAGE_SQL,
}

ORDERED = {
    "available_weeks", "market_trend", "project_report", "district_report", "price_cut_report",
    "project_options", "duplicate_report", "agent_report", "headline_totals", "project_cut_history",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, folder, duck, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    ref = duck.execute(CASES[name]).fetchall()
    diff = compare_ordered(rows, ref) if name in ORDERED else diff_rows(rows, ref)
    assert not diff, f"{name} at {folder}:\n{diff}"
