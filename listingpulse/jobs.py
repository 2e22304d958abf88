"""Jobs: one function per published table or report, each taking (spark, source_dir).

Every job reads the raw sources under ``source_dir`` and returns a lazy
DataFrame. Jobs that need a parameter (a week, a market, a project) use the
dashboard's defaults: the latest week, ``SALE`` / ``PRIVATE_NON_LANDED`` and
the biggest project of that market; the operator functions take the
parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingpulse.config import ExportLimits, WatchRules
from listingpulse.operators import audit, events, extracts, lifetimes, panel, reports, rollups, signals
from listingpulse.operators.panel import WEEK
from listingpulse.plans import build
from listingpulse.plans.tables import DerivedTables, shared_tables
from listingpulse.sources.readers import load_report, read_crawl_runs, read_sources
from listingpulse.sources.sinks import default_output_root, new_build_id, publish_table, write_table
from listingpulse.streaming import ingest

DEFAULT_TYPE = "SALE"
DEFAULT_SEGMENT = "PRIVATE_NON_LANDED"


def _tables(spark: SparkSession, source_dir: str) -> DerivedTables:
    """The session's derived tables of ``source_dir``, materialised once and reused."""
    return shared_tables(spark, source_dir)


def featured_project(projects: DataFrame, listing_type: str = DEFAULT_TYPE,
                     segment: str = DEFAULT_SEGMENT) -> Column:
    """Scalar subquery: the project with most active listings in the latest week of a market."""
    latest = reports.latest_week_column(projects)
    return (
        projects.where((F.col(WEEK) == latest) & (F.col("listing_type") == listing_type)
                       & (F.col("property_segment") == segment))
        .orderBy(F.col("active_listings").desc_nulls_last(), F.col("pressure_score").desc_nulls_last(),
                 F.col("project_uid").asc_nulls_first())
        .limit(1).select("project_uid").scalar()
    )


# ---------------------------------------------------------------- sources and panel pieces

def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_report(spark, source_dir)


def eligible_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel.eligible_weeks(read_sources(spark, source_dir).observations)


def latest_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel.latest_observation(read_sources(spark, source_dir).observations)


def latest_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel.latest_identity(read_sources(spark, source_dir).identities)


def project_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return panel.project_lookup(s.identities, s.projects)


def observations_with_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return panel.observations_with_identity(s.observations, s.identities, s.projects)


def property_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    ident = panel.latest_identity(read_sources(spark, source_dir).identities)
    return ident.selectExpr(
        "listing_id", "latest_property_type_code AS property_type_code",
        f"{panel.property_segment_sql('latest_property_type_code')} AS property_segment",
    )


def _panel_columns(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return _tables(spark, source_dir).panel.select(WEEK, "listing_id", *columns)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes a job's table partitioned by week, replacing its previous version as a whole."""
    return publish_table(df, default_output_root(spark), name, [WEEK])


def listing_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, _tables(spark, source_dir).panel, "listing_week_panel")


def resolved_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel_columns(spark, source_dir, "project_uid", "project_name", "project_group_type")


def normalised_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel_columns(spark, source_dir, "postal_code", "district_code", "district_text",
                          "region_code", "region_text")


def listing_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel_columns(spark, source_dir, "age_days", "is_stale_60d", "is_stale_90d")


def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel_columns(spark, source_dir, "listing_type", "prior_price_value",
                          "prior_price_per_area_value", "price_change_abs", "price_change_pct",
                          "is_price_cut")


def clean_price_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel_columns(spark, source_dir, "is_price_cut", "is_clean_price_cut")


def new_listing_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel_columns(spark, source_dir, "is_new_this_week")


# ---------------------------------------------------------------- events

def week_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.week_calendar(_tables(spark, source_dir).panel)


def disappeared_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).disappeared


def price_cut_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).price_cuts


def duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).clusters


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.listing_history(t.panel, t.disappeared, t.calendar)


def listing_type_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lifetimes.listing_type_switches(t.panel, t.calendar)


def relisted_units(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lifetimes.relisted_units(t.panel, panel.latest_observation(t.sources.observations), t.calendar)


def time_on_market(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lifetimes.time_on_market(t.panel, t.calendar)


def matched_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lifetimes.matched_price_index(t.panel, t.calendar)


# ---------------------------------------------------------------- rollups

def agency_week_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return _publish(spark, rollups.agency_week_metrics(t.panel, t.staged_disappeared, t.markets), "agency_week_metrics")


def project_top_agent_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.top_agent_share(_tables(spark, source_dir).panel)


def project_psf_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.psf_variance(_tables(spark, source_dir).panel)


def approx_slice_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.approx_slice_distinct_counts(_tables(spark, source_dir).panel)


def project_week_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, _tables(spark, source_dir).projects, "project_week_metrics")


def district_week_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, _tables(spark, source_dir).districts, "district_week_metrics")


def region_week_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, _tables(spark, source_dir).regions, "region_week_metrics")


def market_week_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, _tables(spark, source_dir).markets, "market_week_metrics")


def agent_project_week_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, _tables(spark, source_dir).agents, "agent_project_week_metrics")


# ---------------------------------------------------------------- signals

def region_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    sig = signals.rank_signals(_tables(spark, source_dir).regions, signals.REGION)
    return signals.signals_output(sig, signals.REGION)


def district_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    sig = signals.rank_signals(_tables(spark, source_dir).districts, signals.DISTRICT)
    return signals.signals_output(sig, signals.DISTRICT)


def project_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    sig = _project_signals(_tables(spark, source_dir))
    return signals.signals_output(sig, signals.PROJECT)


def signal_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    sig = signals.rank_signals(_tables(spark, source_dir).districts, signals.DISTRICT)
    return signals.signal_reasons(sig)


def project_district_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    sig = _project_signals(t)
    return signals.project_district_gap(sig, t.districts)


def project_district_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return signals.project_district_gap_audit(_project_signals(t), t.districts)


def pressure_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return signals.pressure_leaderboard(t.regions, t.districts, t.projects)


def market_pulse(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return signals.market_pulse(t.markets, signals.rank_signals(t.districts, signals.DISTRICT))


def district_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.district_movers(signals.rank_signals(_tables(spark, source_dir).districts, signals.DISTRICT))


def region_trend_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return signals.region_trend_grid(t.regions, t.calendar, reports.latest_week_column(t.regions),
                                     DEFAULT_TYPE, DEFAULT_SEGMENT)


def search_projects(spark: SparkSession, source_dir: str, query: str = "") -> DataFrame:
    t = _tables(spark, source_dir)
    sig = _project_signals(t)
    return signals.search_projects(sig, query, reports.latest_week_column(t.projects),
                                   DEFAULT_TYPE, DEFAULT_SEGMENT)


def project_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return signals.project_drilldown(t.top_project_trends, t.districts, featured_project(t.projects),
                                     DEFAULT_TYPE, DEFAULT_SEGMENT)


def _project_signals(t: DerivedTables) -> DataFrame:
    return signals.rank_signals(t.projects, signals.PROJECT)


def _watch_population(spark: SparkSession, source_dir: str) -> DataFrame:
    # At most k rows per slice: ranked with windows.
    t = _tables(spark, source_dir)
    return signals.rank_signals(t.top_projects, signals.TOP_PROJECTS)


def watch_new_stress(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.watch_new_stress(_watch_population(spark, source_dir), WatchRules())


def watch_persistent(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.watch_persistent(_watch_population(spark, source_dir), WatchRules())


def watch_deterioration(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.watch_deterioration(_watch_population(spark, source_dir), WatchRules())


def watch_easing(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.watch_easing(_watch_population(spark, source_dir), WatchRules())


def watch_low_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.watch_low_confidence(_watch_population(spark, source_dir), WatchRules())


# ---------------------------------------------------------------- extracts

LIMITS = ExportLimits()


def top_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).top_projects


def top_project_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).top_project_trends


def top_price_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.top_price_cuts(_tables(spark, source_dir).price_cuts, LIMITS.top_price_cuts)


def top_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.top_duplicate_clusters(_tables(spark, source_dir).clusters,
                                           LIMITS.top_duplicates)


def top_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.top_agents(_tables(spark, source_dir).agents,
                               LIMITS.top_agents_min_listings, LIMITS.top_agents)


# ---------------------------------------------------------------- reports

def available_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.available_weeks(_tables(spark, source_dir).calendar)


def market_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.market_trend(_tables(spark, source_dir).markets)


def project_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.project_report(_tables(spark, source_dir).projects)


def district_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.district_report(_tables(spark, source_dir).districts)


def price_cut_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_cut_report(_tables(spark, source_dir).price_cuts)


def project_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.project_options(_tables(spark, source_dir).projects)


def project_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.project_trend(t.projects, featured_project(t.projects))


def project_cut_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.project_cut_history(t.price_cuts, featured_project(t.projects))


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_report(_tables(spark, source_dir).clusters)


def agent_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.agent_report(_tables(spark, source_dir).agents)


def market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.market_report(t.projects, t.districts, t.price_cuts, t.clusters, t.agents,
                                 (DEFAULT_TYPE, DEFAULT_SEGMENT), reports.latest_week_column(t.markets))


def headline_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.headline_totals(_tables(spark, source_dir).districts)


def latest_district_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latest_district_pressure(_tables(spark, source_dir).districts)


def price_cut_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_cut_quality_summary(_tables(spark, source_dir).price_cuts)


def dashboard_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dashboard_slice(_tables(spark, source_dir).districts)


# ---------------------------------------------------------------- pipeline, audit, streams

def build_derived_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.build_derived_tables(spark, source_dir)


def refresh_and_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.refresh_and_export(spark, source_dir)


def export_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    root = default_output_root(spark)
    folder, _ = build._build(spark, source_dir, root, "parquet", build._utc_now)
    return build.export_bundle(spark, build.tables_in(spark, folder), root)


def export_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.refresh_and_export(spark, source_dir)


def observation_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    dropped = audit.observation_drop_audit(s.observations, s.identities)
    folder = f"{default_output_root(spark)}/quarantine/{new_build_id(build._utc_now())}"
    return write_table(dropped, folder, "observation_drop_audit")


def crawl_run_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.crawl_run_coverage(read_crawl_runs(spark, source_dir), read_sources(spark, source_dir).observations)


def stream_snapshot_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.stream_snapshot_ingest(spark, source_dir)


def stream_week_listing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.stream_week_listing_counts(spark, source_dir)
