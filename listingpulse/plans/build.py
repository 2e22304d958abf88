"""The weekly full rebuild and the dashboard export.

``build_derived_tables`` reads the sources, writes the panel and the nine tables
derived from it into a new build folder (week-partitioned where the table has a
week), writes the one-row build metadata, and commits the build. Each table is
written once and later tables are computed from the written copies, so the
writes double as the job's materialisation. The panel's files also hold the next week in
which a listing is seen; it is not in the recorded schema, so readers get the panel alone. ``export_bundle`` writes one JSON
Lines dataset per dashboard section from a committed build and commits the
bundle the same way.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listingpulse.config import ExportLimits
from listingpulse.operators import extracts
from listingpulse.operators.panel import WEEK
from listingpulse.plans.staging import stage
from listingpulse.plans.tables import DerivedTables
from listingpulse.sources.readers import read_sources
from listingpulse.sources.sinks import (
    commit, current_output, default_output_root, new_build_id, read_folder_table, read_table, utc_text,
    write_json_section, write_schemas, write_table,
)

DERIVED_TABLE_NAMES = [
    "listing_week_panel", "week_calendar", "disappeared_listings", "duplicate_clusters",
    "project_week_metrics", "district_week_metrics", "region_week_metrics", "market_week_metrics",
    "price_cut_events", "agent_project_week_metrics",
]
UNPARTITIONED = {"week_calendar", "etl_metadata"}


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def build_derived_tables(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    fmt: str = "parquet",
    clock: Callable[[], dt.datetime] = _utc_now,
) -> DataFrame:
    """Full rebuild; returns the build metadata row of the committed build.

    Fails before writing anything when observations or identities are missing.
    """
    return _build(spark, source_dir, output_root, fmt, clock)[1]


def _build(spark, source_dir, output_root, fmt, clock) -> tuple[str, DataFrame]:
    sources = read_sources(spark, source_dir, fmt)
    root = (output_root or default_output_root(spark)).rstrip("/")
    now = clock()
    build_id = new_build_id(now)
    folder = f"{root}/builds/{build_id}"

    def write(df: DataFrame, name: str) -> DataFrame:
        part = None if name in UNPARTITIONED or WEEK not in df.columns else [WEEK]
        return write_table(df, folder, name, part)

    tables = DerivedTables(sources, stager=write)
    written = {
        "listing_week_panel": tables.panel,
        "week_calendar": write(tables.calendar, "week_calendar"),
        "disappeared_listings": tables.staged_disappeared,
        "duplicate_clusters": tables.staged_clusters,
        "project_week_metrics": tables.projects,
        "district_week_metrics": tables.districts,
        "region_week_metrics": tables.regions,
        "market_week_metrics": tables.markets,
        "price_cut_events": write(tables.price_cuts, "price_cut_events"),
        "agent_project_week_metrics": tables.agents,
    }
    panel = written["listing_week_panel"]
    metadata = panel.agg(
        F.countDistinct(WEEK).alias("snapshot_weeks"),
        F.count(F.lit(1)).alias("listing_week_rows"),
    ).select(
        F.lit(utc_text(now)).alias("built_at_utc"),
        F.lit(source_dir).alias("source_path"),
        "snapshot_weeks", "listing_week_rows",
    )
    written["etl_metadata"] = write_table(metadata.coalesce(1), folder, "etl_metadata")
    write_schemas(spark, folder, written)
    commit(spark, f"{root}/_builds", build_id, utc_text(now), folder)
    return folder, written["etl_metadata"]


def tables_in(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of one build folder, by name."""
    return {name: read_folder_table(spark, folder, name) for name in DERIVED_TABLE_NAMES + ["etl_metadata"]}


def built_tables(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The tables of the newest committed build, by name."""
    return {name: read_table(spark, output_root, name) for name in DERIVED_TABLE_NAMES + ["etl_metadata"]}


BUNDLE_SECTIONS = [
    "metadata", "latestWeek", "weeks", "market", "regions", "districts", "projects",
    "projectTrends", "priceCuts", "duplicates", "agents",
]
MANIFEST_SCHEMA = StructType(
    [StructField("latest_week", StringType(), True)]
    + [StructField(c, LongType(), True) for c in (
        "market", "regions", "districts", "projects", "project_trends", "price_cuts", "duplicates", "agents")]
)
MANIFEST_SECTIONS = {
    "market": "market", "regions": "regions", "districts": "districts", "projects": "projects",
    "project_trends": "projectTrends", "price_cuts": "priceCuts", "duplicates": "duplicates",
    "agents": "agents",
}


def bundle_sections(tables: dict[str, DataFrame], limits: ExportLimits = ExportLimits()) -> dict[str, DataFrame]:
    """The dashboard sections, each in its published order.

    The top projects serve two sections and are computed once.
    """
    panel = tables["listing_week_panel"]
    by_score = [F.col(WEEK).asc(), F.col("pressure_score").desc_nulls_last(),
                F.col("active_listings").desc_nulls_last()]
    projects = tables["project_week_metrics"]
    top = stage(extracts.top_projects(projects, limits.top_projects), "top_projects")
    slice_rn = [F.col(WEEK).asc(), F.col("listing_type").asc_nulls_first(),
                F.col("property_segment").asc_nulls_first(), F.col("rn").asc()]
    return {
        "metadata": tables["etl_metadata"],
        "latestWeek": panel.agg(F.max(WEEK).alias("latestWeek")),
        "weeks": tables["week_calendar"].orderBy(WEEK),
        "market": tables["market_week_metrics"].orderBy(
            F.col(WEEK).asc(), F.col("listing_type").asc_nulls_first(), F.col("property_segment").asc()),
        "regions": tables["region_week_metrics"].orderBy(*by_score, F.col("region_text").asc()),
        "districts": tables["district_week_metrics"].orderBy(
            *by_score, F.col("district_code").asc_nulls_first(), F.col("district_text").asc()),
        "projects": top.orderBy(*slice_rn),
        "projectTrends": extracts.top_project_trends(projects, top).orderBy(
            F.col("project_uid").asc(), F.col(WEEK).asc(), F.col("listing_type").asc_nulls_first(),
            F.col("property_segment").asc(), F.col("district_code").asc_nulls_first(),
            F.col("district_text").asc()),
        "priceCuts": extracts.top_price_cuts(tables["price_cut_events"], limits.top_price_cuts).orderBy(*slice_rn),
        "duplicates": extracts.top_duplicate_clusters(tables["duplicate_clusters"], limits.top_duplicates)
        .orderBy(*slice_rn),
        "agents": extracts.top_agents(tables["agent_project_week_metrics"], limits.top_agents_min_listings,
                                      limits.top_agents).orderBy(*slice_rn),
    }


SECTION_COUNTS = "section string, row_count long"


def export_bundle(
    spark: SparkSession, tables: dict[str, DataFrame], output_root: str,
    limits: ExportLimits = ExportLimits(), clock: Callable[[], dt.datetime] = _utc_now,
) -> DataFrame:
    """Writes every section and the manifest, commits the bundle, returns rows per section."""
    folder = _export(spark, tables, output_root, limits, clock)
    return spark.read.schema(SECTION_COUNTS).parquet(f"{folder}/_section_counts")


def _export(spark, tables, output_root, limits, clock) -> str:
    """Writes and commits a bundle; returns its folder. Rows are counted while they are written."""
    root = output_root.rstrip("/")
    now = clock()
    bundle_id = new_build_id(now)
    folder = f"{root}/bundles/{bundle_id}"
    written = []
    for name, df in bundle_sections(tables, limits).items():
        rows = Observation()
        write_json_section(df.observe(rows, F.count(F.lit(1)).alias("n")), folder, name)
        written.append((name, rows.get.get("n", 0)))
    counts = write_table(spark.createDataFrame(written, SECTION_COUNTS).coalesce(1), folder, "_section_counts")
    manifest = export_manifest(counts, tables["listing_week_panel"])
    write_json_section(manifest.coalesce(1), folder, "manifest")
    commit(spark, f"{root}/_bundles", bundle_id, utc_text(now), folder)
    return folder


def read_manifest(spark: SparkSession, bundle_folder: str) -> DataFrame:
    """The manifest row of a written bundle."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{bundle_folder}/manifest")


def export_manifest(section_counts: DataFrame, panel: DataFrame) -> DataFrame:
    """One row: the latest week and the row count of each main bundle section."""
    pivot = section_counts.agg(*[
        F.coalesce(F.max(F.when(F.col("section") == sec, F.col("row_count"))), F.lit(0)).cast("long").alias(col)
        for col, sec in MANIFEST_SECTIONS.items()
    ])
    latest = panel.agg(F.max(WEEK)).scalar()
    return pivot.select(latest.alias("latest_week"), *MANIFEST_SECTIONS.keys())


def current_bundle(spark: SparkSession, output_root: str) -> str:
    """Folder of the newest committed bundle."""
    return current_output(spark, f"{output_root.rstrip('/')}/_bundles")


def refresh_and_export(
    spark: SparkSession, source_dir: str, output_root: str | None = None,
    limits: ExportLimits = ExportLimits(), clock: Callable[[], dt.datetime] = _utc_now,
) -> DataFrame:
    """Rebuild, then export from the new build; returns the new bundle's manifest.

    If the build fails nothing is exported, and the previous build and bundle
    stay the committed ones.
    """
    root = (output_root or default_output_root(spark)).rstrip("/")
    folder, _ = _build(spark, source_dir, root, "parquet", clock)
    return read_manifest(spark, _export(spark, tables_in(spark, folder), root, limits, clock))
