"""Merging newly arrived snapshot rows into a stored panel.

The store under ``store_root`` keeps three versioned datasets and a commit log:

- ``scrapes``: the latest priced scrape per (week label, listing), every label;
- ``labels``: every week label seen, which decides week eligibility;
- ``panel``: the listing-by-week panel, partitioned by week.

An upsert dedups the new rows, merges them into the scrape versions of the
labels they touch, re-derives the panel from the merged scrapes and the current
identities, and writes only the weeks whose panel rows changed (new weeks, late
scrapes, changed identities or lookup, shifted prior prices or newness, weeks
that became ineligible). New files go to a fresh version folder; the commit log
is appended last, so a stopped upsert leaves the store as it was and can simply
be rerun. Merging the same rows again changes no panel week.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listingpulse.operators.dedup import first_per_group
from listingpulse.operators.panel import OBSERVATION_OUTPUT, PANEL_COLUMNS, WEEK, listing_week_panel, observation_order
from listingpulse.plans.staging import stage
from listingpulse.sources.sinks import new_build_id

LOG_SCHEMA = StructType([
    StructField("version", StringType(), False),
    StructField("dataset", StringType(), False),
    StructField("key", StringType(), True),
    StructField("path", StringType(), True),
    StructField("rows", LongType(), True),
])


def _log(spark: SparkSession, store_root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).json(f"{store_root}/_commits")


def _current_entries(spark: SparkSession, store_root: str) -> list:
    """Newest commit entry per (dataset, key): at most one per week label, so small."""
    try:
        log = _log(spark, store_root)
        newest = log.groupBy("dataset", "key").agg(F.max("version").alias("version"))
        return newest.join(log, ["dataset", "key", "version"], "inner").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # a damaged log is not an empty store
            raise
        return []


def _read_versions(spark: SparkSession, entries: list, dataset: str, schema: StructType,
                   by_week: bool = True) -> DataFrame:
    """Union of the current version of every key of a dataset (tombstones skipped).

    Week-keyed datasets are read with a partition filter on the weeks each
    version folder is current for.
    """
    by_path: dict[str, list[str]] = {}
    for e in entries:
        if e["dataset"] == dataset and e["path"] is not None:
            by_path.setdefault(e["path"], []).append(e["key"])
    parts = [
        spark.read.schema(schema).parquet(p).where(F.col(WEEK).isin(keys)) if by_week
        else spark.read.schema(schema).parquet(p)
        for p, keys in sorted(by_path.items())
    ]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def stored_panel(spark: SparkSession, store_root: str, schema: StructType) -> DataFrame:
    """The panel as of the newest commit."""
    return _read_versions(spark, _current_entries(spark, store_root), "panel", schema).select(*PANEL_COLUMNS)


def _week_digests(panel: DataFrame) -> DataFrame:
    """Per week, its number of rows and two sums of 64-bit row hashes, 128 bits in all.

    A hash passes over NULLs, so the columns that are NULL are hashed as well.
    """
    nulls = ", ".join(f"{c} IS NULL" for c in PANEL_COLUMNS)
    columns = ", ".join(PANEL_COLUMNS)
    return panel.groupBy(WEEK).agg(F.struct(F.count(F.lit(1)), *[
        F.expr(f"sum(CAST(xxhash64({salt}, {nulls}, {columns}) AS DECIMAL(38,0)))") for salt in (1, 2)]).alias("digest"))


def _changed_weeks(new: DataFrame, old: DataFrame) -> DataFrame:
    """Weeks with any row added, removed or different.

    Weeks are compared by digest, which each task adds up where it reads the rows, so no panel row travels.
    """
    was = _week_digests(old).select(F.col(WEEK).alias("_week"), F.col("digest").alias("_was"))
    both = _week_digests(new).join(was, F.col(WEEK) == F.col("_week"), "full_outer")
    return both.where("NOT (digest <=> _was)").select(F.coalesce(WEEK, "_week").alias(WEEK))


def upsert_panel(
    spark: SparkSession, store_root: str, new_observations: DataFrame, identities: DataFrame,
    projects: DataFrame | None = None,
) -> DataFrame:
    """Merges ``new_observations`` into the store and returns the stored panel after it."""
    root = store_root.rstrip("/")
    entries = _current_entries(spark, root)
    obs_schema = new_observations.select(*OBSERVATION_OUTPUT).schema
    version = new_build_id(dt.datetime.now(dt.timezone.utc))
    log_rows = []

    # Labels: every non-NULL week label seen so far.
    label_schema = StructType([StructField(WEEK, StringType(), True)])
    old_labels = _read_versions(spark, entries, "labels", label_schema, by_week=False)
    labels = old_labels.unionByName(new_observations.select(WEEK).where(F.col(WEEK).isNotNull())).distinct()
    label_path = f"{root}/labels/v={version}"
    labels.write.mode("errorifexists").parquet(label_path)
    labels = spark.read.schema(label_schema).parquet(label_path)
    log_rows.append((version, "labels", "all", label_path, None))

    # Scrapes: latest priced row per (label, listing), merged only for touched labels.
    fresh = new_observations.select(*OBSERVATION_OUTPUT).where(
        F.col(WEEK).isNotNull() & F.col("listing_id").isNotNull() & F.col("price_value").isNotNull())
    touched = [r[WEEK] for r in fresh.select(WEEK).distinct().collect()]
    scrapes = _read_versions(spark, entries, "scrapes", obs_schema)
    merged = first_per_group(
        scrapes.where(F.col(WEEK).isin(touched)).unionByName(fresh), [F.col(WEEK), F.col("listing_id")], observation_order())
    scrape_path = f"{root}/scrapes/v={version}"
    if touched:
        merged.write.mode("errorifexists").partitionBy(WEEK).parquet(scrape_path)
        log_rows += [(version, "scrapes", w, scrape_path, None) for w in touched]
    current = [e for e in entries if e["dataset"] == "scrapes" and e["key"] not in touched]
    current += [{"dataset": "scrapes", "key": w, "path": scrape_path} for w in touched]
    # Stored scrapes are one per week and listing already: the run only served to choose among several.
    all_scrapes = _read_versions(spark, current, "scrapes", obs_schema).withColumn("run_id", F.lit(None).cast("string"))

    # Panel: re-derive, then rewrite only the weeks that differ from the stored panel.
    panel = stage(listing_week_panel(all_scrapes, identities, projects, labels=labels), "upsert_panel")
    old_panel = _read_versions(spark, entries, "panel", panel.schema).select(*PANEL_COLUMNS)
    changed = [r[WEEK] for r in _changed_weeks(panel, old_panel).collect()]
    if changed:
        panel_path = f"{root}/panel/v={version}"
        rewrite = panel.where(F.col(WEEK).isin(changed))
        rewrite.write.mode("errorifexists").partitionBy(WEEK).parquet(panel_path)
        present = {r[WEEK] for r in spark.read.schema(panel.schema).parquet(panel_path).select(WEEK).distinct().collect()}
        log_rows += [(version, "panel", w, panel_path if w in present else None, None) for w in changed]
    spark.createDataFrame(log_rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_commits")
    return stored_panel(spark, root, panel.schema)
