"""Quarantine report of raw observations that do not reach the panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.config import PanelRules
from listingpulse.functions.dates import epoch_seconds_sql
from listingpulse.operators.panel import WEEK, eligible_week_condition, observation_order
from listingpulse.operators.rollups import null_safe_join

#: Parts that the rows without a complete key are dealt into.
SALT_BUCKETS = 64

AUDIT_COLUMNS = ["run_id", "snapshot_week_id", "snapshot_date", "listing_id", "listing_type",
                 "price_value", "scraped_at", "drop_reason"]


def flag_first_per_key(df: DataFrame, keys: list[str], order: list[Column], flag: str) -> DataFrame:
    """Adds boolean ``flag``: true on exactly one row per key, the first by ``order``.

    Complete keys are ranked with one window. Rows with a NULL key part share one
    group, possibly huge, so they are ranked within salted sub-groups first and
    the sub-group winners are ranked again.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    by_key = Window.partitionBy(*keys).orderBy(*order)
    full = df.where(complete).withColumn(flag, F.row_number().over(by_key) == 1)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SALT_BUCKETS))
    local = df.where(~complete).withColumn("_salt", salt).withColumn(
        "_lrn", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
    losers = local.where("_lrn > 1").withColumn(flag, F.lit(False))
    winners = local.where("_lrn = 1").withColumn(flag, F.row_number().over(by_key) == 1)
    partial = losers.unionByName(winners).drop("_salt", "_lrn")
    return full.unionByName(partial)


def observation_drop_audit(observations: DataFrame, identities: DataFrame,
                           rules: PanelRules = PanelRules()) -> DataFrame:
    """Every raw observation missing from the panel, with the first reason it was dropped.

    Reasons in order: ``ineligible_week``, ``null_price``, ``superseded_scrape``
    (not the scrape kept for its week and listing), ``no_identity``. Exact repeat
    rows each appear.
    """
    eligible = eligible_week_condition(observations, rules)
    rows = observations.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    candidates = rows.where(F.col("_eligible") & F.col("price_value").isNotNull())
    others = rows.where(~(F.col("_eligible") & F.col("price_value").isNotNull())).withColumn(
        "_kept", F.lit(False))
    ranked = flag_first_per_key(candidates, [WEEK, "listing_id"], observation_order(), "_kept").unionByName(others)
    known = identities.where(F.col("listing_id").isNotNull()).select(
        F.col("listing_id").alias("_known_id")).distinct().withColumn("_part", F.lit(0))
    # Rows without an id match nothing; the second key keeps them from meeting in one task.
    part = F.expr(f"if(listing_id IS NULL, 1 + pmod(xxhash64(run_id, scraped_at, price_value), {SALT_BUCKETS}), 0)")
    ranked = ranked.withColumn("_spread", part.cast("int")).join(
        known, F.expr("listing_id = _known_id AND _spread = _part"), "left")
    reason = (
        F.when(~F.col("_eligible"), F.lit("ineligible_week"))
        .when(F.col("price_value").isNull(), F.lit("null_price"))
        .when(~F.col("_kept"), F.lit("superseded_scrape"))
        .when(F.col("_known_id").isNull(), F.lit("no_identity"))
    )
    return ranked.withColumn("drop_reason", reason).where(F.col("drop_reason").isNotNull()).select(*AUDIT_COLUMNS)


def crawl_run_coverage(crawl_runs: DataFrame, observations: DataFrame) -> DataFrame:
    """What every crawl run reported against the scrapes it left.

    A run may send several reports, exact repeats counting once; runs without an id form one
    run. Lost pages show as ``missing_rows``, so that they are not read as disappeared listings.
    """
    runs = crawl_runs.distinct().groupBy("run_id").agg(*[F.expr(e) for e in (
        "count(1) AS reports", "count_if(finished_at IS NULL) AS unfinished_reports", "min(shard) AS shard",
        f"min({WEEK}) AS {WEEK}", "min(started_at) AS started_at", "max(finished_at) AS finished_at",
        "sum(rows_stored) AS reported_rows")])
    spans = runs.selectExpr("run_id", f"{WEEK} AS _week", f"{epoch_seconds_sql('started_at')} AS _start",
                            f"{epoch_seconds_sql('finished_at')} AS _end")
    scrapes = observations.selectExpr("run_id", WEEK, f"{epoch_seconds_sql('scraped_at')} AS _at")
    found = null_safe_join(scrapes, spans, ["run_id"], null_safe=("run_id",)).groupBy("run_id").agg(*[F.expr(e) for e in (
        "count(1) AS found_rows", f"count_if(_week IS NOT NULL AND NOT ({WEEK} <=> _week)) AS other_week_rows",
        "count_if(_at < _start OR _at > _end) AS outside_rows")]).withColumnRenamed("run_id", "_found_id")
    both = runs.join(found, F.expr("run_id <=> _found_id"), "full")
    return both.selectExpr(
        "coalesce(run_id, _found_id) AS run_id", "shard", WEEK, "started_at", "finished_at",
        "coalesce(reports, 0) AS reports", "coalesce(unfinished_reports, 0) AS unfinished_reports", "reported_rows",
        "coalesce(found_rows, 0) AS found_rows", "reported_rows - coalesce(found_rows, 0) AS missing_rows",
        "coalesce(other_week_rows, 0) AS other_week_rows", "coalesce(outside_rows, 0) AS outside_rows")
