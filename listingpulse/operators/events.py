"""Lifecycle events and duplicate detection derived from the panel.

Disappearances come from the same per-listing window the panel already uses
(next observed week of the listing under its type) compared with the calendar's
next week, so no self-join of the panel is needed, and no second window over it
when the panel still has that week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.config import ClusterRules, CutRules, EngineSettings
from listingpulse.functions.numeric import exact_sum_sql, mean_half_up_sql
from listingpulse.operators.grouping import GROUP, dealt_by_project
from listingpulse.operators.panel import NEXT_SEEN, WEEK, cut_quality_flag_sql
from listingpulse.plans.staging import stage

MARKET = ["listing_type", "property_segment"]
SLICE = [WEEK] + MARKET


def week_calendar(panel: DataFrame) -> DataFrame:
    """Per panel week: first date, 1-based position and the next observed week.

    The window has no partition key, but it runs over the week list only (one
    row per week after the aggregate), never over listings.
    """
    # Distinct (week, date) pairs first: a hash aggregate, so only the small
    # distinct set reaches the sort-based min over text.
    weeks = panel.select(WEEK, "snapshot_date").distinct().groupBy(WEEK).agg(
        F.min("snapshot_date").alias("snapshot_date"))
    w = Window.orderBy(WEEK)
    return weeks.select(
        WEEK,
        "snapshot_date",
        F.row_number().over(w).cast("int").alias("week_index"),
        F.lead(WEEK).over(w).alias("next_snapshot_week_id"),
    )


DISAPPEARED_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_id", "listing_type", "property_segment",
    "project_uid", "project_name", "project_group_type", "postal_code", "district_code",
    "district_text", "region_text", "bedrooms", "floor_area_sqft", "last_price_value",
    "last_price_per_area_value", "agent_id", "agency_id", "last_observed_age_days",
]


def disappeared_listings(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listings present in a week and absent, under the same type, in the next week.

    Dated to the week of absence with the last-seen attributes. A NULL type never
    matches, so such a row disappears whenever a next week exists. A panel with the column
    ``NEXT_SEEN`` is only filtered; for others the next week is found first.
    """
    next_seen = NEXT_SEEN if NEXT_SEEN in panel.columns else (
        f"lead({WEEK}) OVER (PARTITION BY listing_id, listing_type ORDER BY {WEEK})")
    seen = panel.selectExpr(*_DISAPPEARED_SOURCE, f"{next_seen} AS _next_seen")
    cal = calendar.alias("c").join(
        calendar.alias("n"), F.col("c.next_snapshot_week_id") == F.col(f"n.{WEEK}"), "inner"
    ).selectExpr(f"c.{WEEK} AS _week", "c.next_snapshot_week_id AS _next_week", "n.snapshot_date AS _next_date")
    gone = seen.join(cal, seen[WEEK] == cal["_week"], "inner").where(
        "listing_type IS NULL OR _next_seen IS NULL OR _next_seen <> _next_week")
    return gone.selectExpr(
        f"_next_week AS {WEEK}", "_next_date AS snapshot_date",
        "listing_id", "listing_type", "property_segment", "project_uid", "project_name",
        "project_group_type", "postal_code", "district_code", "district_text", "region_text",
        "bedrooms", "floor_area_sqft", "price_value AS last_price_value",
        "price_per_area_value AS last_price_per_area_value", "agent_id", "agency_id",
        "age_days AS last_observed_age_days",
    )


_DISAPPEARED_SOURCE = [
    WEEK, "listing_id", "listing_type", "property_segment", "project_uid", "project_name",
    "project_group_type", "postal_code", "district_code", "district_text", "region_text",
    "bedrooms", "floor_area_sqft", "price_value", "price_per_area_value", "agent_id", "agency_id",
    "age_days",
]


PRICE_CUT_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_id", "listing_type", "property_segment",
    "project_uid", "project_name", "project_group_type", "postal_code", "district_text",
    "region_text", "bedrooms", "floor_area_sqft", "prior_price_value", "price_value",
    "price_change_abs", "price_change_pct", "price_per_area_value",
    "prior_price_per_area_value", "age_days", "agent_id", "agency_id", "quality_flag",
]


def price_cut_events(panel: DataFrame, rules: CutRules = CutRules()) -> DataFrame:
    """Every raw price cut with the first artefact rule it certainly meets."""
    exprs = {"quality_flag": f"{cut_quality_flag_sql(rules)} AS quality_flag"}
    return panel.where("is_price_cut = 1").selectExpr(*[exprs.get(c, c) for c in PRICE_CUT_COLUMNS])


CLUSTER_GRAIN = [
    "snapshot_week_id", "listing_type", "property_segment", "project_uid", "bedrooms",
    "area_bucket_sqft", "price_bucket", "agent_id",
]

CLUSTER_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_type", "property_segment", "project_uid",
    "project_name", "project_group_type", "postal_code", "district_text", "region_text",
    "bedrooms", "area_bucket_sqft", "price_bucket", "agent_id", "agency_id",
    "candidate_listing_count", "min_price_value", "max_price_value", "avg_psf", "listing_ids",
]


#: What a cluster shows of its first member, which has the smallest listing id.
_MEMBER = ["listing_id", "snapshot_date", "project_name", "project_group_type", "postal_code", "district_text",
           "region_text", "agency_id"]


def _bucket_sql(value: str, step: int) -> str:
    """Nearest multiple of ``step``, halves rounded away from zero."""
    return f"CAST(round({value} / {float(step)}D, 0) * {step} AS BIGINT)"


def duplicate_clusters(
    panel: DataFrame, rules: ClusterRules = ClusterRules(), settings: EngineSettings = EngineSettings()
) -> DataFrame:
    """Groups of likely duplicate listings within a slice.

    Same project, bedrooms and agent (NULL agents form one group), with area and
    price in the same bucket. Member attributes come from the smallest listing id.
    Listings that are alone in their group, nearly all of them, are dropped before they travel:
    a first pass moves only hashes of the groups, and keeps those that occur often enough.
    """
    base = panel.where(
        "project_uid IS NOT NULL AND bedrooms IS NOT NULL AND floor_area_sqft IS NOT NULL "
        "AND price_value IS NOT NULL"
    ).selectExpr(
        WEEK, "listing_type", "property_segment", "project_uid", "bedrooms", "agent_id",
        f"{_bucket_sql('floor_area_sqft', rules.area_step)} AS area_bucket_sqft",
        f"{_bucket_sql('price_value', rules.price_step)} AS price_bucket",
        "price_value", "price_per_area_value", *_MEMBER,
    ).withColumn("_hash", F.expr(f"xxhash64({', '.join(CLUSTER_GRAIN)})"))
    often = base.groupBy("_hash").agg(F.expr("count(1) AS _n")).where(f"_n >= {rules.min_size}").select("_hash")
    base = base.join(stage(often, "repeated_groups"), "_hash", "left_semi").drop("_hash")
    alike = dealt_by_project(base, CLUSTER_GRAIN).selectExpr(
        "*", f"count(1) OVER (PARTITION BY {GROUP}, {', '.join(CLUSTER_GRAIN)}) AS _size",
    ).where(f"_size >= {rules.min_size}").selectExpr("*", f"struct({', '.join(_MEMBER)}) AS _member")
    grouped = alike.groupBy(*CLUSTER_GRAIN).agg(
        F.expr("count(1) AS candidate_listing_count"),
        F.expr("min(price_value) AS min_price_value"),
        F.expr("max(price_value) AS max_price_value"),
        F.expr(f"{exact_sum_sql('price_per_area_value', settings.value_scale)} AS _psf_sum"),
        F.expr("count(price_per_area_value) AS _psf_n"),
        F.expr("min(_member) AS _first"),
        F.expr("sort_array(collect_list(listing_id)) AS _ids"),
    )
    first = {c: f"_first.{c} AS {c}" for c in (
        "snapshot_date", "project_name", "project_group_type", "postal_code", "district_text",
        "region_text", "agency_id")}
    first["avg_psf"] = f"{mean_half_up_sql('_psf_sum', '_psf_n', settings.value_scale, 2)} AS avg_psf"
    first["listing_ids"] = "array_join(_ids, ',') AS listing_ids"
    return grouped.selectExpr(*[first.get(c, c) for c in CLUSTER_COLUMNS])
