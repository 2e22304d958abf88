"""Parameterised report queries over the derived tables.

Reports take a week as text, as a Column (for instance a scalar subquery), or
None for the latest week; the latest week is then a scalar subquery, so no value
passes through the Spark driver. Row limits are part of each report's definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.config import ExportLimits
from listingpulse.functions.numeric import mean_half_up, pct_change_half_up, percent_half_up, ratio_half_up
from listingpulse.operators.events import CLUSTER_GRAIN, SLICE
from listingpulse.operators.panel import WEEK
from listingpulse.operators.rollups import AGENT_KEYS, PROJECT_KEYS, null_safe_join

LIMITS = ExportLimits()


class EmptyPanelError(LookupError):
    """Raised when the latest week is asked of an empty table."""


def latest_week_column(df: DataFrame) -> Column:
    """Scalar subquery: the greatest week id of ``df`` (NULL when empty)."""
    return df.agg(F.max(WEEK)).scalar()


def _week(df: DataFrame, week: str | Column | None) -> Column:
    if week is None:
        return latest_week_column(df)
    return F.lit(week) if isinstance(week, str) else week


Market = tuple[str, str]
Ordered = tuple[DataFrame, list[Column]]


def in_market(df: DataFrame, market: Market | None) -> DataFrame:
    """Rows of one (listing type, property segment); blank labels pass, None keeps every row."""
    for c, value in zip(("listing_type", "property_segment"), market or ()):
        df = df.where(F.col(c).isNull() | (F.col(c) == "") | (F.col(c) == value))
    return df


def latest_week(df: DataFrame) -> str:
    """The greatest week id as a value; raises ``EmptyPanelError`` when there is none."""
    row = df.agg(F.max(WEEK).alias("w")).first()
    if row is None or row["w"] is None:
        raise EmptyPanelError("no snapshot week available")
    return row["w"]


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def available_weeks(calendar: DataFrame) -> DataFrame:
    """Weeks newest first, the greatest flagged ``is_latest``."""
    latest = latest_week_column(calendar)
    return calendar.select(WEEK, (F.col(WEEK) == latest).alias("is_latest")).orderBy(F.col(WEEK).desc())


def mask_first_week(df: DataFrame, columns: list[str], first_week: Column) -> DataFrame:
    """NULLs the given columns in ``first_week``, where nothing precedes them."""
    return df.withColumns({c: F.when(F.col(WEEK) != first_week, F.col(c)) for c in columns})


def market_trend(markets: DataFrame) -> DataFrame:
    """Weekly market series; counts with no preceding week are NULL in the first week."""
    first = markets.agg(F.min(WEEK)).scalar()
    masked = mask_first_week(
        markets, ["new_listings", "disappeared_listings", "price_cut_listings", "price_cut_rate"], first)
    return masked.orderBy(*_asc(SLICE))


def _project_rows(projects: DataFrame, week: str | Column | None, market: Market | None, min_listings: int) -> Ordered:
    wk = _week(projects, week)
    rows = projects.where((F.col(WEEK) == wk) & (F.col("active_listings") >= min_listings))
    order = [F.col("active_listings").desc_nulls_last(), F.col("pressure_score").desc_nulls_last(),
             F.col("price_cut_listings").desc_nulls_last(), *_asc(PROJECT_KEYS)]
    return in_market(rows, market), order


def project_report(projects: DataFrame, week: str | Column | None = None,
                   min_listings: int = LIMITS.report_min_listings,
                   limit: int = LIMITS.project_report_rows,
                   market: Market | None = None) -> DataFrame:
    """Largest project groups of a week, with pressure and cut figures."""
    rows, order = _project_rows(projects, week, market, min_listings)
    return rows.orderBy(*order).limit(limit).select(
        "listing_type", "property_segment", "project_uid", "project_name", "project_group_type",
        "postal_code", "district_code", "district_text", "region_text", "pressure_score",
        "active_listings",
        percent_half_up("price_cut_rate", 1).alias("price_cut_rate_pct"),
        percent_half_up("stale_60d_share", 1).alias("stale_60d_pct"),
        percent_half_up("top_agent_share", 1).alias("top_agent_pct"),
        "duplicate_candidate_listings", "price_cut_listings", "avg_price", "avg_psf",
        "distinct_agents", "distinct_agencies", "duplicate_cluster_count",
    )


def _district_rows(districts: DataFrame, week: str | Column | None, market: Market | None) -> Ordered:
    wk = _week(districts, week)
    order = [F.col("pressure_score").desc_nulls_last(), F.col("active_listings").desc_nulls_last(),
             *_asc(["listing_type", "property_segment", "district_code", "district_text"])]
    return in_market(districts.where(F.col(WEEK) == wk), market), order


def district_report(districts: DataFrame, week: str | Column | None = None,
                    market: Market | None = None) -> DataFrame:
    """Every district row of a week, by pressure."""
    rows, order = _district_rows(districts, week, market)
    return rows.orderBy(*order).select(
        "listing_type", "property_segment", "district_code", "district_text", "region_text",
        "pressure_score", "active_listings",
        percent_half_up("price_cut_rate", 1).alias("price_cut_rate_pct"),
        percent_half_up("stale_60d_share", 1).alias("stale_60d_pct"),
        "duplicate_candidate_listings", "price_cut_listings", "avg_price", "avg_psf",
        "distinct_projects", "distinct_agents",
    )


def _price_cut_rows(cuts: DataFrame, week: str | Column | None, market: Market | None) -> Ordered:
    wk = _week(cuts, week)
    rows = cuts.where((F.col(WEEK) == wk) & (F.col("quality_flag") == "ok")).withColumn(
        "price_change_pct", pct_change_half_up("price_value", "prior_price_value", 2))
    order = [F.col("price_change_pct").asc_nulls_first(), *_asc(["listing_type", "listing_id"])]
    return in_market(rows, market), order


def price_cut_report(cuts: DataFrame, week: str | Column | None = None,
                     limit: int = LIMITS.price_cut_report_rows,
                     market: Market | None = None) -> DataFrame:
    """Deepest ``ok`` cuts of a week; percentages at 2 dp also drive the order."""
    rows, order = _price_cut_rows(cuts, week, market)
    return rows.orderBy(*order).limit(limit).select(
        "listing_id", "listing_type", "property_segment", "project_name", "district_text", "bedrooms",
        "floor_area_sqft", "prior_price_value", "price_value", "price_change_abs", "price_change_pct",
        "price_per_area_value", "prior_price_per_area_value", "age_days", "quality_flag",
    )


def project_options(projects: DataFrame, min_listings: int = LIMITS.report_min_listings,
                    limit: int = LIMITS.project_option_rows) -> DataFrame:
    """Project groups offered for drill-down: the biggest of the latest week."""
    wk = latest_week_column(projects)
    rows = projects.where((F.col(WEEK) == wk) & F.col("project_uid").isNotNull()
                          & (F.col("active_listings") >= min_listings))
    order = [F.col("active_listings").desc_nulls_last(), F.col("pressure_score").desc_nulls_last(),
             F.col("project_name").asc_nulls_first(), *_asc(PROJECT_KEYS)]
    return rows.orderBy(*order).limit(limit).select(
        "listing_type", "property_segment", "project_uid", "project_name", "project_group_type",
        "district_code", "district_text", "region_text", "active_listings", "pressure_score",
    )


def project_trend(projects: DataFrame, project_uid: str | Column) -> DataFrame:
    """One project's history across markets, by week; the last row summarises it."""
    uid = F.lit(project_uid) if isinstance(project_uid, str) else project_uid
    return projects.where(F.col("project_uid") == uid).orderBy(
        *_asc([WEEK, "listing_type", "property_segment", "district_code", "district_text"]))


def project_cut_history(cuts: DataFrame, project_uid: str | Column,
                        limit: int = LIMITS.cut_history_rows) -> DataFrame:
    """One project's ``ok`` cuts, newest week first, deepest first within a week."""
    uid = F.lit(project_uid) if isinstance(project_uid, str) else project_uid
    rows = cuts.where((F.col("project_uid") == uid) & (F.col("quality_flag") == "ok")).withColumn(
        "price_change_pct", pct_change_half_up("price_value", "prior_price_value", 2))
    order = [F.col(WEEK).desc_nulls_last(), F.col("price_change_pct").asc_nulls_first(),
             F.col("listing_id").asc_nulls_first()]
    return rows.orderBy(*order).limit(limit).select(
        WEEK, "listing_id", "listing_type", "property_segment", "bedrooms", "floor_area_sqft",
        "prior_price_value", "price_value", "price_change_pct", "age_days", "quality_flag",
    )


def _cluster_rows(clusters: DataFrame, week: str | Column | None, market: Market | None) -> Ordered:
    wk = _week(clusters, week)
    order = [F.col("candidate_listing_count").desc_nulls_last(), F.col("project_name").asc_nulls_first(),
             *_asc(CLUSTER_GRAIN)]
    return in_market(clusters.where(F.col(WEEK) == wk), market), order


def duplicate_report(clusters: DataFrame, week: str | Column | None = None,
                     limit: int = LIMITS.duplicate_report_rows,
                     market: Market | None = None) -> DataFrame:
    """Largest duplicate clusters of a week."""
    rows, order = _cluster_rows(clusters, week, market)
    return rows.orderBy(*order).limit(limit).select(
        "listing_type", "property_segment", "project_uid", "project_name", "district_text", "bedrooms",
        "area_bucket_sqft", "price_bucket", "agent_id", "candidate_listing_count", "min_price_value",
        "max_price_value", "avg_psf", "listing_ids",
    )


def _agent_rows(agents: DataFrame, week: str | Column | None, market: Market | None, min_listings: int) -> Ordered:
    wk = _week(agents, week)
    rows = agents.where((F.col(WEEK) == wk) & (F.col("active_listings") >= min_listings))
    order = [F.col("active_listings").desc_nulls_last(), F.col("price_cut_listings").desc_nulls_last(),
             *_asc(AGENT_KEYS)]
    return in_market(rows, market), order


def agent_report(agents: DataFrame, week: str | Column | None = None,
                 min_listings: int = LIMITS.report_min_listings,
                 limit: int = LIMITS.agent_report_rows,
                 market: Market | None = None) -> DataFrame:
    """Agents with most active listings per project group in a week."""
    rows, order = _agent_rows(agents, week, market, min_listings)
    return rows.orderBy(*order).limit(limit).select(
        "listing_type", "property_segment", "project_uid", "project_name", "project_group_type",
        "postal_code", "district_text", "agent_id", "agent_license", "agency_id", "active_listings",
        "price_cut_listings", "avg_psf", percent_half_up("stale_60d_share", 1).alias("stale_60d_pct"),
    )


MARKET_REPORT_COLUMNS = {
    "listing_type": "string", "property_segment": "string", "project_uid": "string", "project_name": "string",
    "district_text": "string", "listing_id": "bigint", "agent_id": "bigint", "listings": "bigint",
    "price_cut_listings": "bigint", "pressure_score": "double", "price_change_pct": "double", "avg_psf": "double",
}


def market_report(projects: DataFrame, districts: DataFrame, cuts: DataFrame, clusters: DataFrame,
                  agents: DataFrame, market: Market, week: str | Column | None = None,
                  limits: ExportLimits = LIMITS) -> DataFrame:
    """The five weekly reports of one market in one table, each row with its place in its report.

    The market is chosen before any row limit, so a report is full whenever the market has
    enough rows. Rows are cut to the report before they are numbered.
    """
    wk = _week(projects, week)
    least = limits.report_min_listings

    def lines(report: str, ordered: Ordered, limit: int | None, listings: str = "active_listings") -> DataFrame:
        rows, order = ordered
        top = rows if limit is None else rows.orderBy(*order).limit(limit)
        top = top.withColumns({"position": F.row_number().over(Window.orderBy(*order)), "listings": F.expr(listings)})
        return top.selectExpr(f"'{report}' AS report", "position", *[
            f"CAST({c if c in top.columns else 'NULL'} AS {kind}) AS {c}" for c, kind in MARKET_REPORT_COLUMNS.items()])

    return (
        lines("projects", _project_rows(projects, wk, market, least), limits.project_report_rows)
        .unionByName(lines("districts", _district_rows(districts, wk, market), None))
        .unionByName(lines("price_cuts", _price_cut_rows(cuts, wk, market), limits.price_cut_report_rows, "NULL"))
        .unionByName(lines("duplicates", _cluster_rows(clusters, wk, market), limits.duplicate_report_rows,
                           "candidate_listing_count"))
        .unionByName(lines("agents", _agent_rows(agents, wk, market, least), limits.agent_report_rows))
        .orderBy("report", "position")
    )


def headline_totals(districts: DataFrame) -> DataFrame:
    """Per week: totals over all district rows and the mean district score.

    The earliest week has nothing before it, so its new, disappeared and cut
    totals are NULL.
    """
    g = districts.groupBy(WEEK).agg(
        F.sum("active_listings").cast("long").alias("active_listings"),
        F.sum("new_listings").cast("long").alias("new_listings"),
        F.sum("disappeared_listings").cast("long").alias("disappeared_listings"),
        F.sum("price_cut_listings").cast("long").alias("price_cut_listings"),
        F.sum(F.col("pressure_score").cast("decimal(20,2)")).alias("_score_sum"),
        F.count("pressure_score").alias("_score_n"),
    )
    first = districts.agg(F.min(WEEK)).scalar()
    g = mask_first_week(g, ["new_listings", "disappeared_listings", "price_cut_listings"], first)
    return g.select(
        WEEK, "active_listings", "new_listings", "disappeared_listings", "price_cut_listings",
        mean_half_up("_score_sum", "_score_n", 2, 2).alias("avg_district_pressure"),
    ).orderBy(WEEK)


def latest_district_pressure(districts: DataFrame) -> DataFrame:
    """District rows of the latest week, ranked by pressure within each market."""
    latest = latest_week_column(districts)
    w = Window.partitionBy("listing_type", "property_segment").orderBy(
        F.col("pressure_score").desc_nulls_last(), F.col("active_listings").desc_nulls_last(),
        *_asc(["district_code", "district_text"]))
    return districts.where(F.col(WEEK) == latest).select(
        WEEK, "listing_type", "property_segment", "district_code", "district_text", "region_text",
        "active_listings", "price_cut_rate", "stale_60d_share", "duplicate_candidate_listings",
        "pressure_score", F.row_number().over(w).cast("int").alias("rank"),
    )


def price_cut_quality_summary(cuts: DataFrame) -> DataFrame:
    """Raw cuts per slice and quality flag, with their share of the slice's cuts."""
    g = cuts.groupBy(*SLICE, "quality_flag").agg(
        F.count(F.lit(1)).alias("cut_events"),
        F.countDistinct("listing_id").alias("listings"),
    )
    totals = g.groupBy(*SLICE).agg(F.sum("cut_events").alias("_slice_cuts"))
    g = null_safe_join(g, totals, SLICE, "left", null_safe=("listing_type",))
    return g.select(*SLICE, "quality_flag", "cut_events", "listings",
                    ratio_half_up("cut_events", "_slice_cuts", 4).alias("share_of_week_cuts"))


def dashboard_slice(districts: DataFrame, week: str | Column | None = None,
                    listing_type: str = "SALE", segment: str = "PRIVATE_NON_LANDED") -> DataFrame:
    """District rows of one week and market; blank market labels pass the filter."""
    wk = _week(districts, week)
    return in_market(districts.where(F.col(WEEK) == wk), (listing_type, segment))


def listing_history(panel: DataFrame, gone: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each listing's life under one type: weeks seen, disappearances, cuts, first and last price.

    Weeks are aggregated by their calendar position (the order of the week labels)
    so the per-listing aggregate keeps fixed-width buffers and runs as a hash
    aggregate; the calendar, one row per week, maps positions back to labels.
    """
    keys = ["listing_id", "listing_type"]
    cal = calendar.select(WEEK, "week_index")
    indexed = panel.select(*keys, WEEK, "price_value", "is_price_cut", "is_clean_price_cut").join(cal, WEEK)
    g = indexed.groupBy(*keys).agg(*[F.expr(e) for e in (
        "min(week_index) AS _first", "max(week_index) AS _last", "count(1) AS weeks_observed",
        "CAST(sum(is_price_cut) AS BIGINT) AS raw_cuts", "CAST(sum(is_clean_price_cut) AS BIGINT) AS clean_cuts",
        "min_by(price_value, week_index) AS first_price", "max_by(price_value, week_index) AS last_price",
    )])
    labels = calendar.select(F.col("week_index").alias("_i"), F.col(WEEK).alias("_label"))
    g = g.join(labels.alias("f"), F.col("_first") == F.col("f._i")).select(
        *g.columns, F.col("f._label").alias("first_week"))
    g = g.join(labels.alias("l"), F.col("_last") == F.col("l._i")).select(
        *g.columns, F.col("l._label").alias("last_week"))
    d = gone.groupBy(*keys).agg(F.expr("count(1) AS _gone"))
    g = null_safe_join(g, d, keys, "left", null_safe=("listing_type",))
    return g.select(
        "listing_id", "listing_type", "first_week", "last_week", "weeks_observed",
        F.coalesce(F.col("_gone"), F.lit(0)).cast("long").alias("disappearances"),
        "raw_cuts", "clean_cuts", "first_price", "last_price",
    )
