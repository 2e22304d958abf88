"""Rollups of the panel to project, district, region, market and agent grain.

Projects are added up where their listings lie (``project_totals``), which moves each listing
once, by week and project. Districts, regions and markets are few, so their listings are added
up before the shuffle (``area_totals``) and every level starts from these small sums. Their
agents and agencies come as bitmaps over numbers (``id_bitmaps``) and their projects as marks
(``project_marks``), which both add up from level to level. Means come from exact decimal sums and rates from
integer ratios, event counts are joined on the level's keys, and the pressure score is
computed from per-slice maxima. How each join runs is left to Spark, which knows the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.config import AREA_WEIGHTS, PROJECT_WEIGHTS, EngineSettings, PanelRules, ScoreWeights
from listingpulse.functions.numeric import (
    exact_sum_of_squares, exact_sum_sql, mean_half_up_sql, population_variance_half_up_sql, rate_units_sql,
    ratio_half_up_sql, weighted_sum_half_up_sql,
)
from listingpulse.functions.text import quote
from listingpulse.operators.events import SLICE
from listingpulse.operators.grouping import GROUP, dealt_by_project
from listingpulse.plans.staging import stage

PROJECT_KEYS = [
    "snapshot_week_id", "listing_type", "property_segment", "project_uid", "project_name",
    "project_group_type", "district_code", "district_text", "region_text",
]
DISTRICT_KEYS = ["snapshot_week_id", "listing_type", "property_segment", "district_code", "district_text"]
REGION_KEYS = ["snapshot_week_id", "listing_type", "property_segment", "region_text"]
MARKET_KEYS = list(SLICE)
AGENT_KEYS = [
    "snapshot_week_id", "listing_type", "property_segment", "project_uid", "project_name",
    "project_group_type", "postal_code", "district_text", "agent_id", "agent_license", "agency_id",
]

CORE = [
    "active_listings", "new_listings", "disappeared_listings", "price_cut_listings",
    "price_cut_rate", "stale_60d_share", "stale_90d_share", "avg_price", "avg_psf",
]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
                   null_safe: tuple = ()) -> DataFrame:
    """Join on ``keys``; columns listed in ``null_safe`` match NULL to NULL.

    The right side's keys are renamed in one projection and the condition is one
    SQL expression, so Spark plans a hash or sort-merge join on all keys.
    """
    renamed = right.selectExpr(*[f"`{c}` AS `_r_{c}`" if c in keys else f"`{c}`" for c in right.columns])
    cond = " AND ".join(f"`{k}` {'<=>' if k in null_safe else '='} `_r_{k}`" for k in keys)
    return left.join(renamed, F.expr(cond), how).drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------- shared aggregates

def listing_totals(panel: DataFrame, keys: list[str] = PROJECT_KEYS, settings: EngineSettings = EngineSettings(),
                   more: tuple = ()) -> DataFrame:
    """Counts and exact sums of listings by ``keys``, and ``more`` aggregates; larger groups add them up again."""
    s = settings.value_scale
    return panel.groupBy(*keys).agg(*[F.expr(e) for e in (
        "count(1) AS active_listings",
        "CAST(sum(is_new_this_week) AS BIGINT) AS new_listings",
        "CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings",
        "CAST(sum(is_stale_60d) AS BIGINT) AS _stale60",
        "CAST(sum(is_stale_90d) AS BIGINT) AS _stale90",
        f"{exact_sum_sql('price_value', s)} AS _price_sum",
        "count(price_value) AS _price_n",
        f"{exact_sum_sql('price_per_area_value', s)} AS _psf_sum",
        "count(price_per_area_value) AS _psf_n",
    )], exact_sum_of_squares("price_per_area_value", s).alias("_psf_sq"), *[F.expr(e) for e in more])


COUNTS = ["active_listings", "new_listings", "price_cut_listings"]
HELPERS = ["_stale60", "_stale90", "_price_sum", "_price_n", "_psf_sum", "_psf_n", "_psf_sq"]

#: Aggregates over a group's agents, each with its number of rows ``_n``, and the share they give.
CONCENTRATION = (
    "count(agent_id) AS distinct_agents", "max(CASE WHEN agent_id IS NOT NULL THEN _n END) AS _top", "sum(_n) AS _total")
TOP_SHARE = ratio_half_up_sql("coalesce(_top, 0)", "_total", 4)


def project_totals(panel: DataFrame, settings: EngineSettings = EngineSettings()) -> DataFrame:
    """Sums, first date, postal codes, agents and agencies of each project group per slice.

    Listings are numbered within each agent and each agency of a group, where the group's rows
    lie. The first ones count agents and agencies, and the largest number of an agent is its listings,
    so one aggregate makes everything.
    """
    group = ", ".join([GROUP, *PROJECT_KEYS])
    numbered = dealt_by_project(panel, PROJECT_KEYS).selectExpr("*", *[
        f"row_number() OVER (PARTITION BY {group}, {c}_id ORDER BY {c}_id) AS _{c}_nth" for c in ("agency", "agent")])
    return listing_totals(numbered, [GROUP, *PROJECT_KEYS], settings, more=(
        "min(snapshot_date) AS snapshot_date", "min(postal_code) AS _postal_lo", "max(postal_code) AS _postal_hi",
        "count_if(_agent_nth = 1 AND agent_id IS NOT NULL) AS distinct_agents",
        "max(CASE WHEN agent_id IS NOT NULL THEN _agent_nth END) AS _top", "count(1) AS _total",
        "count_if(_agency_nth = 1 AND agency_id IS NOT NULL) AS distinct_agencies")).drop(GROUP)


#: The districts of each region, which all larger areas are made of.
AREA_KEYS = [*DISTRICT_KEYS, "region_text"]


def area_totals(panel: DataFrame, settings: EngineSettings = EngineSettings()) -> DataFrame:
    """Sums of each area's listings by date: a small table, whatever the number of listings."""
    return listing_totals(panel, [*AREA_KEYS, "snapshot_date"], settings)


#: The mark of a project's first row in each district, region and market of a week, by the level's keys.
PROJECT_MARKS = {tuple(DISTRICT_KEYS): "_in_district", tuple(REGION_KEYS): "_in_region", tuple(MARKET_KEYS): "_in_market"}


def project_marks(panel: DataFrame) -> DataFrame:
    """How many projects each area adds to its district, region and market.

    A project may have listings in several areas, so its first row in each district, region and
    market is marked. Adding up the marks of a level counts its projects, without a distinct count for each.
    """
    project = f"{GROUP}, {', '.join(MARKET_KEYS)}, project_uid"
    rows = dealt_by_project(panel.where("project_uid IS NOT NULL").select(*AREA_KEYS, "project_uid"), [*MARKET_KEYS, "project_uid"])
    # The first two share one sort.
    marked = rows.selectExpr(
        *AREA_KEYS,
        f"row_number() OVER (PARTITION BY {project} ORDER BY region_text, district_code) AS _in_market",
        f"row_number() OVER (PARTITION BY {project}, region_text ORDER BY district_code) AS _in_region",
        f"row_number() OVER (PARTITION BY {project}, district_text, district_code ORDER BY region_text) AS _in_district")
    return marked.groupBy(*AREA_KEYS).agg(*[F.expr(f"count_if({m} = 1) AS {m}") for m in PROJECT_MARKS.values()])


def distinct_projects(marks: DataFrame, keys: list[str]) -> DataFrame:
    """Number of different projects per district, region or market."""
    return marks.groupBy(*keys).agg(F.expr(f"sum({PROJECT_MARKS[tuple(keys)]}) AS distinct_projects"))


def id_bitmaps(panel: DataFrame) -> DataFrame:
    """Which agents and agencies have listings in each area, as bitmaps over their numbers.

    A bitmap covers 32,768 consecutive numbers; numbers further apart have rows of their own.
    """
    positions = panel.selectExpr(
        *AREA_KEYS, "bitmap_bucket_number(agent_id) AS agent_bucket", "bitmap_bit_position(agent_id) AS _agent",
        "bitmap_bucket_number(agency_id) AS agency_bucket", "bitmap_bit_position(agency_id) AS _agency")
    return positions.groupBy(*AREA_KEYS, "agent_bucket", "agency_bucket").agg(
        F.expr("bitmap_construct_agg(_agent) AS agent_bits"), F.expr("bitmap_construct_agg(_agency) AS agency_bits"))


def distinct_ids(bitmaps: DataFrame, keys: list[str], kind: str, name: str) -> DataFrame:
    """Number of different agents or agencies per group, from the merged bitmaps of its areas."""
    merged = bitmaps.groupBy(*keys, f"{kind}_bucket").agg(F.expr(f"bitmap_count(bitmap_or_agg({kind}_bits)) AS _n"))
    return merged.groupBy(*keys).agg(F.expr(f"sum(_n) AS {name}"))


def distinct_values(rows: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Number of different non-NULL values of one column per group, in two hash aggregates."""
    return rows.select(*keys, column).distinct().groupBy(*keys).agg(F.expr(f"count({column}) AS {name}"))


def inventory_columns(scale: int) -> dict[str, str]:
    """Rates to 4 dp and means to 2 dp, rounded half away from zero on exact values (SQL)."""
    return {
        "price_cut_rate": ratio_half_up_sql("price_cut_listings", "active_listings", 4),
        "stale_60d_share": ratio_half_up_sql("_stale60", "active_listings", 4),
        "stale_90d_share": ratio_half_up_sql("_stale90", "active_listings", 4),
        "avg_price": mean_half_up_sql("_price_sum", "_price_n", scale, 2),
        "avg_psf": mean_half_up_sql("_psf_sum", "_psf_n", scale, 2),
    }


def finish(df: DataFrame, columns: list[str], exprs: dict[str, str]) -> DataFrame:
    """Projects ``columns``, computing those listed in ``exprs`` from their SQL."""
    return df.selectExpr(*[f"{exprs[c]} AS {c}" if c in exprs else c for c in columns])


POSTAL_LABEL = ("CASE WHEN _postal_lo IS NULL THEN CAST(NULL AS STRING) "
                "WHEN _postal_lo = _postal_hi THEN _postal_lo ELSE 'multiple' END")


def _event_counts(
    metrics: DataFrame, gone: DataFrame, clusters: DataFrame,
    gone_keys: list[str], gone_null_safe: tuple,
    dup_keys: list[str], with_cluster_count: bool,
) -> DataFrame:
    """Joins pre-aggregated disappearance and cluster counts; missing counts are 0."""
    g = gone.groupBy(*gone_keys).agg(F.expr("count(1) AS _gone"))
    dup_aggs = [F.expr("CAST(sum(candidate_listing_count) AS BIGINT) AS _dup_listings")]
    if with_cluster_count:
        dup_aggs.insert(0, F.expr("count(1) AS _dup_clusters"))
    d = clusters.groupBy(*dup_keys).agg(*dup_aggs)
    out = null_safe_join(metrics, g, gone_keys, "left", gone_null_safe)
    out = null_safe_join(out, d, dup_keys, "left")
    counts = {
        "disappeared_listings": "CAST(coalesce(_gone, 0) AS BIGINT)",
        "duplicate_candidate_listings": "CAST(coalesce(_dup_listings, 0) AS BIGINT)",
    }
    if with_cluster_count:
        counts["duplicate_cluster_count"] = "CAST(coalesce(_dup_clusters, 0) AS BIGINT)"
    keep = [c for c in out.columns if c not in ("_gone", "_dup_listings", "_dup_clusters")]
    return out.selectExpr(*keep, *[f"{e} AS {c}" for c, e in counts.items()])


def pressure_score(metrics: DataFrame, weights: ScoreWeights, share_column: str | None = None) -> DataFrame:
    """Adds the 0-100 ``pressure_score`` (2 dp) from rounded rates and slice maxima.

    ``norm(x) = x / max(x)`` over the slice, 0 when that max is 0. The maxima are one row
    per slice, taken by a partial aggregate and joined back, so no window gathers a whole
    slice in one task. All terms are added exactly and rounded once.
    """
    maxima = metrics.groupBy(*SLICE).agg(
        F.expr("max(active_listings) AS _max_active"),
        F.expr("max(price_cut_rate) AS _max_rate"),
        F.expr("max(duplicate_candidate_listings) AS _max_dup"),
    )
    scored = null_safe_join(metrics, maxima, SLICE, "inner", null_safe=("listing_type",))
    total = weighted_sum_half_up_sql([
        (weights.active, "active_listings", "_max_active"),
        (weights.cut_rate, rate_units_sql("price_cut_rate"), rate_units_sql("_max_rate")),
        (weights.duplicates, "duplicate_candidate_listings", "_max_dup"),
        (1, _share_points_sql(weights, share_column), "10000"),
    ], 2)
    return scored.selectExpr(
        *[c for c in scored.columns if not c.startswith("_max_")], f"{total} AS pressure_score")


def _share_points_sql(weights: ScoreWeights, share_column: str | None) -> str:
    """The terms that need no maximum, in ten-thousandths of a point."""
    stale = f"{weights.stale} * {rate_units_sql('coalesce(stale_60d_share, 0D)')}"
    if share_column is None:
        return stale
    return f"{stale} + {weights.top_agent} * {rate_units_sql(f'coalesce({share_column}, 0D)')}"


# ---------------------------------------------------------------- level pieces

def agent_concentration(panel: DataFrame, keys: list[str] = PROJECT_KEYS) -> DataFrame:
    """``distinct_agents`` and ``top_agent_share``: the largest agent's part of all the group's rows, 4 dp.

    Two partial aggregates: rows per (group, agent), then counts, max and total per group.
    NULL agents count only in the denominator; the share is 0 when the group has no agent.
    """
    per_agent = panel.groupBy(*keys, "agent_id").agg(F.expr("count(1) AS _n"))
    per_group = per_agent.groupBy(*keys).agg(*[F.expr(e) for e in CONCENTRATION])
    return per_group.selectExpr(*keys, "distinct_agents", f"{TOP_SHARE} AS top_agent_share")


def top_agent_share(panel: DataFrame, keys: list[str] = PROJECT_KEYS) -> DataFrame:
    """The agent concentration of each group, without the number of agents."""
    return agent_concentration(panel, keys).drop("distinct_agents")


def psf_variance(panel: DataFrame, keys: list[str] = PROJECT_KEYS,
                 settings: EngineSettings = EngineSettings()) -> DataFrame:
    """Population variance of psf per group, 2 dp; NULL with fewer than two values."""
    s = settings.value_scale
    g = panel.groupBy(*keys).agg(
        F.expr(f"{exact_sum_sql('price_per_area_value', s)} AS _psf_sum"),
        exact_sum_of_squares("price_per_area_value", s).alias("_psf_sq"),
        F.expr("count(price_per_area_value) AS _psf_n"),
    )
    return g.selectExpr(*keys, f"{population_variance_half_up_sql('_psf_sum', '_psf_sq', '_psf_n', s, 2)}"
                               " AS psf_variance")


PROJECT_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_type", "property_segment", "project_uid",
    "project_name", "project_group_type", "district_code", "district_text", "region_text",
    "postal_code", *CORE, "psf_variance", "distinct_agents", "distinct_agencies",
    "top_agent_share", "duplicate_cluster_count", "duplicate_candidate_listings", "pressure_score",
]


def text_labels(panel: DataFrame, keys: list[str], columns: tuple, aggs: tuple) -> DataFrame:
    """Min/max-style text labels per group, computed on the distinct (group, text) values.

    The distinct step is a hash aggregate (text may be a grouping key); only the
    much smaller distinct set goes through the sort-based aggregate that text
    buffers need.
    """
    return panel.select(*keys, *columns).distinct().groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def _grouped(totals: DataFrame, keys: list[str], scale: int, columns: list[str], distinct: tuple = (),
             more: dict[str, str] | None = None, text_columns: tuple = (), text_aggs: tuple = ()) -> DataFrame:
    """Totals added up per group and finished into ``columns``, with the ``distinct`` counts joined.

    Text-valued labels (the first snapshot date and the ``text_aggs``) come from
    ``text_labels`` and are joined back, so the sums run as a hash aggregate. Rates and
    means are finished before the joins: less travels, and each generated method stays
    small enough for the JVM to compile.
    """
    exprs = {**inventory_columns(scale), **(more or {})}
    sums = totals.groupBy(*keys).agg(*[F.expr(f"sum({c}) AS {c}") for c in COUNTS + HELPERS])
    g = sums.selectExpr(*keys, *COUNTS, *[f"{e} AS {c}" for c, e in exprs.items() if c in columns])
    labels = text_labels(totals, keys, ("snapshot_date", *text_columns),
                         ("min(snapshot_date) AS snapshot_date", *text_aggs))
    for part in (labels, *distinct):
        g = null_safe_join(g, part, keys, "inner", null_safe=tuple(keys))
    return g


def project_week_metrics(
    totals: DataFrame, gone: DataFrame, clusters: DataFrame,
    weights: ScoreWeights = PROJECT_WEIGHTS, settings: EngineSettings = EngineSettings(),
) -> DataFrame:
    """Project groups per slice: inventory, lifecycle, concentration, duplicates, score."""
    s = settings.value_scale
    g = finish(totals.where("listing_type IS NOT NULL"), [*PROJECT_KEYS, "snapshot_date", "postal_code", *COUNTS, "price_cut_rate", "stale_60d_share",
                   "stale_90d_share", "avg_price", "avg_psf", "psf_variance", "distinct_agents", "distinct_agencies",
                   "top_agent_share"], {
        **inventory_columns(s),
        "postal_code": POSTAL_LABEL,
        "psf_variance": population_variance_half_up_sql("_psf_sum", "_psf_sq", "_psf_n", s, 2),
        "top_agent_share": TOP_SHARE,
    })
    g = _event_counts(
        g, gone, clusters,
        gone_keys=["snapshot_week_id", "listing_type", "property_segment", "project_uid",
                   "project_name", "district_code", "district_text", "region_text"],
        gone_null_safe=("project_name", "district_code"),
        dup_keys=["snapshot_week_id", "listing_type", "property_segment", "project_uid"],
        with_cluster_count=True,
    )
    # The score reads the groups twice, for the maxima and for each row, so they are computed once.
    g = stage(g, "project_inventory")
    return pressure_score(g, weights, share_column="top_agent_share").select(*PROJECT_COLUMNS)


DISTRICT_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_type", "property_segment", "district_code",
    "district_text", "region_text", *CORE, "distinct_projects", "distinct_agents",
    "distinct_agencies", "duplicate_candidate_listings", "pressure_score",
]


def district_week_metrics(
    totals: DataFrame, ids: DataFrame, marks: DataFrame, gone: DataFrame, clusters: DataFrame,
    weights: ScoreWeights = AREA_WEIGHTS, settings: EngineSettings = EngineSettings(),
    rules: PanelRules = PanelRules(),
) -> DataFrame:
    """Districts per slice, with the greatest known region text as the district's region."""
    unknown = quote(rules.unknown_region)
    rows, known, marked = (part.where("listing_type IS NOT NULL") for part in (totals, ids, marks))
    g = _grouped(rows, DISTRICT_KEYS, settings.value_scale, DISTRICT_COLUMNS, distinct=(
        distinct_projects(marked, DISTRICT_KEYS),
        distinct_ids(known, DISTRICT_KEYS, "agent", "distinct_agents"),
        distinct_ids(known, DISTRICT_KEYS, "agency", "distinct_agencies"),
    ), text_columns=("region_text",), text_aggs=(
        f"coalesce(max(CASE WHEN region_text <> {unknown} THEN region_text END), {unknown}) AS region_text",))
    g = _event_counts(
        g, gone, clusters,
        gone_keys=["snapshot_week_id", "listing_type", "property_segment", "district_code"],
        gone_null_safe=("district_code",),
        dup_keys=["snapshot_week_id", "listing_type", "property_segment", "district_text"],
        with_cluster_count=False,
    )
    return pressure_score(g, weights).select(*DISTRICT_COLUMNS)


def _area_counts(totals: DataFrame, ids: DataFrame, marks: DataFrame, keys: list[str]) -> tuple[DataFrame, ...]:
    """Distinct districts, projects, agents and agencies of regions or markets."""
    return (
        distinct_values(totals, keys, "district_text", "distinct_districts"),
        distinct_projects(marks, keys),
        distinct_ids(ids, keys, "agent", "distinct_agents"),
        distinct_ids(ids, keys, "agency", "distinct_agencies"),
    )


REGION_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_type", "property_segment", "region_text",
    *CORE, "distinct_districts", "distinct_projects", "distinct_agents", "distinct_agencies",
    "duplicate_candidate_listings", "pressure_score",
]


def region_week_metrics(
    totals: DataFrame, ids: DataFrame, marks: DataFrame, gone: DataFrame, clusters: DataFrame,
    weights: ScoreWeights = AREA_WEIGHTS, settings: EngineSettings = EngineSettings(),
) -> DataFrame:
    """Regions per slice; region texts differing in case stay different regions."""
    rows, known, marked = (part.where("listing_type IS NOT NULL") for part in (totals, ids, marks))
    g = _grouped(rows, REGION_KEYS, settings.value_scale, REGION_COLUMNS, distinct=_area_counts(rows, known, marked, REGION_KEYS))
    g = _event_counts(g, gone, clusters, gone_keys=REGION_KEYS, gone_null_safe=(),
                      dup_keys=REGION_KEYS, with_cluster_count=False)
    return pressure_score(g, weights).select(*REGION_COLUMNS)


MARKET_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_type", "property_segment", *CORE,
    "distinct_projects", "distinct_districts", "distinct_agents", "distinct_agencies",
    "duplicate_cluster_count", "duplicate_candidate_listings",
]


def market_week_metrics(
    totals: DataFrame, ids: DataFrame, marks: DataFrame, gone: DataFrame, clusters: DataFrame,
    settings: EngineSettings = EngineSettings(),
) -> DataFrame:
    """Each slice per week, NULL listing type included (its event counts stay 0); no score."""
    g = _grouped(totals, MARKET_KEYS, settings.value_scale, MARKET_COLUMNS, distinct=_area_counts(totals, ids, marks, MARKET_KEYS))
    g = _event_counts(g, gone, clusters, gone_keys=MARKET_KEYS, gone_null_safe=(),
                      dup_keys=MARKET_KEYS, with_cluster_count=True)
    return g.select(*MARKET_COLUMNS)


AGENT_COLUMNS = [*AGENT_KEYS[:1], "snapshot_date", *AGENT_KEYS[1:], "active_listings",
                 "price_cut_listings", "avg_psf", "stale_60d_share"]


def agent_project_week_metrics(panel: DataFrame, settings: EngineSettings = EngineSettings()) -> DataFrame:
    """Per agent and project group per slice: listings, clean cuts, mean psf, stale share.

    Groups are nearly as many as listings, so the first date is taken in the same aggregate;
    joining it would move and sort all groups again.
    """
    s = settings.value_scale
    rows = dealt_by_project(panel.where("agent_id IS NOT NULL"), AGENT_KEYS)
    g = rows.groupBy(GROUP, *AGENT_KEYS).agg(*[F.expr(e) for e in (
        "count(1) AS active_listings",
        "CAST(sum(is_clean_price_cut) AS BIGINT) AS price_cut_listings",
        f"{exact_sum_sql('price_per_area_value', s)} AS _psf_sum",
        "count(price_per_area_value) AS _psf_n",
        "CAST(sum(is_stale_60d) AS BIGINT) AS _stale60",
        "min(snapshot_date) AS snapshot_date",
    )])
    return finish(g, AGENT_COLUMNS, {
        "avg_psf": mean_half_up_sql("_psf_sum", "_psf_n", s, 2),
        "stale_60d_share": ratio_half_up_sql("_stale60", "active_listings", 4),
    })


AGENCY_KEYS = [*SLICE, "agency_id"]
AGENCY_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_type", "property_segment", "agency_id", "active_listings",
    "new_listings", "disappeared_listings", "price_cut_listings", "price_cut_rate", "stale_60d_share",
    "avg_psf", "distinct_agents", "distinct_projects", "slice_share",
]


def agency_week_metrics(panel: DataFrame, gone: DataFrame, markets: DataFrame,
                        settings: EngineSettings = EngineSettings()) -> DataFrame:
    """Agencies per slice: inventory, lifecycle, clean cuts and share of all the slice's listings.

    ``markets`` is the market rollup, whose listings are the whole of each share. Listings
    without an agent or an agency belong to that whole only.
    """
    rows = panel.where("agent_id IS NOT NULL AND agency_id IS NOT NULL")
    totals = listing_totals(rows, [*AGENCY_KEYS, "snapshot_date"], settings)
    g = _grouped(totals, AGENCY_KEYS, settings.value_scale, AGENCY_COLUMNS, distinct=(
        distinct_values(rows, AGENCY_KEYS, "agent_id", "distinct_agents"),
        distinct_values(rows, AGENCY_KEYS, "project_uid", "distinct_projects"),
    ))
    g = null_safe_join(g, gone.groupBy(*AGENCY_KEYS).agg(F.expr("count(1) AS _gone")), AGENCY_KEYS)
    g = null_safe_join(g, markets.selectExpr(*SLICE, "active_listings AS _slice"), SLICE, "inner",
                       null_safe=("listing_type",))
    return finish(g, AGENCY_COLUMNS, {
        "disappeared_listings": "coalesce(_gone, 0)",
        "slice_share": ratio_half_up_sql("active_listings", "_slice", 4),
    })


def approx_slice_distinct_counts(panel: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct projects, districts, agents and agencies per slice.

    Fixed-size sketches merge map-side, so the cost does not grow with the number
    of distinct values; the default standard error of 1 % keeps estimates well
    within 5 %. ``listing_rows`` is exact.
    """
    return panel.groupBy(*SLICE).agg(
        F.expr("count(1) AS listing_rows"),
        F.approx_count_distinct("project_uid", relative_error).alias("approx_distinct_projects"),
        F.approx_count_distinct("district_text", relative_error).alias("approx_distinct_districts"),
        F.approx_count_distinct("agent_id", relative_error).alias("approx_distinct_agents"),
        F.approx_count_distinct("agency_id", relative_error).alias("approx_distinct_agencies"),
    )
