"""Building the deduplicated listing-by-week panel from raw scrapes.

Plan shape: observations are filtered (eligible week, priced, known listing) at
the scan, hash-partitioned once by ``listing_id``, and then the per-week dedup
window, the per-listing history window (prior price, first week) and the join to
identities all reuse that one partitioning. The project lookup and all columns that
stay the same from week to week are joined and derived once per listing, before
listings meet their observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.config import CutRules, EngineSettings, PanelRules
from listingpulse.functions.dates import epoch_seconds_sql, whole_days_sql
from listingpulse.functions.text import blank_to_null_sql, label_or_default_sql, quote, trim_spaces_sql
from listingpulse.operators.dedup import first_per_group

WEEK = "snapshot_week_id"

OBSERVATION_OUTPUT = [
    "snapshot_week_id", "snapshot_date", "listing_id", "listing_type", "run_id",
    "scraped_at", "price_value", "price_per_area_value", "agent_id", "agency_id",
    "agent_license",
]

IDENTITY_OUTPUT = [
    "listing_id", "first_seen_at", "last_seen_at", "latest_property_type_code",
    "latest_property_type_text", "project_uid", "title", "full_address",
    "district_code", "district_text", "region_code", "region_text", "postal_code",
    "bedrooms", "bathrooms", "floor_area_sqft",
]

PANEL_COLUMNS = [
    "snapshot_week_id", "snapshot_date", "listing_id", "listing_type",
    "property_type_code", "property_type_text", "property_segment", "project_uid",
    "project_name", "project_group_type", "postal_code", "full_address",
    "district_code", "district_text", "region_code", "region_text", "bedrooms",
    "bathrooms", "floor_area_sqft", "price_value", "price_per_area_value", "agent_id",
    "agency_id", "agent_license", "first_seen_at", "last_seen_at", "age_days",
    "prior_price_value", "prior_price_per_area_value", "price_change_abs",
    "price_change_pct", "is_price_cut", "is_clean_price_cut", "is_new_this_week",
    "is_stale_60d", "is_stale_90d",
]

#: The next week in which a listing is seen under its type: not part of the panel, but known while it is built.
NEXT_SEEN = "next_seen_week_id"

# Latest scrape first: greatest coalesce(scraped_at, snapshot_date), then greatest
# run_id (both as text, NULL lowest). The remaining fields, also greatest first,
# make the order total; it is the order of ``observation_rank_fields()`` compared
# as a struct, which the streaming ingest uses.
_RANK_TIES = ("run_id", "scraped_at", "price_value", "price_per_area_value", "listing_type", "agent_id",
              "agency_id", "agent_license", "snapshot_date")


def observation_rank_fields() -> list[Column]:
    return [F.expr("coalesce(scraped_at, snapshot_date) AS _latest_text"), *[F.col(c) for c in _RANK_TIES]]


def observation_order() -> list[Column]:
    return [F.expr("coalesce(scraped_at, snapshot_date)").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in _RANK_TIES]]

def identity_order() -> list[Column]:
    """Latest description first: greatest coalesce(last_seen_at, first_seen_at) as text."""
    return [F.expr("coalesce(last_seen_at, first_seen_at)").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in IDENTITY_OUTPUT if c != "listing_id"
    ]


# ---------------------------------------------------------------- weeks

def regular_week(rules: PanelRules = PanelRules()) -> Column:
    """True when the week label has the regular weekly shape."""
    return F.col(WEEK).rlike(rules.week_pattern)


def eligible_week_condition(observations: DataFrame, rules: PanelRules = PanelRules(),
                            labels: DataFrame | None = None) -> Column:
    """Predicate keeping eligible weeks: regular labels, or every label if none is.

    Whether any label is regular is a scalar subquery over the week column (of
    ``labels`` when given, else of the observations), so the main scan filters
    with a plain predicate and needs no join.
    """
    source = observations if labels is None else labels
    any_regular = source.agg(
        F.coalesce(F.max(regular_week(rules).cast("int")), F.lit(0)).alias("any_regular")
    ).scalar()
    return F.col(WEEK).isNotNull() & (regular_week(rules) | (any_regular == 0))


def eligible_weeks(observations: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    """The distinct snapshot week labels the build uses."""
    return (
        observations.select(WEEK)
        .where(eligible_week_condition(observations, rules))
        .distinct()
    )


def priced_eligible(observations: DataFrame, rules: PanelRules = PanelRules(),
                    labels: DataFrame | None = None) -> DataFrame:
    """Observations of eligible weeks with a price: the dedup's input."""
    return observations.where(
        eligible_week_condition(observations, rules, labels) & F.col("price_value").isNotNull()
    )


# ---------------------------------------------------------------- dedup

def latest_observation(observations: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    """One row per (week, listing_id), NULL ids grouping together: the latest priced scrape."""
    kept = priced_eligible(observations, rules).select(*OBSERVATION_OUTPUT)
    return first_per_group(kept, [F.col(WEEK), F.col("listing_id")], observation_order())


def latest_identity(identities: DataFrame) -> DataFrame:
    """One row per listing_id (NULL ids grouping together): the latest description."""
    return first_per_group(identities.select(*IDENTITY_OUTPUT), [F.col("listing_id")], identity_order())


def project_lookup(identities: DataFrame, projects: DataFrame | None = None) -> DataFrame:
    """One lookup row per non-NULL project uid.

    With the lookup table, a ``project_id`` row with a non-blank name is preferred,
    then the smallest name (NULL last), type and source id. Without it, uids come
    from identity rows, named by their smallest title, typed ``project_id``.
    """
    if projects is None:
        return (
            identities.where(F.col("project_uid").isNotNull())
            .groupBy("project_uid")
            .agg(F.min("title").alias("project_name"))
            .select(
                "project_uid",
                F.lit("project_id").alias("project_uid_type"),
                "project_name",
                F.lit(None).cast("long").alias("source_project_id"),
            )
        )
    preferred = F.expr(f"project_uid_type = 'project_id' AND {trim_spaces_sql('project_name')} <> ''")
    order = [
        F.when(preferred, 0).otherwise(1).asc(),
        F.col("project_name").asc_nulls_last(),
        F.col("project_uid_type").asc_nulls_last(),
        F.col("source_project_id").asc_nulls_last(),
    ]
    return first_per_group(projects.where(F.col("project_uid").isNotNull()), [F.col("project_uid")], order).select(
        "project_uid", "project_uid_type", "project_name", "source_project_id"
    )


# ---------------------------------------------------------------- column rules

def property_segment_sql(code: str, rules: PanelRules = PanelRules()) -> str:
    """Market segment of a property type code; anything unlisted is OTHER."""
    arms = " ".join(
        f"WHEN {code} IN ({', '.join(quote(c) for c in codes)}) THEN {quote(segment)}"
        for segment, codes in rules.segments.items()
    )
    return f"(CASE {arms} ELSE {quote(rules.other_segment)} END)"


def resolved_project_sql(rules: PanelRules = PanelRules()) -> dict[str, str]:
    """(uid, name, group type): named project, else postal group, else the listing.

    Over the wide join's columns ``listing_id``, ``project_uid`` (identity),
    ``lookup_type``, ``lookup_name``, ``postal_code`` and ``title``.
    """
    name = trim_spaces_sql("lookup_name")
    postal = trim_spaces_sql("postal_code")
    named = f"(lookup_type = 'project_id' AND {name} <> '')"
    by_postal = f"({postal} <> '')"
    return {
        "project_uid": f"CASE WHEN {named} THEN project_uid WHEN {by_postal} THEN concat('postal:', {postal}) "
                       f"ELSE concat('listing:', CAST(listing_id AS STRING)) END",
        "project_name": f"CASE WHEN {named} THEN {name} WHEN {by_postal} THEN concat('Postal ', {postal}) "
                        f"ELSE {label_or_default_sql('title', rules.unknown_title)} END",
        "project_group_type": f"CASE WHEN {named} THEN 'actual_project' WHEN {by_postal} THEN 'postal_code' "
                              f"ELSE 'listing_title' END",
    }


def cut_rules_sql(rules: CutRules = CutRules()) -> dict[str, str]:
    """The four artefact predicates over a panel row (three-valued, NULL when unknown)."""
    lo, hi, rent = rules.tenfold_ratio_low, rules.tenfold_ratio_high, quote(rules.rent_type)
    return {
        "tenfold_price": f"(price_change_pct <= {rules.tenfold_max_pct}D AND prior_price_value > 0 "
                         f"AND price_value > 0 AND try_divide(prior_price_value, price_value) "
                         f"BETWEEN {lo}D AND {hi}D)",
        "tenfold_psf": f"(price_change_pct <= {rules.tenfold_max_pct}D AND prior_price_per_area_value > 0 "
                       f"AND price_per_area_value > 0 "
                       f"AND try_divide(prior_price_per_area_value, price_per_area_value) BETWEEN {lo}D AND {hi}D)",
        "rent_outlier": f"(listing_type = {rent} AND prior_price_value >= {rules.rent_outlier}D "
                        f"AND price_value < {rules.rent_outlier}D)",
        "room_rent": f"(listing_type = {rent} AND (bedrooms = 0 OR bedrooms IS NULL) "
                     f"AND (floor_area_sqft <= {rules.room_max_area}D OR floor_area_sqft IS NULL) "
                     f"AND price_change_pct <= {rules.room_max_pct}D)",
    }


def clean_cut_flag_sql(rules: CutRules = CutRules()) -> str:
    """1 for a cut that no artefact rule may explain; an unknown rule counts as possible."""
    r = cut_rules_sql(rules)
    suspicious = " OR ".join(r.values())
    return f"CAST(CASE WHEN is_price_cut = 1 AND NOT ({suspicious}) THEN 1 ELSE 0 END AS INT)"


def cut_quality_flag_sql(rules: CutRules = CutRules()) -> str:
    """Name of the first artefact rule that certainly holds, else ``ok``."""
    r = cut_rules_sql(rules)
    return (f"CASE WHEN {r['tenfold_price']} OR {r['tenfold_psf']} THEN 'likely_extra_digit_or_parser_correction' "
            f"WHEN {r['rent_outlier']} THEN 'likely_parser_outlier_correction' "
            f"WHEN {r['room_rent']} THEN 'possible_room_rent_basis_change' ELSE 'ok' END")


# ---------------------------------------------------------------- panel

def _history(obs: DataFrame) -> DataFrame:
    """Adds prior prices, first-week rank and the next week per (listing_id, listing_type)."""
    w = Window.partitionBy("listing_id", "listing_type").orderBy(WEEK)
    return (
        obs.withColumn("prior_price_value", F.lag("price_value").over(w))
        .withColumn("prior_price_per_area_value", F.lag("price_per_area_value").over(w))
        .withColumn("_seen_rank", F.row_number().over(w))
        .withColumn(NEXT_SEEN, F.lead(WEEK).over(w))
    )


def observations_with_history(
    observations: DataFrame, rules: PanelRules = PanelRules(), labels: DataFrame | None = None,
) -> DataFrame:
    """Kept observations of known listings, with ``prior_*`` prices and ``_seen_rank``.

    Dates are parsed here and in ``listing_attributes``, so that no single generated method
    grows past the size that the JVM still compiles.
    """
    obs = (
        priced_eligible(observations, rules, labels)
        .select(*OBSERVATION_OUTPUT)
        .where(F.col("listing_id").isNotNull())
        .repartition("listing_id")
    )
    # By listing first: numbers sort faster than week labels, and the history needs that order, too.
    latest = first_per_group(obs, [F.col("listing_id"), F.col(WEEK)], observation_order())
    return _history(latest.selectExpr(
        "*", f"{epoch_seconds_sql('coalesce(snapshot_date, scraped_at)')} AS _seen_second",
        f"{epoch_seconds_sql('scraped_at')} AS _scraped_second"))


def described_listings(identities: DataFrame, projects: DataFrame | None) -> DataFrame:
    """The latest identity of every listing with the lookup's type and name (``lookup_type``, ``lookup_name``).

    The lookup is joined here, to one row per listing, and not to each of its weekly observations.
    """
    ident = first_per_group(
        identities.select(*IDENTITY_OUTPUT).where(F.col("listing_id").isNotNull()),
        [F.col("listing_id")],
        identity_order(),
    )
    lookup = project_lookup(identities, projects).select(
        F.col("project_uid").alias("_lookup_uid"),
        F.col("project_uid_type").alias("lookup_type"),
        F.col("project_name").alias("lookup_name"),
    )
    return ident.join(lookup, ident["project_uid"] == lookup["_lookup_uid"], "left").drop("_lookup_uid")


def observations_with_identity(
    observations: DataFrame, identities: DataFrame, projects: DataFrame | None,
    rules: PanelRules = PanelRules(), settings: EngineSettings = EngineSettings(),
) -> DataFrame:
    """Kept observations that have an identity, with project uid, postal, title and lookup."""
    wide = observations_with_history(observations, rules).join(described_listings(identities, projects), "listing_id")
    return wide.select(
        WEEK, "snapshot_date", "listing_id", "listing_type", "project_uid", "postal_code",
        "title", F.col("lookup_type").alias("project_uid_type"),
        F.col("lookup_name").alias("project_name"),
    )


def listing_attributes(described: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    """The panel columns that are the same in every week of a listing, derived once per listing."""
    return described.selectExpr(
        "listing_id", "latest_property_type_code AS property_type_code",
        "latest_property_type_text AS property_type_text",
        f"{property_segment_sql('latest_property_type_code', rules)} AS property_segment",
        *[f"{expr} AS {name}" for name, expr in resolved_project_sql(rules).items()],
        f"{blank_to_null_sql('postal_code')} AS postal_code",
        "full_address", "district_code",
        f"{label_or_default_sql('district_text', rules.unknown_district)} AS district_text",
        "region_code",
        f"{label_or_default_sql('region_text', rules.unknown_region)} AS region_text",
        "bedrooms", "bathrooms", "floor_area_sqft", "first_seen_at", "last_seen_at",
        f"{epoch_seconds_sql('first_seen_at')} AS _first_second",
    )


def with_weekly_columns(
    rows: DataFrame, panel_rules: PanelRules = PanelRules(), cut: CutRules = CutRules(), more: tuple = ()
) -> DataFrame:
    """Derives age, price changes and flags of observations joined to their ``listing_attributes``.

    ``more`` names columns of ``rows`` to keep besides the panel's.
    """
    stale_60, stale_90 = panel_rules.stale_days
    derived = {
        "age_days": whole_days_sql("CASE WHEN first_seen_at IS NULL THEN _scraped_second ELSE _first_second END", "_seen_second"),
        "price_change_abs": "price_value - prior_price_value",
        "price_change_pct": "CASE WHEN prior_price_value > 0 THEN (price_value - prior_price_value) / prior_price_value END",
        "is_price_cut": "CAST(CASE WHEN prior_price_value IS NOT NULL AND price_value < prior_price_value THEN 1 ELSE 0 END"
                        " AS INT)",
    }
    base = rows.selectExpr(*rows.columns, *[f"{expr} AS {name}" for name, expr in derived.items()])
    flags = {
        "is_clean_price_cut": clean_cut_flag_sql(cut),
        "is_new_this_week": "CAST(CASE WHEN _seen_rank = 1 THEN 1 ELSE 0 END AS INT)",
        "is_stale_60d": f"CAST(CASE WHEN age_days >= {stale_60} THEN 1 ELSE 0 END AS INT)",
        "is_stale_90d": f"CAST(CASE WHEN age_days >= {stale_90} THEN 1 ELSE 0 END AS INT)",
    }
    return base.selectExpr(*[flags.get(c, c) + (f" AS {c}" if c in flags else "") for c in [*PANEL_COLUMNS, *more]])


def listing_week_panel(
    observations: DataFrame,
    identities: DataFrame,
    projects: DataFrame | None = None,
    panel_rules: PanelRules = PanelRules(),
    cut: CutRules = CutRules(),
    settings: EngineSettings = EngineSettings(),
    labels: DataFrame | None = None,
    more: tuple = (),
) -> DataFrame:
    """The listing-by-week panel: one row per (week, listing_id), 36 columns and ``more``, such as ``NEXT_SEEN``.

    ``labels`` (a ``snapshot_week_id`` column) decides week eligibility when the
    observations are already reduced, as in the incremental upsert.
    """
    listings = listing_attributes(described_listings(identities, projects), panel_rules)
    return with_weekly_columns(
        observations_with_history(observations, panel_rules, labels).join(listings, "listing_id"), panel_rules, cut, more)
