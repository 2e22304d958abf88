"""What happens to listings over weeks: type switches, relistings, time on the market and like-for-like prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.functions.dates import SECONDS_PER_DAY, epoch_seconds_sql
from listingpulse.operators.events import MARKET
from listingpulse.operators.panel import WEEK
from listingpulse.operators.rollups import null_safe_join

#: Listings with the same values are taken for the same unit.
UNIT = [*MARKET, "project_uid", "bedrooms", "floor_area_sqft"]


def listing_type_switches(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listings whose type differs from that of their previous observed week.

    Each switch counts as a disappearance, and as a new listing unless the listing was seen
    under the later type before. ``spelling_only`` marks types that differ in case or outer
    spaces alone, which is a fault of the crawl and not a change of offer.
    """
    earlier = f"OVER (PARTITION BY listing_id ORDER BY {WEEK})"
    pairs = panel.where("listing_type IS NOT NULL").selectExpr(
        "listing_id", f"lag({WEEK}) {earlier} AS from_week", f"{WEEK} AS to_week",
        f"lag(listing_type) {earlier} AS from_type", "listing_type AS to_type",
        f"lag(price_value) {earlier} AS from_price", "price_value AS to_price",
        "is_new_this_week = 1 AS counted_as_new",
    ).where("from_type <> to_type")
    following = calendar.selectExpr(f"{WEEK} AS from_week", "next_snapshot_week_id AS disappeared_week")
    return pairs.join(following, "from_week").selectExpr(
        "listing_id", "from_week", "to_week", "from_type", "to_type", "from_price", "to_price",
        "lower(trim(from_type)) = lower(trim(to_type)) AS spelling_only", "disappeared_week", "counted_as_new")


def time_on_market(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of listings still listed after each number of observed weeks (Kaplan-Meier).

    Listings of the first week are left out, since their start is unknown; those seen in the
    last week have not departed yet and only count as at risk. Gaps count as listed.
    """
    position = calendar.select(WEEK, "week_index")
    last_index = calendar.agg(F.max("week_index")).scalar()
    listings = (
        panel.where("listing_type IS NOT NULL").select(WEEK, "listing_id", *MARKET).join(position, WEEK)
        .groupBy("listing_id", *MARKET).agg(F.min("week_index").alias("_first"), F.max("week_index").alias("_last"))
        .where("_first > 1")
    )
    ended = listings.groupBy(*MARKET, F.expr("_last - _first + 1").alias("weeks_listed")).agg(
        F.count_if(F.col("_last") < last_index).alias("departed"),
        F.count_if(F.col("_last") == last_index).alias("censored"),
    )
    grid = ended.groupBy(*MARKET).agg(F.max("weeks_listed").alias("_most")).selectExpr(
        *MARKET, "explode(sequence(1, _most)) AS weeks_listed")
    counts = grid.join(ended, [*MARKET, "weeks_listed"], "left").na.fill(0, ["departed", "censored"])
    by_weeks = Window.partitionBy(*MARKET).orderBy("weeks_listed")
    at_risk = F.sum(F.col("departed") + F.col("censored")).over(by_weeks.rowsBetween(0, Window.unboundedFollowing))
    return counts.withColumn("at_risk", at_risk).select(
        *MARKET, "weeks_listed", "at_risk", "departed", "censored",
        F.product(1 - F.col("departed") / F.col("at_risk")).over(
            by_weeks.rowsBetween(Window.unboundedPreceding, 0)).alias("still_listed_share"),
    )


def matched_price_index(panel: DataFrame, calendar: DataFrame, widest_ratio: float = 8.5) -> DataFrame:
    """Asking-price index per market from the price changes of the same listings.

    The weekly change is the geometric mean of price over prior price, so a change in the
    mix of listings does not pass for a price move. Pairs whose prices differ by
    ``widest_ratio`` or more are taken for misread digits. The index starts at 100.
    """
    typed = panel.where("listing_type IS NOT NULL")
    pairs = typed.where(
        "price_value > 0 AND prior_price_value > 0 AND greatest(price_value, prior_price_value) < "
        f"{widest_ratio}D * least(price_value, prior_price_value)")
    changes = pairs.groupBy(WEEK, *MARKET).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("price_value") < F.col("prior_price_value")).alias("cuts"),
        F.count_if(F.col("price_value") > F.col("prior_price_value")).alias("rises"),
        F.expr("exp(avg(ln(price_value / prior_price_value))) - 1").alias("week_change"),
    )
    weeks = calendar.agg(F.collect_list(WEEK)).scalar()
    grid = typed.select(*MARKET).distinct().select(F.explode(weeks).alias(WEEK), *MARKET)
    series = null_safe_join(grid, changes, [WEEK, *MARKET]).na.fill(0, ["pairs", "cuts", "rises"])
    so_far = Window.partitionBy(*MARKET).orderBy(WEEK).rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        WEEK, *MARKET, "pairs", "cuts", "rises", "week_change",
        (100 * F.product(1 + F.coalesce("week_change", F.lit(0.0))).over(so_far)).alias("price_index"),
    )


def relisted_units(panel: DataFrame, observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units withdrawn and listed again under a new number, with the age and price that this hides.

    A listing's predecessor is the listing of the same unit that ended last before it began; of
    several, the one with the greatest id. ``original_listing_id`` is the first of the chain of
    predecessors, and ``true_age_days`` counts from its start. Units are told apart by
    :data:`UNIT` alone, so the pairs are candidates and no proof. ``observations`` are the
    panel's own, which know when a listing was scraped.

    Only one listing for each unit and last week can be a predecessor, so a unit's chains are
    followed within one array that has at most one entry a week, however many listings it has.
    """
    listings = (
        panel.where("listing_type IS NOT NULL AND bedrooms IS NOT NULL AND floor_area_sqft > 0")
        .join(observations.select(WEEK, "listing_id", "scraped_at"), [WEEK, "listing_id"])
        .join(calendar.select(WEEK, "week_index"), WEEK)
        .selectExpr("listing_id", *UNIT, "week_index", "price_value", "age_days",
                    f"{epoch_seconds_sql('coalesce(first_seen_at, scraped_at)')} AS _start",
                    f"{epoch_seconds_sql('coalesce(snapshot_date, scraped_at)')} AS _end")
        .groupBy("listing_id", *UNIT).agg(
            F.min("week_index").alias("_first"), F.max("week_index").alias("_last"),
            F.min_by("price_value", "week_index").alias("first_price"),
            F.max_by("price_value", "week_index").alias("_last_price"),
            F.max_by("age_days", "week_index").alias("age_days"),
            F.min_by("_start", "week_index").alias("_start"), F.max_by("_end", "week_index").alias("_end"))
    )
    ended = listings.groupBy(*UNIT, "_last").agg(
        F.max(F.struct("listing_id", "_first", "_last_price", "_start")).alias("_e"))
    # Entries in order of their last week; each takes over the original of the latest one before it.
    entry = "struct<last: int, id: bigint, price: double, original: bigint, links: int, start: bigint>"
    chains = ended.groupBy(*UNIT).agg(F.array_sort(F.collect_list(F.struct("_last", "_e"))).alias("_ended")).selectExpr(*UNIT, f"""
        aggregate(_ended, CAST(array() AS array<{entry}>), (done, x) -> concat(done, transform(
            array(try_element_at(filter(done, d -> d.last < x._e._first), -1)),
            p -> named_struct(
                'last', x._last, 'id', x._e.listing_id, 'price', x._e._last_price,
                'original', coalesce(p.original, x._e.listing_id), 'links', coalesce(p.links + 1, 0),
                'start', IF(p IS NULL, x._e._start, p.start))))) AS _chain""")
    linked = listings.join(chains, UNIT).withColumn(
        "_p", F.expr("try_element_at(filter(_chain, d -> d.last < _first), -1)")).where("_p IS NOT NULL")
    return linked.join(calendar.selectExpr("week_index AS _first", f"{WEEK} AS first_week"), "_first").selectExpr(
        "listing_id", "listing_type", "first_week", "_p.id AS predecessor_listing_id",
        "_p.original AS original_listing_id", "_p.links + 1 AS relistings",
        "_p.price AS predecessor_last_price", "first_price", "age_days",
        f"(_end - _p.start) div {SECONDS_PER_DAY} AS true_age_days")
