"""Movement signals and watchlists over the scored rollups.

Signals are computed for every week and market at once: ranks and percentiles
are windows over a slice of a rollup (one row per entity, never per listing),
the previous observation of an entity is a lag over its own history, and the
watchlists are per-slice top-k filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.config import ReasonRules, WatchRules
from listingpulse.functions.numeric import percent_half_up_sql
from listingpulse.functions.text import format_count_sql, format_one_decimal_sql, is_blank_sql
from listingpulse.operators.events import MARKET, SLICE
from listingpulse.operators.panel import WEEK
from listingpulse.operators.rollups import DISTRICT_KEYS, PROJECT_KEYS, REGION_KEYS, null_safe_join
from listingpulse.plans.staging import stage


@dataclass(frozen=True)
class SignalLevel:
    """An entity level: its key, its grain (tie-break order) and its confidence rule (SQL).

    ``distributed`` levels hold many entities per slice: they are ranked with a
    range-partitioned sort instead of a window, so no task ranks a whole slice.
    """

    name: str
    key: str
    grain: tuple
    confidence: str
    distributed: bool = False


_ACTIVE = "coalesce(active_listings, 0)"


def _graded(high: str, medium: str) -> str:
    return f"CASE WHEN {high} THEN 'High' WHEN {medium} THEN 'Medium' ELSE 'Low' END"


REGION = SignalLevel("region", "region_text", tuple(REGION_KEYS),
                     _graded(f"{_ACTIVE} >= 200", f"{_ACTIVE} >= 75"))
DISTRICT = SignalLevel(
    "district", f"CASE WHEN {is_blank_sql('district_code')} THEN district_text ELSE district_code END",
    tuple(DISTRICT_KEYS), _graded(f"{_ACTIVE} >= 40", f"{_ACTIVE} >= 15"))
PROJECT = SignalLevel(
    "project", "project_uid", tuple(PROJECT_KEYS),
    _graded(f"project_group_type = 'actual_project' AND {_ACTIVE} >= 12",
            f"coalesce(project_group_type, '') <> 'listing_title' AND {_ACTIVE} >= 6"),
    distributed=True)
TOP_PROJECTS = replace(PROJECT, name="top_project", distributed=False)

SIGNAL_COLUMNS = [
    "active_listings", "pressure_score", "pressure_rank", "pressure_percentile",
    "prev_pressure_rank", "rank_move", "pressure_delta", "active_delta", "cut_rate_delta",
    "stale_delta", "duplicate_delta", "confidence", "direction",
]

_SLICE_SQL = ", ".join(SLICE)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _positions_by_window(df: DataFrame, grain: str) -> DataFrame:
    """``_pos``, ``_apos`` and ``_n`` with windows over each slice (few entities)."""
    score, active = "coalesce(pressure_score, 0)", _ACTIVE
    return df.selectExpr(
        *df.columns,
        f"row_number() OVER (PARTITION BY {_SLICE_SQL} ORDER BY {score} DESC, {active} DESC, {grain}) AS _pos",
        f"row_number() OVER (PARTITION BY {_SLICE_SQL} ORDER BY {score} ASC, {active} DESC, {grain}) - 1 AS _apos",
        f"count(1) OVER (PARTITION BY {_SLICE_SQL}) AS _n",
    )


def _positions_by_sort(df: DataFrame, level: SignalLevel) -> DataFrame:
    """``_pos``, ``_apos`` and ``_n`` with one distributed sort (many entities).

    Rows are range-partitioned on (slice, score desc, active desc, grain) and
    sorted within partitions, so each partition holds a contiguous run of the
    order; ``monotonically_increasing_id`` then numbers rows inside a partition.
    A row's position is that number plus the rows of its slice in earlier
    partitions, taken from a table of at most partitions × slices rows. The
    ascending position follows from a histogram of scores per slice (scores have
    two decimals in [0, 100], so at most 10,001 values per slice):
    apos = rows below the score + pos − rows above the score − 1.
    """
    order = [F.col(c).asc_nulls_first() for c in SLICE] + [
        F.expr("coalesce(pressure_score, 0)").desc(), F.expr(_ACTIVE).desc(),
        *[F.col(c).asc_nulls_first() for c in level.grain]]
    numbered = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_mid", F.monotonically_increasing_id()), f"{level.name}_order")
    numbered = numbered.selectExpr(*df.columns, "shiftright(_mid, 33) AS _part",
                                   "_mid & 8589934591 AS _local", "coalesce(pressure_score, 0) AS _score")
    parts = numbered.groupBy(*SLICE, "_part").agg(F.expr("count(1) AS _cnt"), F.expr("min(_local) AS _first"))
    parts = parts.selectExpr(
        *SLICE, "_part", "_first",
        f"coalesce(sum(_cnt) OVER (PARTITION BY {_SLICE_SQL} ORDER BY _part "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _before")
    scores = numbered.groupBy(*SLICE, "_score").agg(F.expr("count(1) AS _same")).selectExpr(
        *SLICE, "_score",
        f"coalesce(sum(_same) OVER (PARTITION BY {_SLICE_SQL} ORDER BY _score "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _below",
        f"sum(_same) OVER (PARTITION BY {_SLICE_SQL}) AS _n", "_same")
    out = null_safe_join(numbered, parts, [*SLICE, "_part"], "inner", null_safe=("listing_type",))
    out = null_safe_join(out, scores, [*SLICE, "_score"], "inner", null_safe=("listing_type",))
    pos = "(_local - _first + _before + 1)"
    return out.selectExpr(*df.columns, f"{pos} AS _pos", "_n",
                          f"_below + {pos} - (_n - _below - _same) - 1 AS _apos")


def rank_signals(metrics: DataFrame, level: SignalLevel) -> DataFrame:
    """Adds rank, percentile, movement, confidence and direction to a rollup.

    Rank: 1-based position by score desc, active desc, grain asc. Percentile:
    0-based position by score asc with the same tie order, over max(1, n − 1). A
    key with several rows in a week takes its largest position on all of them.
    The previous row is the key's last row (in rank order) in its latest earlier
    week of the same market. Windows run per slice or per entity over the rollup,
    never over listings. Positioned rows are dealt by entity once, which serves all its windows.
    """
    grain = ", ".join(f"{c} ASC NULLS FIRST" for c in level.grain)
    score, active = "coalesce(pressure_score, 0)", _ACTIVE
    cols = metrics.columns
    keyed = metrics.selectExpr(*cols, f"{level.key} AS _key").where(f"NOT {is_blank_sql('_key')}")
    if level.distributed:
        positioned = _positions_by_sort(keyed, level)
    else:
        positioned = _positions_by_window(keyed, grain)
    entity = "listing_type, property_segment, _key"
    ranked = positioned.repartition(*MARKET, "_key").selectExpr(
        *cols, "_key", "_pos",
        f"CAST(max(_pos) OVER (PARTITION BY {entity}, {WEEK}) AS INT) AS pressure_rank",
        f"max(_apos) OVER (PARTITION BY {entity}, {WEEK}) / greatest(1, _n - 1) AS pressure_percentile",
        f"dense_rank() OVER (PARTITION BY {entity} ORDER BY {WEEK}) AS _nth",
    )
    # The greatest of (week, position) among earlier weeks is the previous row.
    line = (f"struct(_nth, _pos, pressure_rank, {score} AS score, {active} AS active, coalesce(price_cut_rate, 0) AS rate, "
            "coalesce(stale_60d_share, 0) AS stale, coalesce(duplicate_candidate_listings, 0) AS dup)")
    previous = ranked.selectExpr(
        "*", f"max({line}) OVER (PARTITION BY {entity} ORDER BY _nth RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev")
    joined = previous.selectExpr(
        *ranked.columns, "_prev.pressure_rank AS prev_pressure_rank", "_prev.score AS _prev_score", "_prev.active AS _prev_active",
        "_prev.rate AS _prev_rate", "_prev.stale AS _prev_stale", "_prev.dup AS _prev_dup")
    seen = "prev_pressure_rank IS NOT NULL"
    delta = f"CASE WHEN {seen} THEN {score} - _prev_score END"
    return joined.selectExpr(
        *cols, "_key", "pressure_rank", "pressure_percentile", "prev_pressure_rank",
        f"CAST(CASE WHEN {seen} THEN prev_pressure_rank - pressure_rank END AS INT) AS rank_move",
        f"{delta} AS pressure_delta",
        f"CAST(CASE WHEN {seen} THEN {active} - _prev_active END AS BIGINT) AS active_delta",
        f"CASE WHEN {seen} THEN coalesce(price_cut_rate, 0) - _prev_rate END AS cut_rate_delta",
        f"CASE WHEN {seen} THEN coalesce(stale_60d_share, 0) - _prev_stale END AS stale_delta",
        f"CAST(CASE WHEN {seen} THEN coalesce(duplicate_candidate_listings, 0) - _prev_dup END AS BIGINT)"
        " AS duplicate_delta",
        f"{level.confidence} AS confidence",
        f"CASE WHEN ({delta}) IS NULL THEN 'new' WHEN ({delta}) > 0 THEN 'up' WHEN ({delta}) < 0 THEN 'down'"
        " ELSE 'flat' END AS direction",
    )


def signals_output(signals: DataFrame, level: SignalLevel) -> DataFrame:
    """The published signal columns of a level."""
    grain = list(level.grain)
    return signals.select(*grain, *[c for c in SIGNAL_COLUMNS if c not in grain])


# ---------------------------------------------------------------- reasons

def reason_text_sql(rules: ReasonRules = ReasonRules()) -> str:
    """At most three reasons joined by ``; `` (see ``signal_reasons``)."""
    d = "pressure_delta"
    candidates = ", ".join([
        f"CASE WHEN {d} >= {rules.score_jump}D THEN concat('pressure +', {format_one_decimal_sql(d)}) END",
        f"CASE WHEN rank_move >= {rules.rank_jump} THEN concat('rank up ', {format_count_sql('rank_move')}) END",
        f"CASE WHEN cut_rate_delta >= {rules.cut_rate_jump}D THEN concat('cut rate +', "
        f"{format_one_decimal_sql('cut_rate_delta * 100')}, ' pp') END",
        f"CASE WHEN stale_delta >= {rules.stale_jump}D THEN concat('stale share +', "
        f"{format_one_decimal_sql('stale_delta * 100')}, ' pp') END",
        f"CASE WHEN duplicate_delta >= {rules.duplicate_jump} THEN concat('duplicates +', "
        f"{format_count_sql('duplicate_delta')}) END",
        f"CASE WHEN pressure_percentile >= {rules.top_percentile}D THEN concat('top ', "
        f"{format_count_sql('(1D - pressure_percentile) * 100')}, '% pressure') END",
    ])
    found = f"array_compact(array({candidates}))"
    fallback = (f"CASE WHEN coalesce(pressure_score, 0) >= {rules.high_level}D THEN 'high pressure level' "
                f"WHEN {d} < 0 THEN concat('pressure easing -', {format_one_decimal_sql(f'abs({d})')}) "
                f"ELSE 'monitor for next snapshot' END")
    return (f"CASE WHEN size({found}) > 0 THEN array_join(slice({found}, 1, {rules.max_reasons}), '; ') "
            f"ELSE {fallback} END")


def signal_reasons(district_signals: DataFrame, rules: ReasonRules = ReasonRules()) -> DataFrame:
    """One short explanation per district signal row."""
    return district_signals.selectExpr(*DISTRICT_KEYS, f"{reason_text_sql(rules)} AS reasons")


# ---------------------------------------------------------------- district gap

def _district_order_key(prefix: str) -> Column:
    return F.struct(
        (-F.col(f"{prefix}score")).alias("s"),
        (-F.col(f"{prefix}active")).alias("a"),
        F.col(f"{prefix}code").isNotNull().alias("cn"),
        F.col(f"{prefix}code").alias("c"),
        F.col(f"{prefix}text").alias("t"),
    )


def with_benchmark(project_signals: DataFrame, districts: DataFrame) -> DataFrame:
    """Adds code and text of each project's benchmark district, and ``district_gap`` to its score.

    A district matches on code (NULL equals NULL) or on text; the first in order of
    score desc, active desc, code, text wins. The best district per (slice, code)
    and per (slice, text) is found on the small district table, then each project
    looks both up with equi-joins and keeps the better one.
    """
    d = districts.select(
        *SLICE,
        F.col("district_code").alias("code"), F.col("district_text").alias("text"),
        _zero("pressure_score").alias("score"), _zero("active_listings").alias("active"),
    )
    order = [F.col("score").desc(), F.col("active").desc(), F.col("code").asc_nulls_first(), F.col("text").asc()]

    def best_by(col: str, prefix: str) -> DataFrame:
        w = Window.partitionBy(*SLICE, col).orderBy(*order)
        best = d.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
        return best.select(
            *[F.col(c).alias(f"{prefix}{c}") for c in SLICE],
            *[F.col(c).alias(f"{prefix}{c}") for c in ("code", "text", "score", "active")],
        )

    by_code = best_by("code", "bc_")
    by_text = best_by("text", "bt_")
    p = project_signals

    def slice_eq(pre: str) -> list[Column]:
        return [p[c] == F.col(f"{pre}{c}") for c in SLICE]

    j = p.join(by_code, [*slice_eq("bc_"), p["district_code"].eqNullSafe(F.col("bc_code"))], "left")
    j = j.join(by_text, [*slice_eq("bt_"), j["district_text"] == F.col("bt_text")], "left")
    code_first = F.col("bt_score").isNull() | (
        F.col("bc_score").isNotNull() & (_district_order_key("bc_") <= _district_order_key("bt_"))
    )

    def picked(c: str) -> Column:
        return F.when(code_first, F.col(f"bc_{c}")).otherwise(F.col(f"bt_{c}"))

    return j.select(*p.columns, picked("code").alias("benchmark_code"), picked("text").alias("benchmark_text"),
                    (_zero("pressure_score") - picked("score")).alias("district_gap"))


def project_district_gap(project_signals: DataFrame, districts: DataFrame) -> DataFrame:
    """Project score minus the score of its benchmark district (see ``with_benchmark``)."""
    return with_benchmark(project_signals, districts).select(*PROJECT_KEYS, "district_gap")


def project_district_gap_audit(project_signals: DataFrame, districts: DataFrame) -> DataFrame:
    """Projects without a benchmark district, or with one of another code or text.

    Such rows show that labels drifted apart between the project and district tables.
    """
    same_code, same_text = "benchmark_code <=> district_code", "benchmark_text <=> district_text"
    drift = (f"CASE WHEN district_gap IS NULL THEN 'no_district' WHEN NOT ({same_text}) THEN 'other_text' "
             f"WHEN NOT ({same_code}) THEN 'other_code' END AS drift")
    return with_benchmark(project_signals, districts).selectExpr(
        *PROJECT_KEYS, drift, "benchmark_code", "benchmark_text", "district_gap").where("drift IS NOT NULL")


# ---------------------------------------------------------------- leaderboard

LEADERBOARD_COLUMNS = {
    "snapshot_week_id": "string", "listing_type": "string", "property_segment": "string",
    "project_uid": "string", "project_name": "string", "project_group_type": "string",
    "district_code": "string", "district_text": "string", "region_text": "string", "postal_code": "string",
    "pressure_score": "double", "pressure_rank": "int", "pressure_percentile": "double", "rank_move": "int",
    "pressure_delta": "double", "active_listings": "bigint", "active_delta": "bigint",
    "price_cut_rate": "double", "stale_60d_share": "double", "duplicate_candidate_listings": "bigint",
    "top_agent_share": "double", "distinct_districts": "bigint", "confidence": "string",
    "direction": "string", "reasons": "string", "district_gap": "double",
}


def pressure_leaderboard(regions: DataFrame, districts: DataFrame, projects: DataFrame,
                         rules: ReasonRules = ReasonRules()) -> DataFrame:
    """Regions, districts and projects by pressure, with movement, confidence and reasons.

    Projects also carry the gap to their district. Columns that a level lacks are NULL.
    """
    def lines(signals: DataFrame, level: SignalLevel) -> DataFrame:
        told = signals.withColumn("reasons", F.expr(reason_text_sql(rules)))
        return told.selectExpr(f"'{level.name}' AS level", *[
            f"CAST({c if c in told.columns else 'NULL'} AS {kind}) AS {c}" for c, kind in LEADERBOARD_COLUMNS.items()])

    board = lines(rank_signals(regions, REGION), REGION).unionByName(
        lines(rank_signals(districts, DISTRICT), DISTRICT)).unionByName(
        lines(with_benchmark(rank_signals(projects, PROJECT), districts), PROJECT))
    return board.orderBy("level", *SLICE, F.col("pressure_score").desc(), F.col("active_listings").desc(),
                         *[c for c in PROJECT_KEYS if c not in SLICE])


# ---------------------------------------------------------------- market views

def market_pulse(markets: DataFrame, district_signals: DataFrame) -> DataFrame:
    """Market inventory, cut rate and stale share with week-on-week changes, plus
    counts of rising (score Δ ≥ 5) and top-decile districts."""
    w = Window.partitionBy(*MARKET).orderBy(WEEK)
    m = markets.select(
        *SLICE, "active_listings", "price_cut_rate", "stale_60d_share",
        (F.col("active_listings") - F.lag("active_listings").over(w)).cast("long").alias("active_delta"),
        (F.col("price_cut_rate") - F.lag("price_cut_rate").over(w)).alias("cut_rate_delta"),
        (F.col("stale_60d_share") - F.lag("stale_60d_share").over(w)).alias("stale_delta"),
    )
    counts = district_signals.groupBy(*SLICE).agg(
        F.count_if(F.col("pressure_delta") >= 5).alias("_rising"),
        F.count_if(F.col("pressure_percentile") >= 0.9).alias("_high"),
    )
    out = null_safe_join(m, counts, SLICE, "left", null_safe=("listing_type",))
    return out.select(
        *SLICE, "active_listings", "price_cut_rate", "stale_60d_share", "active_delta",
        "cut_rate_delta", "stale_delta",
        F.coalesce(F.col("_rising"), F.lit(0)).cast("long").alias("rising_districts"),
        F.coalesce(F.col("_high"), F.lit(0)).cast("long").alias("high_pressure_districts"),
    )


def district_movers(district_signals: DataFrame, rise: int = 5, top: int = 10, fall: int = 5) -> DataFrame:
    """Per slice: biggest score rises, highest scores, biggest falls (no sign test)."""
    tie = [F.col("pressure_rank").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in DISTRICT_KEYS]]
    has_delta = F.col("pressure_delta").isNotNull()
    lists = [
        ("deteriorating", has_delta, [F.col("pressure_delta").desc()], rise),
        ("top_pressure", F.lit(True), [], top),
        ("easing", has_delta, [F.col("pressure_delta").asc()], fall),
    ]
    parts = []
    for name, cond, order, k in lists:
        w = Window.partitionBy(*SLICE).orderBy(*order, *tie)
        parts.append(
            district_signals.where(cond)
            .withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select(*SLICE, F.lit(name).alias("list"), "position", "district_code", "district_text",
                    "pressure_score", "pressure_delta")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def region_trend_grid(
    regions: DataFrame, calendar: DataFrame, week: Column | str, listing_type: str,
    segment: str, k: int = 10,
) -> DataFrame:
    """The k largest regions of one week and market, followed across every week.

    The chosen regions (at most k) are gathered into one array and exploded
    against the week list, so the grid is built without a join of two tables.
    """
    wk = F.lit(week) if isinstance(week, str) else week
    market = (F.col("listing_type") == listing_type) & (F.col("property_segment") == segment)
    chosen = (
        regions.where(market & (F.col(WEEK) == wk))
        .select("region_text", "active_listings")
        .orderBy(F.col("active_listings").desc_nulls_last(), F.col("region_text").asc_nulls_first())
        .limit(k)
    )
    names = chosen.agg(F.collect_list("region_text").alias("r")).scalar()
    first_week = calendar.agg(F.min(WEEK)).scalar()
    grid = calendar.select(WEEK, F.explode(names).alias("region_text"))
    rows = regions.where(market).select(
        F.col(WEEK).alias("_w"), F.col("region_text").alias("_rt"),
        F.lit(True).alias("_present"), "active_listings", "avg_psf", "price_cut_rate", "stale_60d_share",
    )
    g = grid.join(rows, (grid[WEEK] == rows["_w"]) & (grid["region_text"] == rows["_rt"]), "left")
    present = F.col("_present").isNotNull()
    return g.select(
        WEEK, "region_text",
        F.when(present, _zero("active_listings")).cast("long").alias("active_listings"),
        F.when(present, F.coalesce(F.col("avg_psf"), F.lit(0.0))).alias("avg_psf"),
        F.when(present & (F.col(WEEK) != first_week),
               F.expr(percent_half_up_sql("coalesce(price_cut_rate, 0D)", 2))).alias("cut_pct"),
        F.when(present, F.expr(percent_half_up_sql("coalesce(stale_60d_share, 0D)", 2))).alias("stale_pct"),
    )


def search_projects(project_signals: DataFrame, query: str, week: Column | str,
                    listing_type: str, segment: str) -> DataFrame:
    """Project groups of one week and market whose text contains every query word.

    The text is name, postal code, district and region joined by spaces, lower
    case; an empty query matches every row.
    """
    wk = F.lit(week) if isinstance(week, str) else week
    text = F.lower(F.concat_ws(" ", "project_name", "postal_code", "district_text", "region_text"))
    cond = (F.col(WEEK) == wk) & (F.col("listing_type") == listing_type) & (F.col("property_segment") == segment)
    for token in query.lower().split():
        cond = cond & text.contains(F.lit(token))
    return project_signals.where(cond).select(
        "project_uid", "project_name", "postal_code", "district_text", "region_text",
        "pressure_score", "pressure_rank",
    ).orderBy(_zero("pressure_score").desc(), _zero("active_listings").desc(),
              F.col("project_uid").asc_nulls_first())


# ---------------------------------------------------------------- watchlists

WATCH_COLUMNS = [
    "snapshot_week_id", "listing_type", "property_segment", "position", "project_uid",
    "project_name", "district_text", "active_listings", "pressure_score", "pressure_rank",
    "pressure_percentile", "prev_pressure_rank", "rank_move", "pressure_delta", "confidence",
]


def _watch(signals: DataFrame, qualifies: Column, order: list[Column], rules: WatchRules) -> DataFrame:
    cands = signals.where(F.col("active_listings") >= rules.min_active)
    tie = [F.col("pressure_rank").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in PROJECT_KEYS]]
    w = Window.partitionBy(*SLICE).orderBy(*order, *tie)
    return (
        cands.where(qualifies)
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= rules.k)
        .select(*WATCH_COLUMNS)
    )


def watch_new_stress(signals: DataFrame, rules: WatchRules = WatchRules()) -> DataFrame:
    """High percentile and new to the list, sharply up in rank, or sharply up in score."""
    q = (F.col("pressure_percentile") >= rules.new_stress_percentile) & (
        F.col("prev_pressure_rank").isNull()
        | (F.col("rank_move") >= rules.new_stress_rank_move)
        | (F.col("pressure_delta") >= rules.new_stress_delta)
    )
    return _watch(signals, q, [_zero("pressure_delta").desc()], rules)


def watch_persistent(signals: DataFrame, rules: WatchRules = WatchRules()) -> DataFrame:
    """Top decile now and already near the top in the previous observed week."""
    cands = Window.partitionBy(*SLICE)
    n = F.count_if(F.col("active_listings") >= rules.min_active).over(cands)
    df = signals.withColumn("_cands", n)
    q = (
        (F.col("pressure_percentile") >= rules.persistent_percentile)
        & F.col("prev_pressure_rank").isNotNull()
        & (F.col("prev_pressure_rank") <= F.greatest(F.lit(float(rules.persistent_rank_floor)),
                                                      F.col("_cands") * rules.persistent_rank_share))
    )
    return _watch(df, q, [_zero("pressure_score").desc()], rules)


def watch_deterioration(signals: DataFrame, rules: WatchRules = WatchRules()) -> DataFrame:
    """Largest week-on-week score increases (the sign is not tested)."""
    return _watch(signals, F.col("pressure_delta").isNotNull(), [_zero("pressure_delta").desc()], rules)


def watch_easing(signals: DataFrame, rules: WatchRules = WatchRules()) -> DataFrame:
    """Largest week-on-week score decreases (the sign is not tested)."""
    return _watch(signals, F.col("pressure_delta").isNotNull(), [_zero("pressure_delta").asc()], rules)


def watch_low_confidence(signals: DataFrame, rules: WatchRules = WatchRules()) -> DataFrame:
    """Low-confidence projects with a high percentile or a sharp score rise."""
    q = (F.col("confidence") == "Low") & (
        (F.col("pressure_percentile") >= rules.low_conf_percentile)
        | (F.col("pressure_delta") >= rules.low_conf_delta)
    )
    return _watch(signals, q, [_zero("pressure_score").desc()], rules)


# ---------------------------------------------------------------- drilldown

def project_drilldown(
    trends: DataFrame, districts: DataFrame, project_uid: Column | str, listing_type: str, segment: str,
    reasons: ReasonRules = ReasonRules(),
) -> DataFrame:
    """One project's weekly signals within a market, ranked among ``trends``.

    Signals are computed over the whole trend population first and filtered to the
    project afterwards; each row carries its district gap and reasons, and
    ``is_summary`` marks the project's last week.
    """
    uid = F.lit(project_uid) if isinstance(project_uid, str) else project_uid
    sig = rank_signals(trends, PROJECT)
    one = sig.where((F.col("project_uid") == uid) & (F.col("listing_type") == listing_type)
                    & (F.col("property_segment") == segment))
    one = with_benchmark(one, districts)
    last = Window.partitionBy("project_uid").orderBy(
        F.col(WEEK).desc(), *[F.col(c).asc_nulls_first() for c in PROJECT_KEYS])
    return one.select(
        *PROJECT_KEYS, "active_listings", "pressure_score", "pressure_rank", "pressure_percentile",
        "prev_pressure_rank", "rank_move", "pressure_delta", "confidence", "direction", "district_gap",
        F.expr(reason_text_sql(reasons)).alias("reasons"),
        (F.row_number().over(last) == 1).alias("is_summary"),
    )
