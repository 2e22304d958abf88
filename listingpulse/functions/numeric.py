"""Exact rounding and summation as Spark SQL expressions.

Rates, shares and means are published rounded half away from zero on their exact
value. Rounding a double (``round(57 / 800, 4)``) can land on the wrong side of a
tie, and summing doubles gives results that depend on partitioning. These helpers
keep the arithmetic in integers and decimals inside the JVM, so the results are
the same for every partitioning and engine.

Each helper returns SQL text over column names or other SQL snippets; the
``Column`` forms wrap it with ``F.expr``. Building expressions as text keeps a
whole projection to one parse on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int(n: int) -> str:
    return f"CAST({n} AS DECIMAL(38,0))"


def half_up_quotient_sql(num: str, den: str) -> str:
    """round(num / den) half away from zero, for integral num and positive den, as a long."""
    return (f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) + ({den})) div (2 * ({den})))")


def ratio_half_up_sql(num: str, den: str, dp: int) -> str:
    """Exact ``num / den`` of two counts rounded to ``dp`` decimals; NULL when den is 0.

    Counts stay far below the range of a long, whose arithmetic is much faster than that of decimals.
    """
    n = f"(CAST({num} AS BIGINT) * {10**dp}L)"
    d = f"CAST({den} AS BIGINT)"
    return f"(CASE WHEN {d} > 0 THEN CAST({half_up_quotient_sql(n, d)} AS DOUBLE) / 1E{dp} END)"


def ratio_half_up(num: str, den: str, dp: int) -> Column:
    return F.expr(ratio_half_up_sql(num, den, dp))


def exact_sum_sql(c: str, scale: int = 2) -> str:
    """Aggregate: exact sum of a double column whose values carry ``scale`` decimals."""
    return f"sum(CAST({c} AS DECIMAL(26,{scale})))"


def exact_sum(c: str, scale: int = 2) -> Column:
    return F.expr(exact_sum_sql(c, scale))


def exact_sum_of_squares(c: str, scale: int = 2) -> Column:
    """Aggregate: exact sum of squared values, in units of ``10**-scale`` squared."""
    units = f"CAST(CAST({c} AS DECIMAL(26,{scale})) * {10**scale} AS DECIMAL(26,0))"
    return F.expr(f"sum({units} * {units})")


def mean_half_up_sql(total: str, count: str, scale: int, dp: int) -> str:
    """Mean ``total / count`` rounded half away from zero to ``dp`` decimals.

    ``total`` is an exact decimal sum with ``scale`` decimals; NULL when count is 0.
    """
    units = f"CAST({total} * {_int(10**scale)} AS DECIMAL(38,0))"
    if dp >= scale:
        num, den = f"({units} * {_int(10 ** (dp - scale))})", f"CAST({count} AS DECIMAL(38,0))"
    else:
        num, den = units, f"(CAST({count} AS DECIMAL(38,0)) * {_int(10 ** (scale - dp))})"
    return f"(CASE WHEN {count} > 0 THEN CAST({half_up_quotient_sql(num, den)} AS DOUBLE) / 1E{dp} END)"


def mean_half_up(total: str, count: str, scale: int, dp: int) -> Column:
    return F.expr(mean_half_up_sql(total, count, scale, dp))


def population_variance_half_up_sql(total: str, total_sq_units: str, count: str, scale: int, dp: int) -> str:
    """Population variance from exact sums, rounded half away from zero.

    Uses n·Σx² − (Σx)², exact in integers; NULL with fewer than two values.
    """
    units = f"CAST({total} * {_int(10**scale)} AS DECIMAL(38,0))"
    n = f"CAST({count} AS DECIMAL(38,0))"
    num = f"({n} * {total_sq_units} - {units} * {units})"
    if 2 * scale >= dp:
        den = f"({n} * {n} * {_int(10 ** (2 * scale - dp))})"
    else:
        num, den = f"({num} * {_int(10 ** (dp - 2 * scale))})", f"({n} * {n})"
    return f"(CASE WHEN {count} > 1 THEN CAST({half_up_quotient_sql(num, den)} AS DOUBLE) / 1E{dp} END)"


def population_variance_half_up(total: str, total_sq_units: str, count: str, scale: int, dp: int) -> Column:
    return F.expr(population_variance_half_up_sql(total, total_sq_units, count, scale, dp))


def percent_half_up_sql(c: str, dp: int, scale: int = 4) -> str:
    """100 × a rate that carries ``scale`` decimals, rounded half away from zero."""
    return f"CAST(round(CAST({c} AS DECIMAL(20,{scale})) * 100, {dp}) AS DOUBLE)"


def percent_half_up(c: str, dp: int, scale: int = 4) -> Column:
    return F.expr(percent_half_up_sql(c, dp, scale))


def pct_change_half_up_sql(price: str, prior: str, dp: int, scale: int = 2) -> str:
    """100 × (price − prior) / prior on exact decimals, rounded half away from zero.

    NULL unless prior > 0; an integer quotient, so nothing rounds before the end.
    """
    p = f"CAST(CAST({price} AS DECIMAL(20,{scale})) * {10**scale} AS DECIMAL(38,0))"
    q = f"CAST(CAST({prior} AS DECIMAL(20,{scale})) * {10**scale} AS DECIMAL(38,0))"
    num = f"(({p} - {q}) * {_int(10 ** (dp + 2))})"
    return f"(CASE WHEN {q} > 0 THEN CAST({half_up_quotient_sql(num, q)} AS DOUBLE) / 1E{dp} END)"


def pct_change_half_up(price: str, prior: str, dp: int, scale: int = 2) -> Column:
    return F.expr(pct_change_half_up_sql(price, prior, dp, scale))


def weighted_sum_half_up_sql(terms: list[tuple[int, str, str]], dp: int) -> str:
    """``sum(weight * value / maximum)`` rounded once, half away from zero.

    Values and maxima are SQL snippets of whole numbers and weights whole
    numbers. The terms are added over the product of all maxima, so nothing
    rounds before the end. A term whose maximum is 0 counts 0.
    """
    tops = [f"CAST(greatest(coalesce({m}, 0), 1) AS DECIMAL(38,0))" for _, _, m in terms]
    parts = []
    for i, (weight, value, _) in enumerate(terms):
        factors = [_int(weight), f"CAST(coalesce({value}, 0) AS DECIMAL(38,0))",
                   *(top for j, top in enumerate(tops) if j != i)]
        parts.append(f"({' * '.join(factors)})")
    num = f"(({' + '.join(parts)}) * {_int(10**dp)})"
    den = f"({' * '.join(tops)})"
    return f"CAST({half_up_quotient_sql(num, den)} AS DOUBLE) / 1E{dp}"


def rate_units_sql(rate: str, scale: int = 4) -> str:
    """A rate that carries ``scale`` decimals, as a whole number of its last place."""
    return f"CAST(CAST({rate} AS DECIMAL(20,{scale})) * {10**scale} AS DECIMAL(38,0))"
