"""Text helpers for crawler labels and for the signal explanations (Spark SQL text)."""

from __future__ import annotations


def trim_spaces_sql(c: str) -> str:
    """Strip ASCII spaces only; tabs, no-break spaces and case are kept."""
    return f"btrim({c}, ' ')"


def blank_to_null_sql(c: str) -> str:
    """Trimmed text, NULL when nothing but spaces remains."""
    return f"nullif({trim_spaces_sql(c)}, '')"


def label_or_default_sql(c: str, default: str) -> str:
    """Trimmed label, or ``default`` when it is NULL or blank."""
    return f"coalesce({blank_to_null_sql(c)}, {quote(default)})"


def is_blank_sql(c: str) -> str:
    """True when the text is NULL or empty."""
    return f"({c} IS NULL OR {c} = '')"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_count_sql(c: str) -> str:
    """Whole number with comma thousands separators, rounded half away from zero."""
    return f"format_number(round(CAST({c} AS DECIMAL(38,12)), 0), '#,##0')"


def format_one_decimal_sql(c: str) -> str:
    """One decimal at most, no trailing zero, comma thousands separators.

    Rounds half away from zero first; the pattern alone would round half to even.
    """
    return f"format_number(round(CAST({c} AS DECIMAL(38,12)), 1), '#,##0.#')"
