"""Parsing of the crawler's ISO date text without time-zone effects.

Dates are stored as text: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or
``YYYY-MM-DDTHH:MM:SSZ``, all read as UTC. Anything else (``2025-10``,
``unknown``) is unparseable. Seconds since the epoch are computed with integer
arithmetic from the calendar day and the clock time, so the session time zone and
daylight saving play no part. Helpers return Spark SQL text.
"""

from __future__ import annotations

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_TEXT = rf"\\A{_DATE}(?: {_CLOCK}|T{_CLOCK}Z)?\\z"

SECONDS_PER_DAY = 86400


def epoch_seconds_sql(text: str) -> str:
    """UTC seconds since 1970-01-01 of an ISO date text, NULL when unparseable."""
    t = f"({text})"
    day = f"try_cast(substring({t}, 1, 10) AS DATE)"
    hh = f"CAST(substring({t}, 12, 2) AS INT)"
    mm = f"CAST(substring({t}, 15, 2) AS INT)"
    ss = f"CAST(substring({t}, 18, 2) AS INT)"
    clock = (f"(CASE WHEN length({t}) > 10 THEN "
             f"CASE WHEN {hh} < 24 AND {mm} < 60 AND {ss} < 60 THEN {hh} * 3600 + {mm} * 60 + {ss} END "
             f"ELSE 0 END)")
    return (f"(CASE WHEN {t} RLIKE '{ISO_TEXT}' THEN "
            f"CAST(unix_date({day}) AS BIGINT) * {SECONDS_PER_DAY} + CAST({clock} AS BIGINT) END)")


def whole_days_sql(start_seconds: str, end_seconds: str) -> str:
    """Whole days between two times in seconds, truncated toward zero; may be negative."""
    return f"CAST((({end_seconds}) - ({start_seconds})) div {SECONDS_PER_DAY} AS BIGINT)"
