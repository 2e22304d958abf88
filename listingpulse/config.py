"""Business rules of the listing monitor, gathered in frozen dataclasses.

Every operator takes its rules as an argument with these defaults, so a team can
tune thresholds or weights without touching the Spark plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Regular weekly snapshot labels look like `sg-week-2025-10-04`: the whole text,
# case-sensitive, ASCII digits, no date check. `\A` and `\z` anchor the full input
# (Java's `$` would accept a trailing newline).
REGULAR_WEEK_PATTERN = r"\Asg-week-[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Market segments by the identity's latest property type code (exact, case-sensitive).
SEGMENT_CODES = {
    "HDB": ("HDB",),
    "PRIVATE_NON_LANDED": ("CONDO", "APT", "EXCON", "WALK"),
    "PRIVATE_LANDED": (
        "SEMI", "TERRA", "DETAC", "CORN", "LBUNG", "BUNG",
        "LCLUS", "CLUS", "CON", "SHOPH", "TOWN", "RLAND",
    ),
}
OTHER_SEGMENT = "OTHER"


@dataclass(frozen=True)
class PanelRules:
    """How raw scrapes become the listing-by-week panel."""

    week_pattern: str = REGULAR_WEEK_PATTERN
    segments: dict = field(default_factory=lambda: dict(SEGMENT_CODES))
    other_segment: str = OTHER_SEGMENT
    stale_days: tuple = (60, 90)
    unknown_district: str = "Unknown district"
    unknown_region: str = "Unknown region"
    unknown_title: str = "Unknown listing title"


@dataclass(frozen=True)
class CutRules:
    """Artefact rules that make a price cut suspicious.

    (a)/(b) a tenfold drop of price or psf, (c) a rent outlier falling under the
    cap, (d) a room rent turning into a whole-unit rent or back.
    """

    tenfold_max_pct: float = -0.75
    tenfold_ratio_low: float = 8.5
    tenfold_ratio_high: float = 11.5
    rent_type: str = "RENT"
    rent_outlier: float = 30000.0
    room_max_area: float = 350.0
    room_max_pct: float = -0.35


@dataclass(frozen=True)
class ClusterRules:
    """Bucketing that groups likely duplicate listings."""

    area_step: int = 50
    price_step: int = 50000
    min_size: int = 2


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the 0-100 pressure score, in whole points."""

    active: int = 10
    cut_rate: int = 35
    stale: int = 30
    top_agent: int = 10
    duplicates: int = 15


PROJECT_WEIGHTS = ScoreWeights()
AREA_WEIGHTS = ScoreWeights(top_agent=0, duplicates=25)


@dataclass(frozen=True)
class ReasonRules:
    """Thresholds of the short text that explains a pressure signal."""

    score_jump: float = 8.0
    rank_jump: int = 5
    cut_rate_jump: float = 0.02
    stale_jump: float = 0.03
    duplicate_jump: int = 3
    top_percentile: float = 0.9
    high_level: float = 60.0
    max_reasons: int = 3


@dataclass(frozen=True)
class WatchRules:
    """Watchlist thresholds over the exported project population."""

    k: int = 15
    min_active: int = 3
    new_stress_percentile: float = 0.85
    new_stress_rank_move: int = 10
    new_stress_delta: float = 8.0
    persistent_percentile: float = 0.9
    persistent_rank_floor: int = 10
    persistent_rank_share: float = 0.1
    low_conf_percentile: float = 0.9
    low_conf_delta: float = 8.0


@dataclass(frozen=True)
class ExportLimits:
    """Per-slice caps of the dashboard extracts and report row limits."""

    top_projects: int = 300
    top_price_cuts: int = 150
    top_duplicates: int = 150
    top_agents: int = 200
    top_agents_min_listings: int = 3
    report_min_listings: int = 5
    project_report_rows: int = 250
    price_cut_report_rows: int = 100
    project_option_rows: int = 500
    cut_history_rows: int = 100
    duplicate_report_rows: int = 150
    agent_report_rows: int = 200


@dataclass(frozen=True)
class EngineSettings:
    """Execution knobs that do not change results.

    ``value_scale`` is the number of decimals of prices and psf, used to sum them exactly.
    """

    value_scale: int = 2
