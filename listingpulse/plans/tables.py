"""The derived tables of one input, built lazily and materialised once per job.

A job asks for the tables it needs; each is planned on first use and reused for
the rest of the job. The panel and the rollups, which feed several downstream
tables, are materialised (see ``staging``) so later plans start from them
instead of re-running the dedup and joins.
"""

from __future__ import annotations

from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from listingpulse.config import (
    AREA_WEIGHTS, PROJECT_WEIGHTS, ClusterRules, CutRules, EngineSettings, ExportLimits, PanelRules,
)
from listingpulse.operators import events, extracts, panel, rollups
from listingpulse.plans.staging import stage
from listingpulse.sources.readers import Sources, read_sources
from listingpulse.sources.schemas import SOURCES


class DerivedTables:
    """Lazily built derived tables over one set of sources."""

    def __init__(
        self,
        sources: Sources,
        panel_rules: PanelRules = PanelRules(),
        cut_rules: CutRules = CutRules(),
        cluster_rules: ClusterRules = ClusterRules(),
        limits: ExportLimits = ExportLimits(),
        settings: EngineSettings = EngineSettings(),
        listing_week_panel: DataFrame | None = None,
        materialize: bool = True,
        stager: Callable[[DataFrame, str], DataFrame] | None = None,
        stage_all: bool = False,
    ):
        self.sources = sources
        self.panel_rules = panel_rules
        self.cut_rules = cut_rules
        self.cluster_rules = cluster_rules
        self.limits = limits
        self.settings = settings
        self._given_panel = listing_week_panel
        self.materialize = materialize
        self.stager = stager or stage
        self.stage_all = stage_all

    def _stage(self, df: DataFrame, name: str, written_only: bool = False) -> DataFrame:
        """Materialises a table that later plans read more than once.

        ``written_only`` tables are materialised only when a custom stager writes
        them anyway (as the build does) or when the tables are shared by many jobs
        (``stage_all``); otherwise their plans run inline, which is cheaper than a
        write for tables read once or twice.
        """
        if not self.materialize or (written_only and self.stager is stage and not self.stage_all):
            return df
        return self.stager(df, name)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, fmt: str = "parquet", **kwargs) -> "DerivedTables":
        return cls(read_sources(spark, root, fmt), **kwargs)

    @cached_property
    def panel(self) -> DataFrame:
        return self._panel_and_next.select(*panel.PANEL_COLUMNS) if self._given_panel is None else self._given_panel

    @cached_property
    def _panel_and_next(self) -> DataFrame:
        """The panel with each listing's next week, which the disappearances are read from."""
        if self._given_panel is not None:
            return self._given_panel
        built = panel.listing_week_panel(
            self.sources.observations, self.sources.identities, self.sources.projects,
            self.panel_rules, self.cut_rules, self.settings, more=(panel.NEXT_SEEN,),
        )
        return self._stage(built, "listing_week_panel")

    @cached_property
    def calendar(self) -> DataFrame:
        calendar = events.week_calendar(self.panel)
        return stage(calendar, "week_calendar") if self.materialize else calendar

    @cached_property
    def disappeared(self) -> DataFrame:
        return events.disappeared_listings(self._panel_and_next, self.calendar)

    @cached_property
    def price_cuts(self) -> DataFrame:
        return events.price_cut_events(self.panel, self.cut_rules)

    @cached_property
    def clusters(self) -> DataFrame:
        return events.duplicate_clusters(self.panel, self.cluster_rules, self.settings)

    @cached_property
    def staged_disappeared(self) -> DataFrame:
        return self._stage(self.disappeared, "disappeared_listings", written_only=True)

    @cached_property
    def staged_clusters(self) -> DataFrame:
        return self._stage(self.clusters, "duplicate_clusters", written_only=True)

    @cached_property
    def area_totals(self) -> DataFrame:
        """Sums of each area's listings, which districts, regions and markets are made from."""
        totals = rollups.area_totals(self.panel, self.settings)
        return stage(totals, "area_totals") if self.materialize else totals

    @cached_property
    def project_marks(self) -> DataFrame:
        """Projects that each area adds to the areas' distinct counts."""
        marks = rollups.project_marks(self.panel)
        return stage(marks, "project_marks") if self.materialize else marks

    @cached_property
    def id_bitmaps(self) -> DataFrame:
        """Agents and agencies of each area, for the areas' distinct counts."""
        bitmaps = rollups.id_bitmaps(self.panel)
        return stage(bitmaps, "id_bitmaps") if self.materialize else bitmaps

    @cached_property
    def projects(self) -> DataFrame:
        return self._stage(rollups.project_week_metrics(
            rollups.project_totals(self.panel, self.settings), self.staged_disappeared, self.staged_clusters, PROJECT_WEIGHTS, self.settings), "project_week_metrics", written_only=True)

    @cached_property
    def districts(self) -> DataFrame:
        return self._stage(rollups.district_week_metrics(
            self.area_totals, self.id_bitmaps, self.project_marks, self.staged_disappeared, self.staged_clusters, AREA_WEIGHTS, self.settings,
            self.panel_rules), "district_week_metrics", written_only=True)

    @cached_property
    def regions(self) -> DataFrame:
        return self._stage(rollups.region_week_metrics(
            self.area_totals, self.id_bitmaps, self.project_marks, self.staged_disappeared, self.staged_clusters, AREA_WEIGHTS, self.settings), "region_week_metrics", written_only=True)

    @cached_property
    def markets(self) -> DataFrame:
        return self._stage(rollups.market_week_metrics(
            self.area_totals, self.id_bitmaps, self.project_marks, self.staged_disappeared, self.staged_clusters, self.settings),
            "market_week_metrics", written_only=True)

    @cached_property
    def agents(self) -> DataFrame:
        return self._stage(rollups.agent_project_week_metrics(self.panel, self.settings),
                           "agent_project_week_metrics", written_only=True)

    @cached_property
    def top_projects(self) -> DataFrame:
        return self._stage(extracts.top_projects(self.projects, self.limits.top_projects), "top_projects",
                           written_only=True)

    @cached_property
    def top_project_trends(self) -> DataFrame:
        return extracts.top_project_trends(self.projects, self.top_projects)


_SHARED: dict[tuple, DerivedTables] = {}


def source_fingerprint(spark: SparkSession, root: str) -> tuple:
    """Number of source files under ``root`` and a hash over their paths, sizes and times.

    Listed with the ``binaryFile`` source, which reads no file content when only
    metadata columns are selected; one row reaches the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(f"{root.rstrip('/')}/{{{','.join(SOURCES)}}}*"))
    return tuple(files.selectExpr(
        "count(1)", "sum(CAST(xxhash64(path, length, modificationTime) AS DECIMAL(38,0)))").first())


def _shared_key(spark: SparkSession, root: str) -> tuple:
    return (spark.sparkContext.applicationId, root.rstrip("/"), source_fingerprint(spark, root))


def shared_tables(spark: SparkSession, root: str) -> DerivedTables:
    """The derived tables of ``root`` for this session, materialised once.

    Jobs over the same unchanged sources reuse the staged panel and rollups; a
    change to any source file gives a new fingerprint and a fresh build.
    """
    key = _shared_key(spark, root)
    tables = _SHARED.get(key)
    if tables is None:
        tables = DerivedTables(read_sources(spark, root), stage_all=True)
        _SHARED[key] = tables
    return tables
