"""Per-slice top-k extracts for the dashboard bundle.

Each extract ranks within (week, market) with ``row_number`` and keeps the first
k. Spark plans the ``rn <= k`` filter as a window group limit, so every map task
keeps only its local top k per slice before the shuffle: the exchanged data is
bounded by k × slices × tasks whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingpulse.operators.events import CLUSTER_COLUMNS, CLUSTER_GRAIN, PRICE_CUT_COLUMNS, SLICE
from listingpulse.operators.rollups import AGENT_COLUMNS, AGENT_KEYS, PROJECT_COLUMNS, PROJECT_KEYS


def asc(cols: list[str]) -> list[Column]:
    """Ascending order with NULLs first, as a tie-break over a grain."""
    return [F.col(c).asc_nulls_first() for c in cols]


def top_k_per_slice(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """Rows ranked within (week, market) by ``order``; keeps ``rn <= k``."""
    w = Window.partitionBy(*SLICE).orderBy(*order)
    ranked = df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return ranked.select(*columns, F.col("rn").cast("int").alias("rn"))


def top_projects(projects: DataFrame, k: int = 300) -> DataFrame:
    """The k largest project groups per slice by active listings, then score."""
    order = [F.col("active_listings").desc_nulls_last(), F.col("pressure_score").desc_nulls_last(),
             *asc(PROJECT_KEYS)]
    top = top_k_per_slice(projects.where(F.col("project_uid").isNotNull()), order, k, PROJECT_COLUMNS)
    return top.orderBy("snapshot_week_id", "listing_type", "property_segment", "rn")


def top_project_trends(projects: DataFrame, top: DataFrame) -> DataFrame:
    """Every project row, any week or market, of a uid present in ``top``."""
    uids = top.select("project_uid").distinct()
    return projects.join(uids, "project_uid", "left_semi").select(*PROJECT_COLUMNS).orderBy("project_uid", "snapshot_week_id")


def top_price_cuts(cuts: DataFrame, k: int = 150) -> DataFrame:
    """The k deepest ``ok`` cuts per slice (unrounded change ascending)."""
    order = [F.col("price_change_pct").asc_nulls_first(), F.col("listing_id").asc_nulls_first()]
    return top_k_per_slice(cuts.where(F.col("quality_flag") == "ok"), order, k, PRICE_CUT_COLUMNS)


def top_duplicate_clusters(clusters: DataFrame, k: int = 150) -> DataFrame:
    """The k largest duplicate clusters per slice."""
    order = [F.col("candidate_listing_count").desc_nulls_last(), F.col("project_name").asc_nulls_first(),
             *asc(CLUSTER_GRAIN)]
    return top_k_per_slice(clusters, order, k, CLUSTER_COLUMNS)


def top_agents(agents: DataFrame, min_listings: int = 3, k: int = 200) -> DataFrame:
    """The k agent-project rows with most active listings per slice."""
    order = [F.col("active_listings").desc_nulls_last(), F.col("price_cut_listings").desc_nulls_last(),
             *asc(AGENT_KEYS)]
    return top_k_per_slice(agents.where(F.col("active_listings") >= min_listings), order, k, AGENT_COLUMNS)
