"""Connected components of a graph too large for one machine.

Alternating star steps: the large star links each node's larger neighbours to the
smallest node around it, the small star does so for the smaller ones. Both keep the
components as they are, and end with one star around each component's smallest node.
A node with very many links is only ever aggregated and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.storage import settled


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links (a, b), a > b. Repeated links change nothing; the small star removes them."""
    if large:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = sides.join(least, "a")
    if large:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    moved = near.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes with links, given links (a, b) of two long columns.

    The component is its smallest node. Links of a node to itself, null ends and
    repeated links change nothing; no links give no rows.
    """
    links = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, links = state, settled(_star(_star(links, large=True), large=False))
