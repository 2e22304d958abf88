"""Keeping the first row per key, combined before the shuffle.

Spark turns the filter on ``row_number`` into a group limit: every task first keeps one
row of each key that it has read, and only those rows travel. So a key that holds a large
part of all rows, such as rows without an id, costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: list[Column], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs grouping together): the first by ``order``.

    ``order`` must end in a total order over the payload for deterministic output.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
