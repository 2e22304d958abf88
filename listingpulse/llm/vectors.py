"""Tables of vectors: which rows count, their matrices inside tasks, and work in blocks.

Comparing a set of queries with all rows takes a task for each pair of a query block and
a row block. Neither side is ever whole in a task or on the driver, and a group of equal
vectors is spread like any others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_QUERIES = 65_536
MOST_ROWS = 32_768
MERGES = 16


def complete(vector: str) -> Column:
    """True for vectors that have entries, all of them finite numbers."""
    return F.expr(f"`{vector}` is not null and size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and abs(x) < double('infinity'))")


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector is complete and as long as most are; of two lengths as frequent, the larger."""
    rows = vectors.where(complete(vector))
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (usual["length"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def merged_over_tasks(
    rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type = np.float64
) -> np.ndarray | None:
    """One flat array for all vectors of a one-column table, or None without any.

    ``part`` turns a matrix of some rows into an array, and ``merge`` joins two such arrays. Tasks
    merge what they read, a second stage merges the tasks' arrays, and the driver
    gets at most ``MERGES`` of them.
    """

    def packed(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(matrix(batch.column(0)))
                total = own if total is None else merge(total, own)
        yield from packed(total)

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for own in batch.column(0):
                own = np.frombuffer(own.as_py(), kind)
                total = own if total is None else merge(total, own)
        yield from packed(total)

    parts = rows.mapInArrow(of_rows, "part binary").repartition(MERGES).mapInArrow(of_parts, "part binary")
    total = None
    for row in parts.collect():
        own = np.frombuffer(row["part"], kind)
        total = own if total is None else merge(total, own)
    return total


def queries_against_rows(queries: DataFrame, rows: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer`` for every pair of a block of queries and a block of rows; both have a column vec_id.

    Blocks are bounded in size; there are more row blocks than that asks for if the session has
    more cores. ``answer`` gets the columns in their order, followed by the numbers of the two blocks.
    """
    n_queries, n_rows = queries.count(), rows.count()
    q = max(1, -(-n_queries // MOST_QUERIES))
    r = max(1, -(-n_rows // MOST_ROWS), min(n_rows, rows.sparkSession.sparkContext.defaultParallelism))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("query_block", own(q)).withColumn("row_block", every(r))
    right = rows.withColumn("row_block", own(r)).withColumn("query_block", every(q)).select(*rows.columns, "query_block", "row_block")
    keys = ["query_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(answer, schema)
