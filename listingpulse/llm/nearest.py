"""Approximate nearest neighbours by multiprobe hashing.

A hash function projects a vector on a random normal direction and cuts the line into cells of one
width, so that near vectors often share a cell. Several functions make a bucket, and several tables
of buckets hold every row. A query visits its own bucket in each table and then the ones next to
it, in the order in which they are likely to hold a neighbour: first where the query lies close to
the border. What the tables find is merged, and distances on the original vectors decide.

How selective the buckets are, and how many are visited, is fitted on a bounded sample of rows whose
true neighbours are found by comparison with all rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from listingpulse.llm.storage import stored
from listingpulse.llm.vectors import matrix, queries_against_rows

SAMPLE = 256
TABLES = 16
FUNCTIONS = (16, 12, 10, 8, 6, 4, 2)
MOST_PROBES = 256
CHUNK = 64


def probe_order(functions: int, most: int) -> np.ndarray:
    """The sets of borders to cross, likeliest first, one in each row; ``2 * functions`` fills up short rows.

    A set names borders by how close they are to the query, from 0. Its expected squared distance
    follows from the number of functions alone, so one order serves all queries.
    """
    m, j = functions, np.arange(1, 2 * functions + 1)
    far = 2 * m + 1 - j
    cost = np.where(j <= m, j * (j + 1) / (4 * (m + 1) * (m + 2)), 1 - far / (m + 1) + far * (far + 1) / (4 * (m + 1) * (m + 2)))
    sets, heap = [()], [(cost[0], (0,))]
    while heap and len(sets) < most:
        total, own = heapq.heappop(heap)
        if not any(2 * m - 1 - i in own for i in own):  # both borders of one cell
            sets.append(own)
        last = own[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total + cost[last + 1], (*own, last + 1)))
            heapq.heappush(heap, (total + cost[last + 1] - cost[last], (*own[:-1], last + 1)))
    width = max(map(len, sets)) or 1
    return np.array([[*own, *[2 * m] * (width - len(own))] for own in sets])


@dataclass(frozen=True)
class Hashing:
    """``directions``: one matrix (dimensions, functions) for each table; ``order``: see :func:`probe_order`.

    ``recall`` is what the sample of the fit reached, 1 for an empty table.
    """

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    width: float
    order: np.ndarray
    recall: float = 1.0

    def places(self, rows: np.ndarray, table: int) -> np.ndarray:
        return rows @ self.directions[table] / self.width + self.offsets[table]

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of each row in each table."""
        return np.stack([(np.floor(self.places(rows, t)).astype(np.int64) * self.factors).sum(axis=1) for t in range(len(self.directions))], axis=1)

    def probes(self, queries: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each query visits in a table, in order."""
        places = self.places(queries, table)
        cells = np.floor(places)
        closest = np.argsort(np.concatenate([places - cells, 1 - places + cells], axis=1), axis=1, kind="stable")
        steps = np.concatenate([-self.factors, self.factors])[closest]
        steps = np.concatenate([steps, np.zeros((len(queries), 1), np.int64)], axis=1)
        return (cells.astype(np.int64) * self.factors).sum(axis=1)[:, None] + steps[:, self.order].sum(axis=2)


def _hashing(dimensions: int, functions: int, width: float, seed: int) -> Hashing:
    draw = np.random.default_rng(seed)
    return Hashing(
        draw.standard_normal((TABLES, dimensions, functions)), draw.random((TABLES, functions)),
        draw.integers(1 << 62, size=functions, dtype=np.int64) * 2 + 1, width, probe_order(functions, MOST_PROBES),
    )


def distances(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - query) ** 2).sum(axis=1))


def _nearest(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the nearest rows, ties by smaller id."""
    far = distances(query, rows)
    places = np.flatnonzero(far <= np.partition(far, most - 1)[most - 1]) if len(far) > most else np.arange(len(far))
    places = places[np.lexsort([ids[places], far[places]])][:most]
    return places, far[places]


def sample_neighbours(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``SAMPLE`` rows chosen by a hash of their id, and their nearest neighbours among all rows.

    Returns the sample's vectors, the neighbours' vectors, and the row of the sample that each
    neighbour belongs to. A task sends on only the nearest of all rows that it read.
    """
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    own_ids, own = sample["vec_id"].to_numpy(), matrix(sample["vector"]).astype(float)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far, near = np.full((len(own), most), np.inf), np.zeros((len(own), most, own.shape[1]))
        for batch in batches:
            if len(batch):
                vectors = matrix(batch.column(1)).astype(float)
                squares = (own**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * own @ vectors.T
                squares[own_ids[:, None] == batch.column(0).to_numpy()] = np.inf
                squares = np.concatenate([far, squares], axis=1)
                places = np.argpartition(squares, most - 1, axis=1)[:, :most]
                far = np.take_along_axis(squares, places, axis=1)
                old = np.take_along_axis(near, np.minimum(places, most - 1)[:, :, None], axis=1)
                near = np.where((places < most)[:, :, None], old, vectors[np.maximum(places - most, 0)])
        query, place = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(far[query, place]), pa.array(list(near[query, place]), pa.list_(pa.float64()))], names=["query", "far", "vector"]
        )

    near = rows.select("vec_id", "vector").mapInArrow(best, "query long, far double, vector array<double>")
    order = Window.partitionBy("query").orderBy("far")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("query", "vector").toArrow()
    return own, matrix(near["vector"]), near["query"].to_numpy()


def fit_hashing(rows: DataFrame, recall: float = 0.97, most: int = 10, seed: int = 29) -> Hashing:
    """The most selective buckets, with the fewest visits, that find ``recall`` of the sample's true neighbours.

    ``rows``: vec_id, vector. If none reaches it, the least selective buckets are visited as often as allowed.
    """
    queries, near, owner = sample_neighbours(rows, most)
    if not len(near):
        return _hashing(queries.shape[1], FUNCTIONS[-1], 1.0, seed)
    width = 2 * float(np.mean(distances(queries[owner], near))) or 1.0
    for functions in FUNCTIONS:
        hashing = _hashing(queries.shape[1], functions, width, seed)
        buckets = hashing.buckets(near)
        needed = np.full(len(near), MOST_PROBES)
        for t in range(TABLES):
            hit = hashing.probes(queries, t)[owner] == buckets[:, t, None]
            needed = np.minimum(needed, np.where(hit.any(axis=1), hit.argmax(axis=1), MOST_PROBES))
        found = np.cumsum(np.bincount(needed, minlength=MOST_PROBES)[: len(hashing.order)]) / len(near)
        if found[-1] >= recall:
            visits = int(np.argmax(found >= recall)) + 1
            return replace(hashing, order=hashing.order[:visits], recall=float(found[visits - 1]))
    return replace(hashing, recall=float(found[-1]))


def build_index(rows: DataFrame, hashing: Hashing) -> DataFrame:
    """Every row (vec_id, vector) with its bucket in each table, as a stored table that serves many searches."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                buckets = hashing.buckets(matrix(batch.column(1)).astype(float))
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * buckets.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(buckets.ravel()))], names=["vec_id", "vector", "buckets"])

    rows = rows.select("vec_id", "vector")
    return stored(rows.mapInArrow(hashed, StructType([*rows.schema.fields, StructField("buckets", ArrayType(LongType()))])), "hash-tables")


def search(index: DataFrame, queries: DataFrame, hashing: Hashing, most: int = 10) -> DataFrame:
    """The nearest rows found for each query (vec_id, vector): query_id, rank from 1, vec_id, distance.

    Rows with the query's own id are left out, and ties go to the smaller id. A query that shares no
    visited bucket with any row has no result.
    """

    def answer(asked: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if len(asked) and len(block):
            ids, rows, buckets = block["vec_id"].to_numpy(), matrix(block["vector"]).astype(float), matrix(block["buckets"])
            own_ids, own = asked["vec_id"].to_numpy(), matrix(asked["vector"]).astype(float)
            tables = [(order, buckets[order, t]) for t in range(buckets.shape[1]) for order in [np.argsort(buckets[:, t], kind="stable")]]
            for first in range(0, len(own), CHUNK):
                some = own[first : first + CHUNK]
                seen = np.zeros((len(some), len(ids)), bool)
                for t, (order, held) in enumerate(tables):
                    visited = hashing.probes(some, t)
                    begin, end = np.searchsorted(held, visited, "left"), np.searchsorted(held, visited, "right")
                    sizes = (end - begin).ravel()
                    after = np.cumsum(sizes)
                    at = np.arange(after[-1]) + np.repeat(begin.ravel() - after + sizes, sizes)
                    seen[np.repeat(np.arange(len(some)), sizes.reshape(len(some), -1).sum(axis=1)), order[at]] = True
                for i, query in enumerate(some):
                    near = np.flatnonzero(seen[i] & (ids != own_ids[first + i]))
                    places, far = _nearest(query, rows[near], ids[near], most)
                    parts.append((np.full(len(far), own_ids[first + i]), ids[near[places]], far))
        joined = lambda k, kind: np.concatenate([p[k] for p in parts]).astype(kind) if parts else np.zeros(0, kind)
        return pa.table({"query_id": joined(0, np.int64), "vec_id": joined(1, np.int64), "distance": joined(2, float)})

    found = queries_against_rows(queries.select("vec_id", "vector"), index, answer, "query_id long, vec_id long, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "distance")


def find_neighbours(rows: DataFrame, queries: DataFrame, most: int = 10, recall: float = 0.97) -> DataFrame:
    """:func:`search` over a fresh index of all rows.

    Both tables have vec_id and vector. Vectors must be complete and equally long (see
    ``vectors.usable``); rows without an id take no part. An empty table gives no rows.
    """
    rows, queries = (x.where("vec_id is not null").selectExpr("cast(vec_id as long) vec_id", "vector") for x in (rows, queries))
    hashing = fit_hashing(rows, recall, most)
    return search(build_index(rows, hashing), queries, hashing, most)
