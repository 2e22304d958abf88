"""Mines hard negatives: rows of other labels that score close to an anchor's positives.

Scores are inner products of whole numbers, and must be exact, or ties and limits would fall
differently from run to run. Matrix products are fast in float32, which holds whole numbers only up
to 2**24. So the matrices are reduced modulo several small primes, multiplied once for each of
them, and the exact scores are put together by the Chinese remainder theorem.

Anchors are compared with all rows in blocks: once to find their positives, and once more for the
negatives, when the positives' scores are known. A task passes on only the best rows of its block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingpulse.llm.storage import stored
from listingpulse.llm.vectors import matrix, queries_against_rows

#: Residues around zero of these primes fit a byte.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
EXACT_TERMS = 2**24 // 125**2
CHUNK = 128


def primes_for(largest: int) -> tuple[int, ...]:
    """The primes that tell all whole numbers from -largest to largest apart."""
    product = 1
    for n, p in enumerate(PRIMES, 1):
        product *= p
        if product > 2 * largest:
            return PRIMES[:n]
    raise ValueError(f"scores of up to {largest} need more than {len(PRIMES)} primes; scale the components down")


def residues(rows: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo a prime, around zero, as float32."""
    return ((rows + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two matrices, given as their residues for each prime."""
    product = int(np.prod(primes, dtype=np.int64))
    total = np.zeros((len(a[0]), len(b[0])), np.int64)
    for x, y, p in zip(a, b, primes):
        part = np.zeros(total.shape, np.int64)
        for at in range(0, x.shape[1], EXACT_TERMS):  # float32 is exact for so many terms
            part += (x[:, at : at + EXACT_TERMS] @ y[:, at : at + EXACT_TERMS].T).astype(np.int64)
        rest = product // p
        total += part % p * pow(rest, -1, p) % p * rest
    total %= product
    return np.where(total > product // 2, total - product, total)


@dataclass(frozen=True)
class Mining:
    """Negatives must score between ``low`` and ``high`` percent of the positive."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > most:
        at_least = np.partition(scores, len(scores) - most)[len(scores) - most]
        places = np.flatnonzero(scores >= at_least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort([ids[places], -scores[places]])][:most]


def _scored(anchors: pa.Table, rows: pa.Table, primes: tuple[int, ...]):
    """Each anchor's number with its scores for all rows of the block."""
    split = lambda m: [residues(m, p) for p in primes]
    every = split(matrix(rows["vector"]))
    for first in range(0, len(anchors), CHUNK):
        some = anchors.slice(first, CHUNK)
        for i, scores in enumerate(exact_products(split(matrix(some["vector"])), every, primes), first):
            yield i, scores


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    """One table of long columns from tuples of scalars and arrays."""
    columns = [[] for _ in names]
    for part in parts:
        n = max(np.size(x) for x in part)
        for column, x in zip(columns, part):
            column.append(np.broadcast_to(x, n))
    return pa.table({name: np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for name, c in zip(names, columns)})


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, how: Mining = Mining()) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score; all long but rank.

    Both tables have vec_id, label and vector: whole numbers, equally many in each row (see
    ``vectors.usable``). An anchor's positives are the other rows of its label with the highest
    scores; ties go to the smaller id. For each, the best rows of other labels between the limits
    follow, ranked from 1. Rows without id or label take no part; a row with an anchor's id
    counts as the anchor itself. Without positives, or rows between the limits, there are no rows.
    """
    shape = ["vec_id", "label", "vector"]
    known = "vec_id is not null and label is not null"
    rows, anchors = (x.where(known).selectExpr("cast(vec_id as long) vec_id", "label", "vector") for x in (rows, anchors))
    squares = "aggregate(vector, 0L, (s, x) -> s + cast(x as long) * x)"
    longest = [x.agg(F.expr(f"max({squares})")).first()[0] or 0 for x in (rows, anchors)]
    primes = primes_for(int(np.sqrt(float(longest[0]) * longest[1])) + 1)

    def positives(own: pa.Table, block: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score"]
        if not len(own) or not len(block):
            return _table([], names)
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        own_ids, own_labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        found = []
        for i, scores in _scored(own, block, primes):
            alike = np.flatnonzero((labels == own_labels[i]) & (ids != own_ids[i]))
            best = alike[_best(scores[alike], ids[alike], how.positives)]
            found.append((own_ids[i], ids[best], scores[best]))
        return _table([x for x in found if len(x[1])], names)

    def negatives(own: pa.Table, block: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not len(own) or not len(block):
            return _table([], names)
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        own_ids, own_labels, given = own["vec_id"].to_numpy(), own["label"].to_numpy(), own["positives"]
        found = []
        for i, scores in _scored(own, block, primes):
            other = np.flatnonzero(labels != own_labels[i])
            for positive in given[i].as_py():
                score = positive["positive_score"]
                between = other[(100 * scores[other] >= how.low * score) & (100 * scores[other] <= how.high * score)]
                best = between[_best(scores[between], ids[between], how.negatives)]
                found.append((own_ids[i], positive["positive_id"], score, ids[best], scores[best]))
        return _table([x for x in found if len(x[3])], names)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = queries_against_rows(anchors.select(shape), rows.select(shape), positives, "anchor_id long, positive_id long, positive_score long")
    close = close.withColumn("place", F.row_number().over(order)).where(F.col("place") <= how.positives)
    close = close.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # a few each
    known = stored(anchors.join(close, F.col("vec_id") == F.col("anchor_id")).select(*shape, "positives"), "anchors-with-positives")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = queries_against_rows(known, rows.select(shape), negatives, schema).withColumn("rank", F.row_number().over(order))
    return hard.where(F.col("rank") <= how.negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
