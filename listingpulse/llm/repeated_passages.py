"""Finds long passages that documents share, with a sparse suffix array.

A suffix array of all words would hold one suffix for each. Here only suffixes stay that begin at
a minimiser: the place whose next few words have the smallest hash within a window. Where two
texts agree for long enough they choose the same places, so every shared passage keeps a
suffix. All suffixes are sorted across the cluster, and those that begin alike stand together. A few
of them are compared each with each, and every match is extended to the right and to the left, for
which a suffix carries the words on both sides.

Where many suffixes begin alike, or may go on in another task, comparing all pairs would cost too
much. There each window of ``least_words`` words around a suffix is reduced to a hash, and windows
whose hash occurs in two documents are shared. So no match is lost, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingpulse.llm.storage import stored
from listingpulse.llm.words import SPACED, hash_words, mixed, powers, shingles, text_bytes, text_groups


@dataclass(frozen=True)
class Passages:
    """Passages of ``least_words`` or more are found; places are chosen by runs of ``seed_words``.

    A suffix is compared with up to so many ``neighbours``; where more begin alike, hashes of windows
    find the same passages. The number changes only what that costs.
    """

    least_words: int = 50
    seed_words: int = 8
    neighbours: int = 16

    @property
    def window(self) -> int:
        return self.least_words - self.seed_words + 1


MATCH_SCHEMA = "doc_id long, begin long, end long, other_id long, window long, low boolean"
_SEED = 4  # 16-bit numbers in front of a suffix: the hash of its first words
_REACH = 2  # 16-bit numbers behind it: how far before it the first and the last of its windows begin


def _over_window(x: np.ndarray, width: int, choose) -> np.ndarray:
    """The least or greatest of x[i : i + width] for each i where that fits."""
    size = 1
    while 2 * size <= width:
        x, size = choose(x[:-size], x[size:]), 2 * size
    return choose(x[: len(x) - (width - size)], x[width - size :])


def minimisers(seeds: np.ndarray, window: int) -> np.ndarray:
    """Places whose value is the least of some full window that they are in."""
    if len(seeds) < window:
        return np.empty(0, np.int64)
    least = _over_window(seeds, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    chosen = seeds == _over_window(np.concatenate([edge, least, edge]), window, np.maximum)
    # One word over and over would choose every place; both ends and one in each window do.
    new = np.concatenate([[True], seeds[1:] != seeds[:-1]])
    since = np.arange(len(seeds)) - np.maximum.accumulate(np.where(new, np.arange(len(seeds)), 0))
    return np.flatnonzero(chosen & ((since % window == 0) | np.concatenate([new[1:], [True]])))


def reach(at: np.ndarray, seeds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before each chosen place the first and the last window begin that have their least seed there.

    Every window belongs to one place; a place without any has a first below its last.
    """
    first, last = at - window + 1, at.copy()
    for step in range(1, min(window, len(at))):
        a, b = at[:-step], at[step:]
        near, earlier = b - a < window, seeds[:-step] <= seeds[step:]
        if not near.any():
            break
        first[step:] = np.where(near & earlier, np.maximum(first[step:], a + 1), first[step:])
        last[:-step] = np.where(near & ~earlier, np.minimum(last[:-step], b - window), last[:-step])
    return at - first, at - last


def suffixes(text: pa.Array, how: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and content of each sparse suffix. The content is a row of 16-bit numbers:
    seed, the words from there on, the words before it, nearest first, and its reach; 0 stands for no word."""
    words, before, _ = hash_words(*text_bytes(text), SPACED)
    seeds, _ = shingles(words, np.array([0, len(words)]), how.seed_words)
    at = minimisers(seeds, how.window) if len(words) >= how.seed_words else np.empty(0, np.int64)
    first, last = reach(at, seeds[at], how.window)
    owner = np.searchsorted(before, at, "right") - 1
    fits = at + how.seed_words <= before[owner + 1]
    at, owner, own = at[fits], owner[fits], np.stack([first, last], axis=1)[fits].astype(np.uint16)
    short = np.concatenate([words >> np.uint64(48), [np.uint64(0)]]).astype(np.uint16)
    short[:-1] = np.maximum(short[:-1], 1)

    def around(places: np.ndarray) -> np.ndarray:
        inside = (places >= before[owner][:, None]) & (places < before[owner + 1][:, None])
        return short[np.where(inside, places, len(words))]

    after = around(at[:, None] + np.arange(how.least_words))
    ahead = around(at[:, None] - 1 - np.arange(how.window))
    return owner, at - before[owner], np.hstack([seeds[at].view(np.uint16).reshape(-1, _SEED), after, ahead, own])


def shared(a: np.ndarray, b: np.ndarray, how: Passages) -> tuple[np.ndarray, np.ndarray]:
    """How many words two suffixes with the same seed (rows of a and b) share to the left and to the right."""
    same = (a == b) & (a != 0)
    run = lambda x: np.where(x.all(axis=1), x.shape[1], x.argmin(axis=1))
    right, left = run(same[:, _SEED : _SEED + how.least_words]), run(same[:, _SEED + how.least_words : -_REACH])
    return left, right


def compare(ids: np.ndarray, places: np.ndarray, rows: np.ndarray, how: Passages) -> list[np.ndarray]:
    """Matches of sorted suffixes with those in other documents that begin alike: doc_id, begin, end, other_id.

    All matches of a suffix hold its place, so together they are one stretch.
    """
    seeds = np.ascontiguousarray(rows[:, :_SEED]).view(np.uint64).ravel()
    begin, end, other = places.copy(), places.copy(), np.full(len(ids), np.iinfo(np.int64).max)
    for step in range(1, min(how.neighbours, len(ids) - 1) + 1):
        b = np.flatnonzero((seeds[step:] == seeds[:-step]) & (ids[step:] != ids[:-step])) + step
        left, right = shared(rows[b], rows[b - step], how)
        long = left + right >= how.least_words
        b, left, right = b[long], left[long], right[long]
        for x, y in ((b, b - step), (b - step, b)):
            begin[x], end[x] = np.minimum(begin[x], places[x] - left), np.maximum(end[x], places[x] + right)
            other[x] = np.minimum(other[x], ids[y])
    found = end > begin
    return [ids[found], begin[found], end[found], other[found]]


def windows(ids: np.ndarray, places: np.ndarray, rows: np.ndarray, how: Passages) -> list[np.ndarray]:
    """All windows that belong to suffixes: doc_id, begin, hash, and whether the id is one of the two smallest here."""
    right, left = rows[:, _SEED : _SEED + how.least_words], rows[:, _SEED + how.least_words : -_REACH]
    words = np.hstack([left[:, how.window - 2 :: -1], right])
    up, down = powers(words.shape[1] + 1)
    sums = np.zeros((len(ids), words.shape[1] + 1), np.uint64)
    np.cumsum(mixed(words.astype(np.uint64)) * up[:-1], axis=1, out=sums[:, 1:])
    hashes = mixed((sums[:, how.least_words :] - sums[:, : how.window]) * down[: how.window])
    back = np.arange(how.window)[::-1]  # how far before its suffix each window begins
    first, last = rows[:, -2:-1].astype(np.int64), rows[:, -1:].astype(np.int64)
    whole = ((left != 0).sum(axis=1)[:, None] >= back) & ((right != 0).sum(axis=1)[:, None] >= how.least_words - back)
    row, column = np.nonzero(whole & (back <= first) & (back >= last))
    ids, begin, hashes = ids[row], places[row] - back[column], hashes[row, column]
    order = np.lexsort((ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    other = new.copy()
    other[1:] |= ids[order[1:]] != ids[order[:-1]]
    rank = np.cumsum(other)
    low = np.zeros(len(order), bool)
    low[order] = other & (rank - np.maximum.accumulate(np.where(new, rank, 0)) < 2)
    return [ids, begin, hashes.view(np.int64), low]


def matches(docs: DataFrame, how: Passages) -> DataFrame:
    """Stretches that cover all words of shared passages: doc_id, begin, end, other_id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch.column(1), 2 << 20):
                owner, at, rows = suffixes(batch.column(1).slice(first, last - first), how)
                content = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first).take(pa.array(owner)), pa.array(at), content.cast(pa.binary())], names=["doc_id", "place", "suffix"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "begin", "end", "other_id", "window", "low"]

        def hashed(*part: np.ndarray) -> pa.RecordBatch:
            ids, begin, hashes, low = map(pa.array, windows(*part, how))
            return pa.RecordBatch.from_arrays([ids, begin, pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.int64()), hashes, low], names=names)

        rest, crowded = None, None
        for batch in batches:
            if not len(batch):
                continue
            part = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(len(batch), -1)]
            part = part if rest is None else [np.concatenate(x) for x in zip(rest, part)]
            seeds = np.ascontiguousarray(part[2][:, :_SEED]).view(np.uint64).ravel()
            begins = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
            sizes = np.diff(np.append(begins, len(seeds)))
            crowded = seeds[0] if crowded is None else crowded  # the first ones may have begun in another task
            many = (sizes > how.neighbours + 1) | (seeds[begins] == crowded)
            crowded = seeds[-1] if many[-1] else crowded
            waits = np.arange(len(seeds)) >= (len(seeds) if many[-1] else begins[-1])
            many = np.repeat(many, sizes)
            rest = [x[waits] for x in part]
            found = compare(*[x[~many & ~waits] for x in part], how)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.nulls(len(found[0]), pa.int64()), pa.nulls(len(found[0]), pa.bool_())], names=names)
            if many.any():
                yield hashed(*[x[many] for x in part])
        if rest is not None and len(rest[0]):
            yield hashed(*rest)  # the last ones may go on in another task

    order = ["suffix", "place", "doc_id"]
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.mapInArrow(cut, "doc_id long, place long, suffix binary").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ordered.mapInArrow(joined, MATCH_SCHEMA), "suffix-matches")

    # Each task names its two smallest ids of a window, so the smallest two of all are among them.
    holders = found.where("low").groupBy("window").agg(F.slice(F.sort_array(F.collect_set("doc_id")), 1, 2).alias("ids")).where("size(ids) > 1")
    # Stored, so that the join can deal the many places of one window over several tasks.
    holders = stored(holders.select("window", F.col("ids")[0].alias("least"), F.col("ids")[1].alias("next")), "shared-windows")
    common = found.where("window is not null").select("doc_id", "begin", "window").join(holders, "window").select(
        "doc_id", "begin", (F.col("begin") + how.least_words).alias("end"),
        F.when(F.col("least") == F.col("doc_id"), F.col("next")).otherwise(F.col("least")).alias("other_id"),
    )
    return found.where("window is null").select("doc_id", "begin", "end", "other_id").unionByName(common)


def find_repeated_passages(docs: DataFrame, how: Passages = Passages()) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that another document has too: doc_id, begin, end, n_words, other_id.

    Words stand between white space, with A-Z as a-z; ``begin`` and ``end`` count them from 0, the
    end exclusive. Each row is a stretch of words covered by matches of at least
    ``least_words`` words; ``other_id`` is the smallest id of another
    document that has such a match with it. A document
    that repeats only itself has no row, and neither have null, empty and short texts or rows
    without an id. Ids are expected once each; rows with equal ids count as one document.
    """
    by_place = Window.partitionBy("doc_id").orderBy("begin", "end")
    found = matches(docs, how).groupBy("doc_id", "begin", "end").agg(F.min("other_id").alias("other_id"))
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("new", F.coalesce(F.col("begin") > reach, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("new").over(by_place))
        .groupBy("doc_id", "part").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .select("doc_id", "begin", "end", (F.col("end") - F.col("begin")).alias("n_words"), "other_id")
    )
