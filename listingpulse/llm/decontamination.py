"""Finds benchmark passages in a corpus with a distributed positional inverted index.

The index consists of segments of whole documents. A segment holds, for each term of the
test items, the ascending word places where its documents use it. A test passage is found
by taking its terms from the rarest in the segment on, moving each term's places back by
the term's place in the passage, and keeping the starts on which all lists agree. A passage
that is longer than the rest of a document cannot match across documents, because a gap
lies between them.

Each segment answers for its own documents, so no posting leaves it, however many documents
share a passage. The stored segments grow with the use of test terms in the corpus.

The windows of the test items are sent to all tasks. If there are too many for that at once,
the stored index holds all words and is searched in several passes, each for a part of the windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.rows import without_rows
from listingpulse.llm.storage import stored
from listingpulse.llm.words import TERM, hash_words, text_bytes, text_groups

WINDOW = 10
SEGMENT_BYTES = 16 << 20
INDEX_SCHEMA = "doc_ids array<long>, begins binary, sizes binary, terms binary, offsets binary, places binary"
INDEX_PARTS = [f.split()[0] for f in INDEX_SCHEMA.split(", ")][1:]
MATCH_SCHEMA = "segment long, place long, doc_id long, n_words long, hits array<struct<first:long,last:long>>, n_near long, items array<string>"
#: Words in any of the stretches, which may overlap.
_N_HIT = """aggregate(array_sort(hits), named_struct('n', 0L, 'last', 0L), (a, h) -> named_struct(
    'n', a.n + greatest(0L, h.last - greatest(h.first, a.last)), 'last', greatest(a.last, h.last)), a -> a.n)"""


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Windows of the test items: rows (hashes, item), each once. Missing words of short items are 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch.column(1), 1 << 20):
                rows = batch.slice(first, last - first)
                words, before, _ = hash_words(*text_bytes(rows.column(1)), TERM)
                sizes = np.diff(before)
                counts = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
                owner = np.repeat(np.arange(len(sizes)), counts)
                at = np.arange(len(owner)) + np.repeat(before[:-1] - np.cumsum(counts) + counts, counts)
                places = at[:, None] + np.arange(window)
                hashes = np.append(words, np.uint64(0))[np.where(places < before[1:][owner][:, None], places, len(words))]
                hashes = pa.array([row.tobytes() for row in hashes], pa.binary())
                yield pa.RecordBatch.from_arrays([hashes, rows.column(0).take(pa.array(owner))], names=["hashes", "item"])

    rows = items.selectExpr("cast(item_id as string) as item", "text").where("item is not null and text is not null")
    return rows.mapInArrow(cut, "hashes binary, item string").distinct()


def read_windows(rows: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Distinct windows as rows of word hashes, (window, item) pairs in order, and the items' names."""
    rows = rows.toArrow()
    items = rows["item"].combine_chunks().dictionary_encode()
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64).reshape(-1, window)
    windows, which = np.unique(hashes, axis=0, return_inverse=True)
    owners = np.stack([which.ravel(), items.indices.to_numpy(zero_copy_only=False)], 1).astype(np.int64)
    return windows, owners[np.lexsort(owners.T[::-1])], items.dictionary.to_pylist()


def build_index(docs: DataFrame, terms: np.ndarray | None, gap: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional postings of the given terms (sorted hashes) or of all, one row for each segment of documents."""
    terms = docs.sparkSession.sparkContext.broadcast(terms)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch.column(1), SEGMENT_BYTES):
                rows = batch.slice(first, last - first)
                words, before, _ = hash_words(*text_bytes(rows.column(1)), TERM)
                wanted = np.unique(words) if terms.value is None else terms.value
                sizes = np.diff(before)
                begins = before[:-1] + gap * np.arange(len(sizes))
                at = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
                used = np.flatnonzero(wanted[at] == words) if len(wanted) else np.empty(0, np.int64)
                term, place = at[used], used + np.repeat(gap * np.arange(len(sizes)), sizes)[used]
                order = np.argsort(term, kind="stable")
                counts = np.bincount(term, minlength=len(wanted))
                own = np.flatnonzero(counts)
                columns = (
                    begins.astype(np.int64), sizes.astype(np.int64),
                    wanted[own], np.concatenate([[0], np.cumsum(counts[own])]).astype(np.int64), place[order].astype(np.int32 if begins[-1] + sizes[-1] < 2**31 else np.int64),
                )
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([c.tobytes()], pa.binary()) for c in columns)], names=[f.split()[0] for f in INDEX_SCHEMA.split(", ")])

    return docs.selectExpr(f"cast(`{doc_id}` as long) as doc_id", f"`{text}` as text").mapInArrow(segments, INDEX_SCHEMA)


def _within(places: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Which of the wanted places have a posting at most ``slack`` away."""
    if not len(places):
        return np.zeros(len(wanted), bool)
    at = np.searchsorted(places, wanted - slack)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + slack)


def search(windows: np.ndarray, terms: np.ndarray, offsets: np.ndarray, places: np.ndarray, slack: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Where each window occurs: (window, starts), with each word at most ``slack`` from its place."""
    at = np.minimum(np.searchsorted(terms, windows), max(len(terms) - 1, 0))
    there = (terms[at] == windows) if len(terms) else np.zeros(windows.shape, bool)
    sizes = np.where(there, offsets[at + 1] - offsets[at] if len(terms) else 0, 0)
    for w in np.flatnonzero((there | (windows == 0)).all(axis=1)):
        order = sorted(np.flatnonzero(windows[w]), key=lambda i: sizes[w, i])
        postings = lambda i: places[offsets[at[w, i]] : offsets[at[w, i] + 1]].astype(np.int64)
        starts = postings(order[0]) - order[0]
        for i in order[1:]:
            if not len(starts):
                break
            starts = starts[_within(postings(i), starts + i, slack)]
        if len(starts):
            yield int(w), starts


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    slack: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    most_windows: int = 1 << 19,
) -> DataFrame:
    """What each document shares with the test items (item_id, text); one row for each row of ``docs``.

    - ``n_words``: words of the document
    - ``n_hit``: words inside any exact occurrence of a window of ``window`` consecutive item words;
      an item with fewer words, but not none, is one window
    - ``items``: items with such occurrences, as strings, sorted, each once
    - ``n_near``: occurrences of windows whose words stand within ``slack`` words of their places,
      exact ones included

    Null and empty texts have no words and no hits. Items without text or id are never found.
    Repeated documents and items are each answered for themselves. About ``most_windows`` windows
    are searched at once; the number changes only what that costs.
    """
    rows = stored(item_windows(items, window), "item-windows")
    parts = max(1, -(-rows.count() // most_windows))
    part = lambda k: read_windows(rows.where(f"pmod(xxhash64(hashes), {parts}) = {k}"), window)
    query = part(0)
    terms = np.unique(query[0][query[0] != 0]) if parts == 1 else None
    index = build_index(docs, terms, window + slack, doc_id, text).withColumn("segment", F.monotonically_increasing_id())
    index = stored(index, "term-postings")
    if parts == 1:
        return search_index(index, query, slack).selectExpr("doc_id", "n_words", f"{_N_HIT} as n_hit", "n_near", "items")
    passes = [stored(search_index(index, part(k), slack), "passages") for k in range(parts)]
    found = reduce(DataFrame.unionByName, passes).groupBy("segment", "place").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.sum("n_near").alias("n_near"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return found.selectExpr("doc_id", "n_words", f"{_N_HIT} as n_hit", "n_near", "items")


def search_index(index: DataFrame, query: tuple[np.ndarray, np.ndarray, list[str]], slack: int) -> DataFrame:
    """What each document of the index shares with some windows; ``hits`` are stretches of its words."""
    query = index.sparkSession.sparkContext.broadcast(query)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, owners, names = query.value
        lengths, first_owner = (windows != 0).sum(axis=1), np.searchsorted(owners[:, 0], np.arange(len(windows) + 1))
        for batch in batches:
            for i, row in enumerate(batch.select(["segment", *INDEX_PARTS]).to_pylist()):
                read = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
                begins, sizes, terms, offsets = read("begins"), read("sizes"), read("terms", np.uint64), read("offsets")
                places = read("places", np.int32 if len(row["places"]) == 4 * offsets[-1] else np.int64)
                change = np.zeros(int(begins[-1] + sizes[-1]) + 1, np.int32)
                found: list[set[str]] = [set() for _ in begins]
                for w, starts in search(windows, terms, offsets, places):
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + lengths[w], -1)
                    own = {names[i] for i in owners[first_owner[w] : first_owner[w + 1], 1]}
                    for d in np.unique(np.searchsorted(begins, starts, "right") - 1).tolist():
                        found[d] |= own
                edges = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0, append=0)
                first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
                owner = np.searchsorted(begins, first, "right") - 1  # no stretch crosses the gap between documents
                hits = pa.StructArray.from_arrays([pa.array(first - begins[owner]), pa.array(last - begins[owner])], names=["first", "last"])
                hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(begins) + 1)), pa.int32()), hits)
                near = np.zeros(len(begins), np.int64)
                for _, starts in search(windows, terms, offsets, places, slack) if slack else ():
                    near += np.bincount(np.clip(np.searchsorted(begins, starts, "right") - 1, 0, None), minlength=len(begins))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(begins), row["segment"])), pa.array(np.arange(len(begins))), batch.column("doc_ids")[i].values,
                        pa.array(sizes), hits, pa.array(near), pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    ],
                    names=["segment", "place", "doc_id", "n_words", "hits", "n_near", "items"],
                )

    return index.mapInArrow(answered, MATCH_SCHEMA)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any test item, with their columns as they are.

    Every row is judged by its own text, also if its id is missing or repeated.
    """
    return without_rows(docs, lambda texts: find_items(texts, items, slack=0).where("n_hit > 0"))
