"""Near-duplicate documents by MinHash, with links confirmed on full shingle sets.

1. Each document's set of word shingles gets many universal hash minima. Documents with the
   same set are one class, and only one of them goes on.
2. Bands of minima name buckets. Within a bucket, signatures decide who may be alike, and only
   as many links are passed on as hold the alike together. Components of these links are
   groups of candidates.
3. Within a group, full sets decide. The components of the confirmed links are the result.

Buckets and groups are compared in tasks of bounded size. A larger one is dealt over several tasks,
which share some of its members as pivots: these tie together what lies in different tasks. What
is still apart among the documents of divided buckets and groups is joined on the rarest shingles
of each set, of which two documents that are alike enough have one in common. So no link is lost to
a division, and a template that all members share brings none of them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.components import connected_components
from listingpulse.llm.rows import without_rows
from listingpulse.llm.storage import settled, stored
from listingpulse.llm.words import GROUP_BYTES, SPACED, hash_words, mixed, shingles, text_bytes, text_groups


@dataclass(frozen=True)
class NearDuplicates:
    """Two documents of similarity 0.75 share no band once in 200,000 times."""

    width: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    #: Signatures must agree in this share of minima; 4 standard deviations below the similarity asked for.
    least_agreement: float = 0.6
    #: A task compares no more documents than this, and no more shingles unless one document has them.
    most_in_task: int = 2048
    most_shingles: int = 1 << 23
    pivots: int = 64


_SLOTS = 1 << 16  # counters for how often shingles are used
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key string, signature binary, bands array<long>"


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and where each text begins."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def shingle_sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, before, _ = hash_words(*text_bytes(text), SPACED)
    return _distinct(*shingles(words, before, width))


def sketch(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """Set size, key of the set, signature and band keys of each row (doc_id, text)."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(5)
        factors = random.integers(0, 2**63, (2, how.bands * how.rows), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for first, last in text_groups(batch.column(1), GROUP_BYTES):
                sets, offsets = shingle_sets(batch.column(1).slice(first, last - first), how.width)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                minima = np.zeros((how.bands * how.rows, len(full)), np.uint64)
                if len(full):
                    for i, (a, b) in enumerate(factors.T):
                        minima[i] = np.minimum.reduceat((sets * a + b) >> np.uint64(32), offsets[full])
                    keys = [np.add.reduceat(mixed(sets + np.uint64(i)), offsets[full]) for i in (1, 2)]
                minima = minima.T.reshape(len(full), how.bands, how.rows)
                bands = np.zeros((len(full), how.bands), np.uint64) + np.arange(how.bands, dtype=np.uint64)
                for i in range(how.rows):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, i])
                names, marks, lists = ([None] * len(sizes) for _ in range(3))
                bytes_of = mixed(minima.reshape(len(full), how.bands * how.rows)).astype(np.uint8)
                for j, i in enumerate(full.tolist()):
                    names[i], marks[i], lists[i] = f"{sizes[i]:x}-{keys[0][j]:016x}{keys[1][j]:016x}", bytes_of[j].tobytes(), bands[j].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(names, pa.string()), pa.array(marks, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "signature", "bands"],
                )

    return docs.mapInArrow(sketched, SKETCH_SCHEMA)


def shared(rows: DataFrame, group: str, how: NearDuplicates, load: str = "0") -> DataFrame:
    """Groups with two or more members: how many (n), and how many tasks compare them (parts).

    ``load`` is the number of shingles that a member brings into its task.
    """
    parts = F.greatest(F.ceil(F.col("n") / how.most_in_task), F.ceil(F.col("load") / how.most_shingles)).cast("int")
    sizes = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(F.expr(load)).alias("load")).where("n > 1")
    return settled(sizes.select(group, "n", F.least(parts, F.col("n")).cast("int").alias("parts")))


def dealt(rows: DataFrame, sizes: DataFrame, group: str, how: NearDuplicates) -> DataFrame:
    """Rows of the groups in ``sizes`` (see :func:`shared`), with the task that compares them.

    Adds ``task``. Groups that are too large for one task get several, and about ``pivots`` of
    their rows go to all of these, though no more than a quarter of what a task has of its own.
    """
    parts = F.col("parts")
    own = F.array(F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    is_pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < F.least(F.lit(how.pivots), F.floor(F.col("n") / parts / 4))
    to = F.when((parts > 1) & is_pivot, F.sequence(F.lit(0), parts - 1)).otherwise(own)
    return (
        rows.join(sizes, group).withColumn("part", F.explode(to))
        .withColumn("task", F.xxhash64(group, "part")).drop("n", "parts", "part", group)
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete groups, sorted by the column ``task``, and where each group begins."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if "text" in table.column_names:  # many long texts do not fit a column with short offsets
            at = table.column_names.index("text")
            table = table.set_column(at, "text", table["text"].cast(pa.large_string()))
        rest = table if rest is None else pa.concat_tables([rest, table])
        tasks = rest["task"].to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], tasks[1:] != tasks[:-1]])) if len(tasks) else np.zeros(1, np.int64)
        if len(begins) > 1:
            yield rest.slice(0, begins[-1]).combine_chunks(), begins
            rest = rest.slice(begins[-1])
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.array([0, len(rest)])


def held_together(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n members, one of those that it is connected with, the same for all of them.

    ``near(i, others)`` says which others are linked with i. Members that are found already are
    not looked at again, so a close group costs little more than one look at each.
    """
    root, left = np.arange(n), np.arange(n)
    while len(left):
        seed, left = left[0], left[1:]
        waiting = [seed]
        while waiting and len(left):
            found = near(waiting.pop(), left)
            root[left[found]] = seed
            waiting += left[found].tolist()
            left = left[~found]
    return root


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    linked = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])


def buckets(members: DataFrame) -> DataFrame:
    """The documents (doc_id) of each bucket."""
    return members.select("doc_id", F.explode("bands").alias("bucket"))


def candidate_links(members: DataFrame, sizes: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links (a, b) that hold together what has like signatures within a bucket of ``sizes``.

    ``members``: doc_id, signature, bands.
    """
    rows = dealt(buckets(members), sizes, "bucket", how).join(members.select("doc_id", "signature"), "doc_id")
    rows = rows.select("task", "doc_id", "signature").repartition("task").sortWithinPartitions("task")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_groups(batches):
            ids = table["doc_id"].to_numpy()
            marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            sizes = np.diff(begins)
            root = np.arange(len(ids))
            pairs = begins[:-1][sizes == 2]
            alike = (marks[pairs] == marks[pairs + 1]).mean(axis=1) >= how.least_agreement
            root[pairs[alike] + 1] = pairs[alike]
            for at, n in zip(begins[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = marks[at : at + n]
                root[at : at + n] = at + held_together(n, lambda i, others: (own[others] == own[i]).mean(axis=1) >= how.least_agreement)
            yield _links(ids, root)

    return rows.mapInArrow(compared, "a long, b long")


def confirmed_links(docs: DataFrame, groups: DataFrame, sizes: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links (a, b) that hold together those of a group (node, component) whose full sets are alike enough."""

    tasks = dealt(groups.withColumnRenamed("node", "doc_id"), sizes, "component", how)
    rows = docs.join(tasks, "doc_id").select("task", "doc_id", "text").repartition("task").sortWithinPartitions("task")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_groups(batches):
            ids, text = table["doc_id"].to_numpy(), table["text"].combine_chunks()
            for at, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
                sets, offsets = shingle_sets(text.slice(at, end - at), how.width)
                sizes, begin = np.diff(offsets), offsets[:-1]
                names = np.unique(sets, return_inverse=True)[1]
                marked = np.zeros(len(names), bool)

                def alike(i: int, others: np.ndarray) -> np.ndarray:
                    own = names[offsets[i] : offsets[i + 1]]
                    marked[own] = True
                    common = np.add.reduceat(marked[names], begin, dtype=np.int64)[others]
                    marked[own] = False
                    return 100 * common >= how.percent * (sizes[i] + sizes[others] - common)

                yield _links(ids[at:end], held_together(end - at, alike))

    return rows.mapInArrow(compared, "a long, b long")


def rare_shingles(texts: DataFrame, how: NearDuplicates) -> DataFrame:
    """The rarest shingles of each of ``texts`` (own, doc_id, text), with their place and the set's size.

    Any order that is the same for all sets is right. This one goes by how often a slot of shingles
    is used, so that what many texts share comes last.
    """

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for first, last in text_groups(batch.column(0), GROUP_BYTES):
                sets, _ = shingle_sets(batch.column(0).slice(first, last - first), how.width)
                counts += np.bincount((sets % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    uses = np.zeros(_SLOTS, np.int64)
    table = texts.select("text").mapInArrow(used, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    uses[table["slot"].to_numpy()] = table["n"].to_numpy()

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch.column(2), GROUP_BYTES):
                sets, offsets = shingle_sets(batch.column(2).slice(first, last - first), how.width)
                sizes = np.diff(offsets)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((sets, uses[(sets % np.uint64(_SLOTS)).astype(np.int64)], owner))
                place = np.arange(len(sets)) - offsets[owner]
                rare = 100 * place <= (100 - how.percent) * sizes[owner]
                rows = pa.array(owner[rare] + first)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(rows) for i in range(2)), pa.array(sizes[owner[rare]]), pa.array(place[rare]), pa.array(sets[order][rare].view(np.int64))],
                    names=["own", "doc_id", "size", "place", "shingle"],
                )

    return texts.select("own", "doc_id", "text").mapInArrow(chosen, "own long, doc_id long, size long, place long, shingle long")


def possible_pairs(texts: DataFrame, how: NearDuplicates) -> DataFrame:
    """Pairs (a, b) of different ``own`` that may be alike enough; all that are, are among them.

    The first shingle that two sets have in common, in the order of :func:`rare_shingles`, has all
    the others behind it in both, so its places bound how many these are.
    """
    rare = stored(rare_shingles(texts, how), "rare-shingles")
    met = rare.groupBy("shingle").agg(F.min("own").alias("least"), F.max("own").alias("most"), F.count("*").alias("n")).where("least <> most")
    # A shingle of many sets gets several parts: the smaller set of a pair is in one, the larger in all.
    rare = settled(rare.join(met.select("shingle", F.ceil(F.col("n") / how.most_in_task).alias("parts")), "shingle"))
    small = rare.where(f"{100 + how.percent} * place <= {100 - how.percent} * size").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    large = rare.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return small.alias("x").join(large.alias("y"), ["shingle", "part"]).where(
        "x.own <> y.own and (x.size < y.size or x.size = y.size and x.doc_id < y.doc_id)"
        f" and {100 + how.percent} * least(x.size - x.place, y.size - y.place) >= {how.percent} * (x.size + y.size)"
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def links_between(docs: DataFrame, found: DataFrame, how: NearDuplicates) -> DataFrame:
    """All links (a, b) between documents of different ``own``: found has doc_id, own."""
    pairs = possible_pairs(docs.join(found, "doc_id"), how)
    text = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, begin_x), (y, begin_y) = (shingle_sets(batch.column(i), how.width) for i in (2, 3))
            common = np.array([
                len(np.intersect1d(x[begin_x[i] : begin_x[i + 1]], y[begin_y[i] : begin_y[i + 1]], assume_unique=True)) for i in range(len(batch))
            ], np.int64)
            alike = 100 * common >= how.percent * (np.diff(begin_x) + np.diff(begin_y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compared, "a long, b long")


def confirmed_components(docs: DataFrame, groups: DataFrame, crowded: DataFrame, how: NearDuplicates) -> DataFrame:
    """Components (node, component) of all confirmed links within groups (node, component, n_shingles).

    ``crowded`` has the documents (doc_id) of divided buckets, whose groups may lack links.
    """
    sizes = shared(groups, "component", how, "n_shingles")
    groups = groups.drop("n_shingles")
    links = settled(confirmed_links(docs, groups, sizes, how))
    components = connected_components(links)
    large = sizes.where("parts > 1").select("component")
    divided = groups.join(large, "component", "left_semi").select(F.col("node").alias("doc_id")).unionByName(crowded).distinct()
    found = settled(divided.join(components.select(F.col("node").alias("doc_id"), F.col("component").alias("own")), "doc_id", "left").select(
        "doc_id", F.coalesce("own", "doc_id").alias("own")))
    least, most = found.agg(F.min("own"), F.max("own")).first()
    if least == most:
        return components
    of = lambda name: found.select(F.col("doc_id").alias(name), F.col("own").alias(f"own_{name}"))
    more = links_between(docs, found, how).join(of("a"), "a").join(of("b"), "b").select(F.col("own_a").alias("a"), F.col("own_b").alias("b"))
    joined = connected_components(more)  # of whole components, so usually few
    nodes = components.unionByName(joined.select("node", F.col("node").alias("component"))).distinct()
    root = joined.select(F.col("node").alias("component"), F.col("component").alias("root"))
    return nodes.join(root, "component", "left").select("node", F.coalesce("root", "component").alias("component"))


def find_near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words stand between white space, with A-Z as a-z. A document's set holds its runs of five
    words; with fewer words, all of them as one. Documents are linked if they share at least
    75 % of the shingles that either has. ``component_id`` is the smallest doc_id that links lead
    to, and the document that has it is kept. Null and empty texts have no shingles and no links.
    Ids are whole numbers, each once; rows without an id are linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch(docs, how), "sketches")
    classes = sketches.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    first = sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature", "bands")
    sizes = shared(buckets(first), "bucket", how)
    groups = connected_components(candidate_links(first, sizes, how))
    groups = groups.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    crowded = buckets(first).join(sizes.where("parts > 1"), "bucket", "left_semi").select("doc_id")
    components = confirmed_components(docs, groups, crowded, how)
    component = settled(classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id")
    ))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(component, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates, with its columns as they are.

    Missing and repeated ids are fine; see :func:`rows.with_row_ids` for which row stays.
    """
    return without_rows(docs, lambda texts: find_near_duplicates(texts).where("not kept"))
