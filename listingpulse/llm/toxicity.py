"""Scores texts for toxicity with a classifier trained by weak supervision.

Voters say "toxic" when a certain word or beginning of a word occurs. Some come from a short
lexicon; many more are patterns that labelled documents suggest. None is right every time and
many say the same, so a generative model of their votes estimates how often each one is right and
how far they repeat each other, and gives every training document a probability. A
linear classifier learns these probabilities and scores the whole corpus.

The fit uses a bounded sample of labelled documents; everything else reads all rows once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from listingpulse.llm.storage import settled, stored
from listingpulse.llm.words import GROUP_BYTES, TERM, hash_words, text_bytes, text_groups

#: Common English insults and words of contempt.
LEXICON = ("idiot", "idiots", "stupid", "moron", "loser", "losers", "worthless", "pathetic", "disgusting", "trash", "scum", "clown", "imbecile", "filth", "vermin")
#: Beginnings of words that may become patterns, in bytes; whole words may as well.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class Classifier:
    """Hashes of the voters' words and stems (sorted), their weights, and the score without any."""

    voters: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, fired: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(fired @ self.weights + self.intercept)))


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and stems of the texts, and the text that each belongs to."""
    words, before, stems = hash_words(*text_bytes(text), TERM, STEMS)
    owner = np.repeat(np.arange(len(text)), np.diff(before))
    found = np.concatenate([words, *(s + np.uint64(n) for s, n in zip(stems, STEMS))]).astype(np.uint32)
    return found, np.tile(owner, 1 + len(STEMS))


def fired_votes(text: pa.Array, voters: np.ndarray) -> np.ndarray:
    """Which voters fire on which text, as a matrix of 0 and 1."""
    votes = np.zeros((len(text), len(voters)), np.float32)
    if len(voters):
        found, owner = features(text)
        at = np.minimum(np.searchsorted(voters, found), len(voters) - 1)
        hit = voters[at] == found
        votes[owner[hit], at[hit]] = 1
    return votes


def suggested_voters(sample: DataFrame, toxic: int, n: int, most: int) -> np.ndarray:
    """Words and stems that occur in toxic documents far more often than chance allows, at most ``most``.

    ``sample`` has ``toxic`` of its ``n`` documents labelled so. The limit rises with the number of
    candidates, so that rare words of a few toxic documents do not pass. Tasks count for each
    feature the documents and the toxic ones; only chosen features reach the driver.
    """

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch.column(1), GROUP_BYTES):
                bad = batch.column(0).slice(first, last - first).to_numpy() > 0
                found, owner = features(batch.column(1).slice(first, last - first))
                each = np.unique(found.astype(np.uint64) << np.uint64(32) | owner.astype(np.uint64))
                names, at, counts = np.unique(each >> np.uint64(32), return_index=True, return_counts=True)
                of_toxic = np.add.reduceat(bad[(each & np.uint64(0xFFFFFFFF)).astype(np.int64)].astype(np.int64), at) if len(at) else at
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (names, counts, of_toxic)], names=["feature", "n", "bad"])

    counted = sample.mapInArrow(tallies, "feature long, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    counted = settled(counted)
    share = toxic / n
    part = lambda a, b: f"if({a} > 0, ({a}) * ln(({a}) / ({b})), 0D)"
    surprise = f"2 * ({part('bad', f'n * {share!r}D')} + {part('n - bad', f'n * {1 - share!r}D')})"
    limit = 2 * np.log(max(counted.count(), 2))
    chosen = counted.where("bad > 0.6 * n").withColumn("surprise", F.expr(surprise)).where(F.col("surprise") > float(limit))
    return np.array([r["feature"] for r in chosen.orderBy(F.desc("surprise"), "feature").limit(most).collect()], np.uint32)


def label_model(votes: np.ndarray, toxic: np.ndarray, trust: float = 0.95, rounds: int = 25) -> np.ndarray:
    """Probability that each document is toxic, given all votes.

    Voters are taken to fire at their own rates on toxic and on clean documents. How much of a
    voter's say is repeated by others, beyond what the label explains, divides its weight. The
    given label is one more voter, right with probability ``trust``.
    """
    prior = toxic.mean()
    told = np.where(toxic > 0, 1, -1) * np.log(trust / (1 - trust))
    belief = np.clip(toxic.astype(float), 1 - trust, trust)
    for _ in range(rounds):
        on = (belief @ votes + 0.5 * prior) / (belief.sum() + 1)
        off = ((1 - belief) @ votes + 0.005) / ((1 - belief).sum() + 1)
        rest = votes - on
        cov = (rest * belief[:, None]).T @ rest / max(belief.sum(), 1e-9)
        size = np.sqrt(np.maximum(np.diag(cov), 1e-9))
        repeated = np.clip(cov / size / size[:, None], 0, 1)
        say = 1 / np.maximum(1, (repeated * (repeated > 0.1)).sum(axis=1))
        fired, silent = np.log(on / off), np.log((1 - np.minimum(on, 0.999)) / (1 - np.minimum(off, 0.999)))
        odds = told + np.log(prior / (1 - prior)) + votes @ (say * (fired - silent)) + (say * silent).sum()
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def linear_classifier(votes: np.ndarray, belief: np.ndarray, ridge: float = 0.003, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)]).astype(float)
    w = np.zeros(x.shape[1])
    keep = np.append(np.full(votes.shape[1], ridge), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(keep), x.T @ (belief - p) - keep * w)
        w += np.clip(step, -4, 4)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, most_voters: int = 300) -> Classifier:
    """Fits the classifier on about ``most_rows`` labelled documents at most, chosen by a hash of doc_id.

    ``docs``: doc_id, text; ``labels``: doc_id, toxic (1, 0 or null, which counts as missing). A text that
    is repeated with the same label counts once. Without both kinds of labels every text gets the same
    score: about 1 if all labels are toxic, else about 0. The driver gets one bit for each document and voter.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    n = labels.count()
    if n > most_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # bounded by most_rows
    sample = stored(sample.select(F.expr("int(toxic > 0)").alias("toxic"), "text").distinct(), "labelled-texts")
    n, bad = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not 0 < (bad or 0) < n:
        return Classifier(np.empty(0, np.uint32), np.empty(0), 30.0 if n and bad == n else -30.0)
    lexicon = hash_words(*text_bytes(pa.array([" ".join(LEXICON)])), TERM)[0].astype(np.uint32)
    voters = np.unique(np.concatenate([lexicon, suggested_voters(sample, bad, n, most_voters)]))

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch.column(1), GROUP_BYTES):
                rows = batch.slice(first, last - first)
                votes = np.packbits(fired_votes(rows.column(1), voters) > 0, axis=1)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([v.tobytes() for v in votes], pa.binary())], names=["toxic", "votes"])

    rows = sample.mapInArrow(cast, "toxic int, votes binary").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    packed = text_bytes(rows["votes"].combine_chunks())[0].reshape(len(toxic), -1)
    votes = np.unpackbits(packed, axis=1, count=len(voters)).astype(np.float32)
    weights, intercept = linear_classifier(votes, label_model(votes, toxic))
    return Classifier(voters, weights, intercept)


def score_texts(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Adds ``toxicity`` (0 to 1) of the whole text to every row; null and empty texts have one as well."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    rest = docs.drop("toxicity")
    names = [*rest.columns, "toxicity"]
    at = names.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, last in text_groups(batch.column(at), GROUP_BYTES):
                rows = batch.slice(first, last - first)
                scores = model.score(fired_votes(rows.column(at), model.voters))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], names=names)

    return rest.mapInArrow(scored, StructType([*rest.schema.fields, StructField("toxicity", DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below the limit, with their columns as they are."""
    scored = score_texts(docs, train(docs, labels))
    return scored.where(F.col("toxicity") < limit).select(*docs.columns)
