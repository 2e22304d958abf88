"""Mixes sources by temperature and lays out the documents to read, in blocks.

A source's weight is its share of all tokens to the power of an exponent between 0 (all
sources alike) and 1 (as they come). The exponent is bisected until the weights reach an
entropy, or until no source is read more often than a limit allows. Each source then gets
its part of the token budget: some whole passes over its documents and part of one more. A
pass goes through the source's blocks in a new order, so that the data is never sorted as a
whole. A large source has more blocks, and only sums of blocks are ever put in order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingpulse.llm.storage import settled, stored

SECTIONS = 16
ROUNDS = 6


@dataclass(frozen=True)
class Mixture:
    """Give ``entropy`` (in nats) to aim at, or leave it out to go as far as ``most_passes`` allows.

    Without ``budget`` (in tokens) the plan is the shortest that reads every document at least once.
    """

    entropy: float | None = None
    most_passes: float = 4.0
    budget: int | None = None
    block_tokens: int = 50_000
    most_blocks: int = 65_536
    seed: int = 17


def choose_exponent(sources: DataFrame, total: int, how: Mixture) -> tuple[float, float, float]:
    """The exponent for a table of sources (share), the sum of the powers, and the budget as a multiple of all tokens.

    Each round narrows the interval to a sixteenth with one aggregation over the sources.
    """
    low, high = 0.0, 1.0

    def measures(exponents: list[float]) -> list[tuple[float, float, float, float]]:
        each = [
            x for e in exponents
            for x in (f"sum(pow(share, {e!r}D))", f"sum(pow(share, {e!r}D) * ln(share))", f"max(pow(share, {e - 1!r}D))", f"min(pow(share, {e - 1!r}D))")
        ]
        row = sources.selectExpr(*each).first()
        return [tuple(row[4 * i : 4 * i + 4]) for i in range(len(exponents))]

    def budget(norm: float, least: float) -> float:
        return how.budget / total if how.budget is not None else norm / least

    def fits(exponent: float, norm: float, logs: float, most: float, least: float) -> bool:
        """Whether the mixture is not flatter than asked for; true from some exponent on."""
        if how.entropy is not None:
            return math.log(norm) - exponent * logs / norm <= how.entropy
        return most / norm * budget(norm, least) <= how.most_passes * (1 + 1e-12)

    for _ in range(ROUNDS):
        steps = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        good = next((i for i, (e, m) in enumerate(zip(steps, measures(steps))) if fits(e, *m)), SECTIONS)
        low, high = steps[max(good - 1, 0)], steps[good]
    norm, _, _, least = measures([high])[0]
    return high, norm, budget(norm, least)


def mix_sources(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """The documents to read, one row for each reading: doc_id, source, n_tokens, weight, pass, block, position.

    ``docs``: doc_id, text, source. Tokens are words between white space and one more for the
    document's end, so that empty texts count as well. ``weight`` is the source's part of the
    mixture, ``pass`` counts from 1, and reading in the order of ``position`` (0 to 1) keeps the
    mixture throughout. Missing sources are one source of their own. If a limit on passes cannot be
    met by any exponent, sources are taken as they come. No documents give no rows.
    """
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    rows = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), (words + 1).cast("long").alias("n_tokens")), "document-tokens")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    totals = rows.groupBy(key.alias("key")).agg(F.sum("n_tokens").alias("tokens"))
    sources = settled(totals)
    total = sources.agg(F.sum("tokens")).first()[0]
    if total is None:
        return rows.selectExpr("doc_id", "source", "n_tokens", "0D as weight", "1L as pass", "0L as block", "0D as position")
    sources = sources.withColumn("share", F.col("tokens") / total)
    exponent, norm, budget = choose_exponent(sources, total, how)

    sources = sources.select(
        "key", "tokens",
        F.expr(f"pow(share, {exponent!r}D) / {norm!r}D").alias("weight"),
        F.expr(f"pow(share, {exponent - 1!r}D) / {norm!r}D * {budget!r}D").alias("passes"),
        F.least(F.ceil(F.col("tokens") / how.block_tokens), F.lit(how.most_blocks)).alias("blocks"),
    ).withColumn("whole", F.floor(F.col("passes") + 1e-9))
    placed = rows.withColumn("key", key).join(sources.select("key", "blocks"), "key")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(how.seed)), F.col("blocks")).cast("long")).drop("blocks")

    # The last pass takes whole blocks as long as they fit, then single documents of the next one.
    order = Window.partitionBy("key").orderBy(F.xxhash64("block", F.lit(how.seed)), "block")
    blocks = (
        placed.groupBy("key", "block").agg(F.sum("n_tokens").alias("size")).join(sources, "key")
        .withColumn("before", F.sum("size").over(order) - F.col("size"))
        .withColumn("left", F.greatest(F.lit(0.0), (F.col("passes") - F.col("whole")) * F.col("tokens") - F.col("before")))
        .select("key", "block", "size", "weight", "passes", "whole", "left")
    )
    within = Window.partitionBy("key", "block").orderBy(F.xxhash64("doc_id", F.lit(how.seed + 1)), "doc_id")
    read = placed.join(blocks, ["key", "block"]).repartition("key", "block")  # not by source alone, as the joins may leave it
    read = read.withColumn("upto", F.sum("n_tokens").over(within))
    times = F.col("whole") + F.when(F.col("upto") <= F.col("left") + 1e-6, 1).otherwise(0)
    turn = F.pmod(F.xxhash64("key", "block", "pass", F.lit(how.seed)), F.lit(1 << 30)) / (1 << 30)
    return (
        read.withColumn("times", times).where("times > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), "times")))
        .select("doc_id", "source", "n_tokens", "weight", "pass", "block", F.least(F.lit(1.0), (F.col("pass") - 1 + turn) / F.col("passes")).alias("position"))
    )
