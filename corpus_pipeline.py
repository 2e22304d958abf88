"""From raw documents to a training mixture, in stages.

Each stage gets what the one before kept, as a table written and read again, so a failed
stage can be repeated alone. ``sf_dir`` holds the side tables: labels and benchmark.

Null and empty texts are clean; one of them stays as the copy of all others. Rows without an id, or with one
that others have too, are judged by their own text. Very long texts are read whole, further
columns are kept, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingpulse.llm.decontamination import without_benchmark
from listingpulse.llm.exact_dedup import without_copies
from listingpulse.llm.near_dedup import without_near_duplicates
from listingpulse.llm.queries import held_out, table
from listingpulse.llm.source_mixing import mix_sources
from listingpulse.llm.storage import stored
from listingpulse.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return without_toxic(docs, table(spark, sf_dir, "labels").where(~held_out()))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The order in which training reads the documents, each at least once."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
