"""Structured Streaming ingest of scraped observations.

Both jobs read the observation files as a stream and keep exact state in
Spark's state store, keyed finely (week and listing), so state is spread over
all partitions and never gathered per week. There is no watermark: a late row
of any age still updates its key. Each micro-batch writes the keys it changed to
``<table>/batch_id=<n>``, replacing that folder if the batch is replayed after a
restart, and the checkpoint records progress; a restart therefore neither loses
nor repeats rows. The current table is the newest written version of each key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingpulse.config import PanelRules
from listingpulse.operators.panel import OBSERVATION_OUTPUT, WEEK, observation_rank_fields, regular_week
from listingpulse.sources.schemas import OBSERVATION_SCHEMA
from listingpulse.sources.sinks import default_output_root

SOURCE = "search_snapshot"


def observation_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation files under ``source_dir`` as a stream, read with the declared schema.

    Like the batch jobs, it accepts ``search_snapshot.parquet``, a file or a folder of files, or a
    folder ``search_snapshot``.
    """
    root = source_dir.rstrip("/")
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for name in (f"{SOURCE}.parquet", SOURCE):
        try:
            files = spark.read.parquet(f"{root}/{name}").inputFiles()
        except AnalysisException:
            continue
        if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}"):  # a stream reads folders only
            return reader.option("pathGlobFilter", name).parquet(root)
        return reader.parquet(f"{root}/{name}")
    raise FileNotFoundError(f"no {SOURCE} under {root}")


def _versioned_sink(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def current_versions(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest written row of every key of a versioned streaming table."""
    rows = spark.read.parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v", "batch_id")


#: Every key keeps its entry for good, so the state lies on the executors' disks instead of in their memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if query.exception() is not None:
        raise query.exception()


def ingest_latest_observations(
    stream: DataFrame, state_root: str, rules: PanelRules = PanelRules()
) -> None:
    """Keeps the latest priced scrape per (regular week, listing) as rows arrive.

    The state holds one struct per key; ``max`` over structs compares the ranking
    fields first, so the kept row is the batch dedup's choice whatever the order
    of arrival.
    """
    rows = stream.where(F.coalesce(regular_week(rules), F.lit(False)) & F.col("price_value").isNotNull())
    payload = [c for c in OBSERVATION_OUTPUT if c not in (WEEK, "listing_id")]
    ranked = F.struct(*observation_rank_fields(), *[F.col(c).alias(f"_v_{c}") for c in payload])
    latest = rows.groupBy(WEEK, "listing_id").agg(F.max(ranked).alias("_best"))
    out = latest.select(WEEK, "listing_id", *[F.col(f"_best._v_{c}").alias(c) for c in payload])
    writer = out.writeStream.outputMode("update").foreachBatch(_versioned_sink(f"{state_root}/table"))
    _run(stream.sparkSession, writer, f"{state_root}/checkpoint")


def latest_observation_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The keyed table kept by ``ingest_latest_observations``."""
    t = current_versions(spark, f"{state_root}/table", [WEEK, "listing_id"])
    return t.select(*OBSERVATION_OUTPUT)


def ingest_week_listing_counts(stream: DataFrame, state_root: str, rules: PanelRules = PanelRules()) -> None:
    """Per (regular week, listing type, listing): scrapes, NULL-price rows, whether priced."""
    rows = stream.where(F.coalesce(regular_week(rules), F.lit(False)))
    per_listing = rows.groupBy(WEEK, "listing_type", "listing_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.count_if(F.col("price_value").isNull()).alias("null_price_rows"),
        F.max(F.col("price_value").isNotNull()).alias("priced"),
    )
    writer = per_listing.writeStream.outputMode("update").foreachBatch(_versioned_sink(f"{state_root}/table"))
    _run(stream.sparkSession, writer, f"{state_root}/checkpoint")


def week_listing_counts_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Coverage per (regular week, listing type) from the per-listing streaming state."""
    t = current_versions(spark, f"{state_root}/table", [WEEK, "listing_type", "listing_id"])
    return t.groupBy(WEEK, "listing_type").agg(
        F.sum("scrapes").cast("long").alias("scrapes"),
        F.count_if(F.col("priced") & F.col("listing_id").isNotNull()).alias("priced_listings"),
        F.sum("null_price_rows").cast("long").alias("null_price_rows"),
    )


def fresh_state_root(spark: SparkSession, name: str) -> str:
    """A new state folder for one run of a streaming job under the output root."""
    return f"{default_output_root(spark)}/streams/{name}/{uuid.uuid4().hex}"


def stream_snapshot_ingest(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Runs the ingest over everything available and returns the keyed table."""
    root = state_root or fresh_state_root(spark, "snapshot_ingest")
    ingest_latest_observations(observation_stream(spark, source_dir), root)
    return latest_observation_table(spark, root)


def stream_week_listing_counts(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Runs the coverage monitor over everything available and returns its counts."""
    root = state_root or fresh_state_root(spark, "week_listing_counts")
    ingest_week_listing_counts(observation_stream(spark, source_dir), root)
    return week_listing_counts_table(spark, root)
