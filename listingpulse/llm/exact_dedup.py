"""Exact deduplication as a stream over a disk-backed table of digests.

Every text is reduced to a digest, its row's stable identifier and a locator: the file that
holds the text. A streaming aggregation keeps one entry for each digest, for ever: the
smallest identifier, its locator and the number of rows. The state lies in RocksDB on the
executors' disks, with its changes in the shared checkpoint folder, so it may outgrow memory
and survives lost executors. Copies are summed up before they reach their entry's task.

An equal digest is only a hit. Rows with hits are then compared with the kept row byte by
byte; a row that differs is grouped by its full text instead. Texts that stayed in an earlier
delivery are read back through their locators for this, so only files with hits are opened.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingpulse.llm.rows import without_rows
from listingpulse.llm.storage import fresh_folder, settled

NO_ID = 2**63 - 1  # stands for a missing id while the smallest is sought
SHARED_BY = 16  # tasks that read the copies of one text
#: State in RocksDB, without reserving disk space ahead for each of many small partitions.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def spaced(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


@contextmanager
def _disk_state(spark: SparkSession):
    """Streams started within keep their state on disk; the session's settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def digest_state(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Streams all rows that are new in ``folder``/texts through the folder's state; returns the entries they change.

    Columns: digest, delivery and keep_id (of the kept row), locator (file of the kept row), n_rows.
    """
    changes = fresh_folder(spark, "digest-changes")
    entries = (
        spark.readStream.schema(schema).parquet(f"{folder}/texts/*")
        .select("digest", F.struct("delivery", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("_metadata.file_name").alias("locator")).alias("row"))
        .groupBy("digest").agg(F.min("row").alias("keep"), F.count("*").alias("n_rows"))
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")  # a repeated batch replaces itself

    with _disk_state(spark):
        query = (
            entries.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True).foreachBatch(write).start()
        )
        query.awaitTermination()
    if not query.recentProgress or query.lastProgress["batchId"] < 0:
        changes = None
    shape = "digest string, keep struct<delivery:int,doc_id:long,locator:string>, n_rows long, batch long"
    log = spark.read.schema(shape).parquet(changes) if changes else spark.createDataFrame([], shape)
    newest = log.groupBy("digest").agg(F.max(F.struct("batch", "keep", "n_rows")).alias("s"))
    return newest.select(
        "digest", F.col("s.keep.delivery").alias("delivery"), F.col("s.keep.doc_id").alias("keep_id"),
        F.col("s.keep.locator").alias("locator"), F.col("s.n_rows").alias("n_rows"),
    )


def located_texts(entries: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """The kept texts (digest, text) of ``entries``, from the files that their locators name."""
    spark = entries.sparkSession
    files = entries.select("delivery", "locator").distinct().collect()  # names of files, not of rows
    if not files:
        return spark.createDataFrame([], "digest string, text string")
    stored = spark.read.schema(schema).parquet(*[f"{folder}/texts/{f.delivery}-*/{f.locator}" for f in files])
    return stored.select("digest", "text", F.col("_metadata.file_name").alias("locator")).join(entries, ["digest", "locator"], "left_semi").select("digest", "text")


def find_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest=sha256, seen: str | None = None, delivery: int = 0
) -> DataFrame:
    """For each row: doc_id, keep_id (smallest id of the same text), group_size, kept, text_sha256.

    Texts are the same if they are equal after each run of white space became one space; null
    counts as empty. Ids are whole numbers. A row without an id is kept only if all rows of its
    text lack one; ``keep_id`` is then null. ``digest`` maps a text column to its key in the
    state; every function gives the same result, but a weak one takes longer.

    ``seen`` names a shared folder that remembers all texts between calls. Each call then passes
    the next ``delivery``, by rising numbers, and no row stays whose text came in an earlier one;
    ``keep_id`` is that one's id. A delivery that failed is passed again with its number: the same
    rows stay, though ``group_size`` may count those of the failed attempt, too.
    """
    spark = docs.sparkSession
    folder = seen.rstrip("/") if seen else fresh_folder(spark, "digests")
    arrivals = f"{folder}/texts/{delivery}-{uuid.uuid4().hex}"
    content = docs.select(F.col(doc_id).cast("long").alias("doc_id"), spaced(F.col(text)).alias("text"))
    content = content.select(
        digest(F.col("text")).alias("digest"), F.lit(delivery).cast("int").alias("delivery"), "doc_id", sha256(F.col("text")).alias("text_sha256"), "text"
    )
    content.write.parquet(arrivals)
    rows = spark.read.schema(content.schema).parquet(arrivals)
    entries = settled(digest_state(spark, folder, content.schema))

    # Hits are checked against full texts, which are summed up where they lie before they meet.
    hits = entries.where("n_rows > 1")
    # Copies of one text may be a large part of all rows, so several tasks share them.
    parts = hits.select("digest", F.explode(F.sequence(F.lit(0), F.lit(SHARED_BY - 1))).alias("part"))
    dealt = rows.select("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(SHARED_BY)).cast("int").alias("part"))
    texts = dealt.join(parts, ["digest", "part"], "left_semi").select("digest", "text")
    if seen:
        texts = texts.unionByName(located_texts(hits.where(F.col("delivery") < delivery), folder, content.schema))
    differing = settled(texts.distinct().groupBy("digest").count().where("count > 1").select("digest"))
    found = rows.select("digest", "doc_id", "text_sha256").join(entries.drop("locator"), "digest")
    if not differing.isEmpty():
        every = spark.read.schema(content.schema).parquet(f"{folder}/texts/*").join(differing, "digest", "left_semi")
        first = F.min(F.struct("delivery", F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id")))
        alike = every.groupBy("digest", "text").agg(first.alias("first"), F.count("*").alias("n_rows")).select("digest", "text", "first.*", "n_rows")
        apart = rows.drop("delivery").join(alike, ["digest", "text"]).select(found.columns)
        found = found.join(differing, "digest", "left_anti").unionByName(apart)
    keep = F.nullif("keep_id", F.lit(NO_ID))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.col("n_rows").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & (F.col("delivery") == delivery)).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame, seen: str | None = None, delivery: int = 0) -> DataFrame:
    """One row of ``docs`` (doc_id, text, any more) for each text, with its columns as they are.

    Missing and repeated ids are fine; see :func:`rows.with_row_ids` for which row stays. With
    ``seen``, texts of earlier deliveries do not come back; see :func:`find_copies`.
    """
    return without_rows(docs, lambda texts: find_copies(texts, seen=seen, delivery=delivery).where("not kept"))
