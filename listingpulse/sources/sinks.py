"""Writing derived tables and bundles with an atomic switch to the new output.

A build writes every table into a fresh folder ``<root>/builds/<build_id>/`` and,
only after all writes succeeded, appends one row to the commit log
``<root>/_builds``. Readers follow the newest committed build, so a failed or
interrupted build is never visible and a rerun simply produces a new build.
Nothing is deleted: retiring old builds is left to the storage's retention
policy. Bundles follow the same scheme under ``<root>/bundles`` and
``<root>/_bundles``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("build_id", StringType(), False),
    StructField("built_at_utc", StringType(), False),
    StructField("path", StringType(), False),
])


FOLDER_PREFIX = "folder_"


def folder_label(value: Column) -> Column:
    """Text of a partition folder; never empty, and never read as a number or date."""
    return F.concat(F.lit("is "), value.cast("string"))


class NoCommittedOutputError(LookupError):
    """No committed build or bundle exists under the output root."""


def new_build_id(now: dt.datetime) -> str:
    """Sortable id: UTC time to the microsecond, plus a random suffix."""
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def utc_text(now: dt.datetime) -> str:
    return now.strftime("%Y-%m-%d %H:%M:%S")


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which driver and executors share.

    A session on a single machine that names none gets a temporary one. On a cluster that would
    leave each machine with its own part of the files, so there a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        folder = "file://" + tempfile.mkdtemp(prefix="listingpulse-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def default_output_root(spark: SparkSession) -> str:
    """Where jobs write when no output root is given: ``spark.listingpulse.output.root``, else the shared folder."""
    explicit = spark.conf.get("spark.listingpulse.output.root", None)
    return explicit.rstrip("/") if explicit else f"{shared_folder(spark)}/listingpulse-output"


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes one table as Parquet (optionally partitioned) and returns a reader of it.

    Folders are named by a marked copy of each partition column: a folder name cannot tell
    an empty text from NULL, so the column itself stays in the files.
    """
    path = f"{folder}/{name}"
    labels = {f"{FOLDER_PREFIX}{c}": folder_label(F.col(c)) for c in partition_by or []}
    df.withColumns(labels).write.mode("errorifexists").partitionBy(*labels).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def commit(spark: SparkSession, log: str, build_id: str, built_at: str, path: str) -> None:
    """Appends the commit record that makes an output folder the current one."""
    spark.createDataFrame([(build_id, built_at, path)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(log)


def current_output(spark: SparkSession, log: str) -> str:
    """Folder of the newest committed output in a commit log."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(log)
        row = commits.orderBy(F.col("build_id").desc()).select("path").first()
    except AnalysisException as exc:
        raise NoCommittedOutputError(f"nothing committed in {log}") from exc
    if row is None:
        raise NoCommittedOutputError(f"nothing committed in {log}")
    return row["path"]


SCHEMA_LOG = StructType([
    StructField("name", StringType(), False),
    StructField("schema_json", StringType(), False),
])


def write_schemas(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> None:
    """Records each table's schema and column order next to the tables.

    Week labels are free text; reading them back with the recorded schema keeps
    them text (partition discovery would otherwise turn ``2025-10-04`` into a date).
    """
    rows = [(name, df.schema.json()) for name, df in tables.items()]
    spark.createDataFrame(rows, SCHEMA_LOG).coalesce(1).write.mode("errorifexists").json(f"{folder}/_schemas")


def read_folder_table(spark: SparkSession, folder: str, name: str, week: str | None = None) -> DataFrame:
    """One table of an output folder, with its recorded schema and column order, or one week of it."""
    row = spark.read.schema(SCHEMA_LOG).json(f"{folder}/_schemas").where(F.col("name") == name).first()
    if row is None:
        raise NoCommittedOutputError(f"no table {name} in {folder}")
    schema = StructType.fromJson(json.loads(row["schema_json"]))
    df = spark.read.schema(schema).parquet(f"{folder}/{name}")
    if week is not None:
        df = df.where(F.col("snapshot_week_id") == week)
        if f"{FOLDER_PREFIX}snapshot_week_id" in df.columns:
            df = df.where(F.col(f"{FOLDER_PREFIX}snapshot_week_id") == folder_label(F.lit(week)))
    return df.select(*schema.fieldNames())


def read_table(spark: SparkSession, root: str, name: str, week: str | None = None) -> DataFrame:
    """A derived table of the newest committed build, optionally one week only.

    Week-partitioned tables are pruned to that week's folder by the scan.
    """
    folder = current_output(spark, f"{root}/_builds")
    return read_folder_table(spark, folder, name, week)


def write_json_section(df: DataFrame, folder: str, name: str) -> str:
    """Writes a bundle section as JSON Lines, keeping NULL fields as explicit nulls."""
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as a new version of table ``name`` and makes it the current one.

    The version goes to ``<root>/tables/<name>/<version>`` (partitioned as asked)
    and is committed in ``<root>/tables/<name>/_commits`` only after the write
    succeeded, so the table is replaced as a whole or not at all.
    """
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    version = new_build_id(now)
    base = f"{root.rstrip('/')}/tables/{name}"
    folder = f"{base}/{version}"
    written = write_table(df, folder, "data", partition_by)
    write_schemas(spark, folder, {"data": written})
    commit(spark, f"{base}/_commits", version, utc_text(now), folder)
    return written


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table written by ``publish_table``."""
    folder = current_output(spark, f"{root.rstrip('/')}/tables/{name}/_commits")
    return read_folder_table(spark, folder, "data")
