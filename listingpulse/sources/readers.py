"""Reading the raw sources and the derived tables.

Sources live under one root, one dataset per source (``<root>/<name>.<format>``
or ``<root>/<name>``). Each is read with its declared schema: the columns are
checked first, then selected and cast, so the scan reads only what the monitor
uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from listingpulse.sources.schemas import CRAWL_RUN_SCHEMA, SOURCES


class MissingSourceError(RuntimeError):
    """A required source, or a required column of a source, is missing."""


@dataclass
class Sources:
    """The three raw inputs; ``projects`` is None when the lookup is absent."""

    observations: DataFrame
    identities: DataFrame
    projects: DataFrame | None


def _candidates(root: str, name: str, fmt: str) -> list[str]:
    root = root.rstrip("/")
    return [f"{root}/{name}.{fmt}", f"{root}/{name}"]


def _try_read(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame | None:
    for path in _candidates(root, name, fmt):
        try:
            return spark.read.format(fmt).load(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
    return None


def _declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Selects the declared columns, cast to their declared types, in one projection."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def scan_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet"):
    """Returns (DataFrame with declared schema or None, present, missing columns)."""
    schema, _ = SOURCES[name]
    raw = _try_read(spark, root, name, fmt)
    if raw is None:
        return None, False, []
    have = set(raw.columns)
    missing = sorted(f.name for f in schema.fields if f.name not in have)
    if missing:
        return None, True, missing
    return _declared(raw, schema), True, []


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> Sources:
    """Reads observations, identities and the optional project lookup.

    Raises ``MissingSourceError`` when a required source is absent, or when any
    present source lacks a required column.
    """
    frames = {}
    for name, (_, required) in SOURCES.items():
        df, present, missing = scan_source(spark, root, name, fmt)
        if missing:
            raise MissingSourceError(f"{name} lacks columns: {', '.join(missing)}")
        if not present and required:
            raise MissingSourceError(f"required source {name} not found under {root}")
        frames[name] = df
    return Sources(frames["search_snapshot"], frames["listing_identity"], frames["detail_project"])


def read_crawl_runs(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The crawler's own reports of its runs, which only the crawl checks need."""
    raw = _try_read(spark, root, "crawl_run", fmt)
    if raw is None:
        raise MissingSourceError(f"crawl_run not found under {root}")
    return _declared(raw, CRAWL_RUN_SCHEMA)


LOAD_REPORT_SCHEMA = StructType([
    StructField("source", StringType(), False),
    StructField("present", BooleanType(), False),
    StructField("row_count", LongType(), False),
    StructField("missing_columns", ArrayType(StringType(), False), False),
])


def load_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per source: present, row count, missing required columns.

    Fails when a required source is absent or misses columns; a present lookup
    with missing columns is reported, not fatal.
    """
    rows = []
    for name, (_, required) in SOURCES.items():
        _, present, missing = scan_source(spark, root, name, fmt)
        if required and (not present or missing):
            detail = "not found" if not present else "lacks " + ", ".join(missing)
            raise MissingSourceError(f"required source {name} {detail}")
        count = _try_read(spark, root, name, fmt).count() if present else 0
        rows.append((name, present, count, missing))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)
