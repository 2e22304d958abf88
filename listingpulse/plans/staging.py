"""Materialising intermediate tables.

The panel feeds every derived table, and each rollup feeds several signals, so a
job materialises them once instead of re-running their plans. A stage is written as
Parquet to the session's shared folder and read back: the lineage is cut, a lost
executor costs nothing, and the re-read gets column pruning and filter pushdown.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from listingpulse.sources.sinks import shared_folder

_RUN_ID = uuid.uuid4().hex[:12]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialises ``df`` once and returns a DataFrame reading the result."""
    path = f"{shared_folder(df.sparkSession)}/listingpulse-stages/{_RUN_ID}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
