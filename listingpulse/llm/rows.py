"""Rows with an id of their own, for stages that drop some of their documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.storage import settled, stored


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Rows (row_id, doc): the row of ``docs`` as a struct, under a whole number that no other row has.

    That is its doc_id, unless this is missing or repeated. Such rows get numbers above all ids, so
    where the smallest one stays, they yield to rows with an id of their own. ``docs`` is
    written anew only if there are any.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    counts = rows.groupBy("row_id").count().where("count > 1 or row_id is null")
    odd = settled(counts.select("row_id"))
    if odd.isEmpty():
        return rows
    above = rows.agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0] + 1
    odd = odd.where("row_id is not null").withColumn("odd", F.lit(True))
    own = F.when(F.col("odd") | F.col("row_id").isNull(), above + F.monotonically_increasing_id()).otherwise(F.col("row_id"))
    return stored(rows.join(odd, "row_id", "left").select(own.alias("row_id"), "doc"), "rows-with-ids")


def without_rows(docs: DataFrame, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs``, with their columns as they are, whose ids ``chosen`` does not return.

    ``chosen`` gets doc_id and text, with an id for each row, and returns a column doc_id.
    """
    rows = with_row_ids(docs)
    gone = chosen(rows.select(F.col("row_id").alias("doc_id"), F.col("doc.text").alias("text")))
    return rows.join(gone.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select("doc.*")
