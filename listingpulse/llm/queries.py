"""One query for each corpus operator, over the whole table that it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingpulse.llm.decontamination import find_items
from listingpulse.llm.exact_dedup import find_copies
from listingpulse.llm.hard_negatives import mine_hard_negatives
from listingpulse.llm.license_scan import scan_licenses
from listingpulse.llm.near_dedup import find_near_duplicates
from listingpulse.llm.nearest import find_neighbours
from listingpulse.llm.pii import find_personal_data
from listingpulse.llm.repeated_passages import find_repeated_passages
from listingpulse.llm.source_mixing import mix_sources
from listingpulse.llm.storage import fresh_folder, stored
from listingpulse.llm.token_counts import count_tokens
from listingpulse.llm.toxicity import score_texts, train
from listingpulse.llm.vectors import usable
from listingpulse.llm.warc import read_records, write_archive
from listingpulse.llm.whitening import fit_whitening, identity_error, whiten

MOST_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences does each document name, where, and how sure is it?"""
    found = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("license_words").alias("n_words"),
        F.size("license_names").cast("long").alias("n_base"),
        F.array_min("license_names.start").cast("long").alias("first_word"),
        F.array_max("license_names.start").cast("long").alias("last_word"),
        F.expr("concat_ws(',', sort_array(array_distinct(license_names.label)))").alias("base_labels"),
        F.expr(
            "concat_ws(',', sort_array(array_distinct(concat(license_names.label, license_statements.label))))"
        ).alias("labels"),
        F.col("license_score").alias("score"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and which are longer than a context window?"""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words?"""
    found = find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays?"""
    return find_copies(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What do the archives of all pages hold, read back record by record?

    A revisit has no payload; its size is that of the response that it refers to.
    """
    archive = fresh_folder(spark, "archive")
    index = write_archive(table(spark, folder, "pages"), archive)
    records = read_records(index, archive).select(
        "page_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"),
    )
    records = stored(records, "archive-records")
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("full_size"), F.col("digest").alias("full_digest"))
    revisits = records.where("record_type = 'revisit'").join(responses, "refers_to", "left")
    full = records.where("record_type = 'response'").withColumns({"full_size": F.col("size"), "full_digest": F.col("digest")})
    return full.unionByName(revisits).select(
        "page_id", F.col("full_size").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"), "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near duplicates, and which one of each component stays?"""
    return find_near_duplicates(table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels no classifier sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic?"""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    classifier = train(docs, table(spark, folder, "labels").where(~held_out()))
    return score_texts(docs, classifier).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents should training read, how often and in which order, so that small sources count more?"""
    return mix_sources(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold personal data, by shape and by context?"""
    found = find_personal_data(table(spark, folder, "documents"))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(shaped, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.expr(f"sha2(cast({listed.format('shaped')} as binary), 256)").alias("base_sha256"),
        F.expr(listed.format("array_sort(concat(shaped, learned))")).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
        (F.size("shaped") + F.size("learned")).cast("long").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which passages of 50 words or more do documents share?"""
    return find_repeated_passages(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each embedding lie along the 32 strongest uncorrelated directions, and how far from the mean?

    Entries are taken as whole 64ths, so that sums and distances from the mean are exact.
    """
    rows = usable(table(spark, folder, "embeddings"), "embedding")
    rows = rows.select("vec_id", F.expr("transform(embedding, c -> cast(floor(64 * cast(c as double)) as long) + 1000000)").alias("vector"))
    fitted = fit_whitening(rows, 32)
    sums = F.lit(fitted.sums.tolist()).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: F.lit(fitted.n).cast("long") * x - s)
    shares = F.lit((fitted.variances / (fitted.total or 1.0)).tolist()).cast("array<double>")
    error = identity_error(rows, fitted)
    return (
        whiten(rows, fitted)
        .select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
            "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of other labels are hard to tell from an anchor's own kind?

    Every hundredth row is an anchor. Every seventh has its label moved on by one, as label noise
    that mining has to stand.
    """
    rows = usable(table(spark, folder, "embeddings").where("label is not null"), "embedding").select(
        "vec_id", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"),
        F.expr("transform(embedding, x -> cast(floor(256 * cast(x as double)) as long))").alias("vector"),
    )
    return mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten embeddings lie nearest to every hundredth one?"""
    rows = usable(table(spark, folder, "embeddings"), "embedding").where("exists(embedding, x -> x <> 0)").select("vec_id", F.col("embedding").alias("vector"))
    found = find_neighbours(rows, rows.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
