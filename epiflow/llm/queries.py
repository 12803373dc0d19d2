"""The text and web operators applied to a folder of tables (``<name>.parquet``).

Each function takes a Spark session and the folder and returns one row per row of its table,
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm import (
    archive,
    compression_quality,
    katz_model,
    lexical_search,
    license_scan,
    likelihood_rules,
    near_duplicates,
    permuted_shards,
    piece_encoding,
    source_mixing,
    url_templates,
    vector_search,
)
from epiflow.llm.words import word_count
from epiflow.session import fresh_dir

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE, MOST_REPEATS = 1.5, 2.0
GOOD_FROM = 0.3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of an id, written as text, leaves this remainder."""
    return F.crc32(doc_id.cast("string")) % parts == part


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece vocabulary, from a folder or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles; the smallest id stays."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), width=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources their target sizes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = source_mixing.cycled_weights(source_mixing.source_sizes(docs, F.col("size")), SOURCE_WEIGHTS)
    mixed = source_mixing.mixed(docs, source_mixing.source_targets(sizes, MIX_SHARE, MOST_REPEATS), F.col("size"))
    m = F.col("_mix")
    return mixed.select("doc_id", "size", m["source_size"].alias("source_size"), m["target"].alias("target"), (m["size"] * m["copies"]).alias("taken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a content-addressed archive in the shared work folder and read it back."""
    path = fresh_dir(spark, "archive")
    archive.write_archive(table(spark, tables_dir, "pages"), path)
    records = archive.read_records(spark, path)
    return records.withColumnRenamed("record_id", "page_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids of each document, and digests of the ids and the decoded text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", piece_encoding.digest_column(F.col("text"), piece_model()).alias("_codes"))
    return docs.select("doc_id", "_codes.*")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector: one row per query and rank."""
    return vector_search.nearest(table(spark, tables_dir, "embeddings"), every=50, k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is good; a fifth of the labels is held out."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = compression_quality.fit(docs, labels.where(~in_part(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", in_part(F.col("doc_id"), 5, 0).alias("held_out"), compression_quality.score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    return likelihood_rules.judged(docs.select("doc_id", "text"), labels).select("doc_id", "_rules.*")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    return katz_model.scored(docs, ~in_part(F.col("doc_id"), 7, 2)).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible shuffle of the documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = permuted_shards.sharded(docs, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "_place.shard", "_place.slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed. Labels belong to the page with their document's id."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), bad.alias("bad"))
    return url_templates.judged_urls(table(spark, tables_dir, "pages"), labels, URL_RULES).withColumnRenamed("id", "page_id")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording of every document: its places, its labels and how sure they are.

    Phrases that name a license count as sure; passages by the share of words that match.
    """
    found = F.col("_licenses")
    labels, matches = found["phrase_labels"], F.transform(found["passages"], lambda p: p["match"])

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return license_scan.scanned(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        F.size(labels).cast("long").alias("n_base"),
        F.array_min(found["phrase_starts"]).alias("first_word"),
        F.array_max(found["phrase_starts"]).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.transform(found["passages"], lambda p: p["label"]))).alias("labels"),
        F.when(F.size(labels) > 0, 1.0).otherwise(F.coalesce(F.array_max(matches), F.lit(0.0))).alias("score"),
    )


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: one row per item and rank."""
    return lexical_search.best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
