"""From raw documents to token ids: filter, classify, deduplicate, mix and encode.

Every stage takes a Spark session, the documents that the stage before it kept, and the folder of
tables. All but the last return documents with their columns unchanged. ``run`` applies them in
order and writes each result to the shared work folder. Further columns of documents may have any
name. NULL and empty texts fail the rules; the other stages treat them as texts without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm import compression_quality, likelihood_rules, near_duplicates, piece_encoding, source_mixing
from epiflow.llm.queries import GOOD_FROM, MIX_SHARE, MOST_REPEATS, SOURCE_WEIGHTS, piece_model, table
from epiflow.llm.words import free_name, word_count
from epiflow.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the text statistics and read like trusted text."""
    rules = free_name(docs, "_rules")
    judged = likelihood_rules.judged(docs, table(spark, tables_dir, "labels"), into=rules)
    return judged.where(F.col(rules)["kept"]).select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the classifier holds to be good.

    It learns from the labelled documents of the whole table, as few bad ones are left in ``docs``.
    """
    model = compression_quality.fit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    score = free_name(docs, "_score")
    scored = docs.withColumn(score, compression_quality.score_column(F.col("text"), model))
    return scored.where(F.col(score) >= GOOD_FROM).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Rows that repeat both id and text are reduced to one. Rows without an id all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = docs.join(groups.where("id != component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    if repeated.isEmpty():  # the usual case, in which the texts need not be moved again
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def source_mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that the sources reach their target sizes."""
    size, mix, copy = (free_name(docs, name) for name in ("_size", "_mix", "_copy"))
    sized = docs.withColumn(size, word_count(F.col("text")))
    sizes = source_mixing.cycled_weights(source_mixing.source_sizes(sized, F.col(size)), SOURCE_WEIGHTS)
    mixed = source_mixing.mixed(sized, source_mixing.source_targets(sizes, MIX_SHARE, MOST_REPEATS), F.col(size), into=mix)
    copies = F.col(mix)["copies"]
    return mixed.where(copies > 0).select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copy)).select(docs.columns)


def piece_encoding_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document: ``doc_id, lang, source, ids``."""
    return docs.select("doc_id", "lang", "source", piece_encoding.encoded_column(F.col("text"), piece_model()).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_duplicate_removal),
    ("source mixing", source_mixing_stage),
    ("piece encoding", piece_encoding_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one gives."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
