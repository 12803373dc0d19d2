"""Every stage of the corpus pipeline on small rows made up here, odd ones and clashing names included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epiflow.llm import permuted_shards
from epiflow.llm.queries import PIECE_MODEL

# Names that the stages use for columns of their own.
CLASHING = ["_size", "_mix", "_start", "_copy", "_rules", "_score", "_id", "_text", "id", "text_a", "component_id", "n"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in CLASHING)


def plain_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(0)  # all texts share their vocabulary
    vocabulary = ["".join(rng.choices("abdeklmnorst", k=rng.randint(2, 7))) for _ in range(300)]
    rng.seed(seed)
    return [" ".join(rng.choices(vocabulary, k=60)) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables. Even ids below 80 are labelled as bad: their words are wrapped in signs."""
    texts = [t if i % 2 else " ".join(f"{w.upper()}!!&&" for w in t.split()) for i, t in enumerate(plain_texts(120, 3))]
    rows = list(enumerate(texts))
    rows += [(200, texts[1]), (201, texts[3] + " more"), (202, None), (203, ""), (204, " \n"), (205, " ".join(plain_texts(400, 4)))]
    rows += [(206, plain_texts(1, 5)[0])] * 3 + [(None, t) for t in plain_texts(2, 6)]
    docs = [(i, t, None, [None, "a", "b"][n % 3], *CLASHING) for n, (i, t) in enumerate(rows)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(80)] + [(None, None, None), (202, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def kept_rows(stage, spark, docs, tables):
    """The stage's rows, after checking that it changes no column."""
    got = stage(spark, docs, tables)
    assert got.schema == docs.schema
    rows = got.collect()
    assert all(r[name] == name for r in rows for name in CLASHING)
    return rows


def test_rules_and_classifier_keep_plain_texts(spark, docs, tables):
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.quality_classifier):
        ids = {r.doc_id for r in kept_rows(stage, spark, docs, tables)}
        assert {i for i in range(120) if i in ids} == set(range(1, 120, 2))
        assert {200, 201, 205, 206, None} <= ids


def test_one_document_of_each_group_stays(spark, docs, tables):
    ids = [r.doc_id for r in kept_rows(corpus_pipeline.near_duplicate_removal, spark, docs, tables)]
    # Blank texts are no duplicates; rows without an id can't be named, so they stay.
    assert sorted(ids, key=str) == sorted([*range(120), 202, 203, 204, 205, 206, None, None], key=str)


def test_mix_repeats_whole_rows(spark, docs, tables):
    rows = kept_rows(corpus_pipeline.source_mixing_stage, spark, docs, tables)
    words = lambda rows: [len((r.text or "").split()) for r in rows]
    all_words = words(docs.collect())
    # Documents are taken whole, so the longest one sets how near the mix can come.
    assert abs(sum(words(rows)) - 1.5 * sum(all_words)) <= max(all_words)


def test_shuffle_keeps_columns_of_the_same_names(spark):
    names = ["_slice", "_start", "_within", "_n"]
    frame = spark.createDataFrame([(i, *names) for i in range(50)], "doc_id long, " + ", ".join(f"{n} string" for n in names))
    rows = permuted_shards.sharded(frame, [F.col("doc_id")], 4).collect()
    assert len({tuple(r._place) for r in rows}) == 50 and all(r[n] == n for r in rows for n in names)


def test_stages_take_an_empty_table(spark, docs, tables):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def test_whole_run(spark, tables):
    if PIECE_MODEL not in os.listdir(os.environ.get("TOKENIZER_DIR", ".")):
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    rows = corpus_pipeline.run(spark, tables).collect()
    assert rows and all(r.ids for r in rows)
    assert {r.doc_id for r in rows} <= {*range(1, 120, 2), 205, 206, None}
