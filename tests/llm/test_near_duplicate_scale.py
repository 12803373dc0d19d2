"""Near duplicates on a whole table, and the work spent on long pages that share a template."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from epiflow.llm import near_duplicates
from epiflow.llm.words import shingles


def test_full_bitmaps_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (1, 30, 64, 700, 5000):
        for _ in range(20):
            a = np.unique(rng.integers(1, 2**63, size, np.uint64))
            b = np.unique(np.append(a[rng.random(len(a)) < 0.9], rng.integers(1, 2**63, rng.integers(0, size + 1), np.uint64)))
            few = near_duplicates.fewest_differences(*map(near_duplicates.full_bitmap, (a, b)))
            assert few <= len(np.setxor1d(a, b))
            assert near_duplicates.fewest_differences(*[near_duplicates.full_bitmap(a)] * 2) == 0


def test_groups_of_a_whole_table_equal_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    sets = {r.doc_id: frozenset(shingles(r.text, 4).tolist()) for r in docs.collect()}
    holders = defaultdict(list)
    for doc, own in sets.items():
        for gram in own:
            holders[gram].append(doc)
    component = {doc: doc for doc in sets}

    def root(doc):
        while component[doc] != doc:
            doc = component[doc]
        return doc

    for doc, own in sets.items():
        for other, shared in Counter(o for gram in own for o in holders[gram] if o > doc).items():
            if 100 * shared >= 80 * (len(own) + len(sets[other]) - shared):
                low, high = sorted((root(doc), root(other)))
                component[high] = low
    got = {r.id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, width=4).collect()}
    assert got == {doc: root(doc) for doc in sets} and len(set(got.values())) < len(got)


def test_pages_with_a_common_template_are_not_read_for_every_pair(spark, monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(20_000)]
    template = rng.choices(words, k=3000)
    pages = [" ".join(template + rng.choices(words, k=600)) for _ in range(150)]
    pages += [pages[7].replace(words[0], words[1]) + " more words"]
    compared = []

    def counting(pairs, *args, compare=near_duplicates.similar_pairs):
        compared.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(near_duplicates, "similar_pairs", counting)
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", 20)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").repartition(4)
    groups = {r.id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i for i in range(150)} | {150: 7}
    assert sum(compared) <= len(pages)
