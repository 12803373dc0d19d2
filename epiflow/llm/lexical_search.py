"""Ranked lexical search with the roles reversed: documents stream past an index of the queries.

The items that are searched for are few, the documents many. So the items' terms form an inverted
index that every task holds, and each document's term counts run through it once. Per item, a task
keeps only a heap of its best documents, and the heaps are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.words import terms

# Text of the items that are indexed at a time; more items mean more passes over the documents.
BLOCK_BYTES = 32_000_000
MERGE_PARTS = 64
# Numbers under which the counts of documents and of all their terms travel beside those of the terms.
_DOCUMENTS, _TERMS = -1, -2


class ItemIndex:
    """Inverted index of items: the items that hold a term, for each numbered term.

    Rows with the same id form one item that holds the terms of all of them.
    """

    def __init__(self, items: list[tuple[int | None, str | None]]):
        held: dict[int | None, set[bytes]] = {}
        for item, text in items:
            held.setdefault(item, set()).update(terms(text))
        self.ids = list(held)
        self.numbers = {term: n for n, term in enumerate(sorted(set().union(*held.values())))}
        pairs = np.array([(self.numbers[term], i) for i, item in enumerate(self.ids) for term in held[item]], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.items = pairs[:, 1]
        self.sizes = np.bincount(pairs[:, 0], minlength=len(self.numbers))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def counts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the indexed terms among a document's terms, and how often each occurs."""
        found = Counter(map(self.numbers.get, words))
        found.pop(None, None)
        return np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))

    def scores(self, numbers: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """For each item, the sum of the gains of those of its terms that a document holds."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        postings = np.arange(sizes.sum()) + np.repeat(self.starts[numbers] - ends + sizes, sizes)
        out = np.zeros(len(self.ids), np.int64)
        np.add.at(out, self.items[postings], np.repeat(gains, sizes))
        return out


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[bytes]]]:
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            yield doc.as_py(), terms(text.as_py())


def _frequencies(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each indexed term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(index.numbers), np.int64)
        n_docs = n_terms = 0
        for _, words in _texts(batches):
            n_docs += bool(words)
            n_terms += len(words)
            holders[index.counts(words)[0]] += 1
        used = np.flatnonzero(holders)
        numbers, totals = np.append(used, (_DOCUMENTS, _TERMS)), np.append(holders[used], (n_docs, n_terms))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(totals)], ["number", "total"])

    # One row for each term of the items at most.
    totals = dict(map(tuple, docs.mapInArrow(count, "number long, total long").groupBy("number").agg(F.sum("total")).collect()))
    return totals.get(_DOCUMENTS, 0), totals.get(_TERMS, 0), np.array([totals.get(n, 0) for n in range(len(index.numbers))], np.int64)


def _best_of_tasks(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    n_docs, n_terms, holders = _frequencies(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, bool, int]]] = [[] for _ in index.ids]
        least = np.ones(len(index.ids), np.int64)  # the score from which a document enters the heap
        for doc, words in _texts(batches):
            numbers, found = index.counts(words)
            if not len(numbers):
                continue
            length = 10 + 90 * len(words) * n_docs // n_terms
            scores = index.scores(numbers, weights[numbers] * (1_000_000_000 * found // (1000 * found + 8 * length)))
            for item in np.flatnonzero(scores >= least):
                heap, entry = heaps[item], (int(scores[item]), doc is not None, -(doc or 0))
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    least[item] = heap[0][0]
        rows = [(item, -doc if known else None, score) for item, heap in zip(index.ids, heaps, strict=True) for score, known, doc in heap]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k documents that match each item best: ``item_id, rank, doc_id, score``.

    Both ids are whole numbers. A term counts once for an item, weighted by its rarity among the
    documents, and more the oftener it occurs in a document and the shorter that is. Scores are
    whole numbers, so they are the same on every run and however the documents are spread.
    Documents with score 0 are not returned; equal scores rank by id, a NULL id last. NULL and
    empty texts hold no terms. An item without any match has no row. Rows of ``items`` with the
    same id are one item.

    The items are indexed in blocks of ``BLOCK_BYTES`` of text, each with its own two passes over
    the documents (counting terms, then scoring), so that no task holds more than one block.
    """
    docs = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    items = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        best = _best_of_tasks(docs, ItemIndex(list(map(tuple, rows))), k)
        found = best if found is None else found.union(best)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Heaps of many tasks are first merged in parts, so that no task gets all of an item's.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    merged = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).where(F.col("rank") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
