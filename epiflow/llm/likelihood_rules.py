"""Quality rules: text statistics, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed four-byte n-grams are counted, one from trusted documents and one
from the whole corpus. A document's score is the mean log ratio of the two over its n-grams,
so length does not matter, and a fixed threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.words import labelled_ids, window_hashes
from epiflow.operators.population import share_if_small

BUCKET_BITS = 16
GRAM_BYTES = 4
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# The corpus shares count as this many trusted n-grams (some eight documents), so that scarce trusted
# text moves the ratios little.
PRIOR_GRAMS = 20_000
# Lowest mean log ratio (natural log, per n-gram) of a kept document.
MIN_RATIO = -0.35

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"


def gram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of every four-byte n-gram of a text; none if it is shorter."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    n = len(data) - GRAM_BYTES + 1
    if n < 1:
        return np.empty(0, np.uint32)
    code = data[:n].copy()
    for i in range(1, GRAM_BYTES):
        code |= data[i : i + n] << np.uint32(8 * i)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight that occurs twice or more in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = window_hashes(own, REPEAT_WINDOW)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - sum(map(len, words))),
        sum(data.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def log_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The log ratio (trusted over corpus) of every n-gram bucket.

    The corpus counts are add-one smoothed, the trusted ones towards the corpus shares.
    The corpus counts cover every document, the trusted counts every document labelled as good
    and not toxic. Without any, all ratios are 0.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    trusted = share_if_small(labelled_ids(labels, good).select(F.col("doc_id").alias("_trusted")))
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        trusted, F.col("_id") == F.col("_trusted"), "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, mark in zip(batch.column(0), batch.column(1).is_valid().to_pylist(), strict=True):
                counts = np.bincount(gram_buckets(text.as_py()), minlength=1 << BUCKET_BITS)
                totals[0] += counts
                if mark:
                    totals[1] += counts
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "corpus", "trusted"])

    # One row per bucket: at most 2 ** BUCKET_BITS rows reach the driver.
    table = (
        marked.select("_text", "_trusted")
        .mapInArrow(count, "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus"), F.sum("trusted"))
        .toPandas()
        .to_numpy(np.int64)
    )
    counts = np.zeros((2, 1 << BUCKET_BITS))
    counts[:, table[:, 0]] = table[:, 1:].T
    corpus, trusted = counts
    share = (corpus + 1) / (corpus.sum() + len(corpus))
    return np.log((trusted / share + PRIOR_GRAMS) / (trusted.sum() + PRIOR_GRAMS)).astype(np.float32)


def statistics_column(text: Column, ratios: np.ndarray) -> Column:
    """A struct of the text statistics and the mean log ratio (0 without n-grams)."""

    @F.pandas_udf(STATISTICS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            buckets = gram_buckets(t)
            rows.append((*text_statistics(t), float(ratios[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STATISTICS.split(", ")])

    return measure.asNondeterministic()(text)  # so that Spark measures each text once


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "_rules") -> DataFrame:
    """Every document with a struct ``into``: the statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows. NULL
    and empty texts have no words and fail. ``kept``: the base holds and the mean log ratio is
    at least ``MIN_RATIO``. All columns of ``docs`` stay as they are.
    """
    measured = docs.withColumn(into, statistics_column(F.col(text_col), log_ratios(docs, labels, id_col, text_col)))
    m = F.col(into)
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return measured.withColumn(
        into, m.withField("base_failed", failed).withField("kept", ~failed & (m["ratio"] >= MIN_RATIO))
    )
