"""Quality classifier by compression: which dictionary, of good or of bad text, fits better.

Two zstandard dictionaries hold labelled text of either kind. A text is compressed with both, in
blocks short enough for the dictionary to matter throughout, and the difference of the two sizes
over the text's own size is turned into a probability by a logistic curve fitted on labelled
texts that are not in the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.words import labelled_sample

BLOCK_BYTES = 4096
LEVEL = 3
DICTIONARY_BYTES = 400_000
# The classifier is fitted on at most this many labelled texts of each kind, none longer than
# LONGEST_TRAINING_CHARS, so what the driver collects is bounded.
TRAINING_TEXTS = 1500
LONGEST_TRAINING_CHARS = 20_000


@dataclass(frozen=True)
class CompressionModel:
    """Dictionary contents and the logistic curve ``1 / (1 + exp(-(slope * x + offset)))``."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
            if shared:
                shared.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False))
        return out


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Compressed size with the bad dictionary less that with the good one, over the text's size.

    0 for NULL and empty texts. The whole text counts, block by block.
    """
    data = memoryview((text or "").encode())
    if not len(data):
        return 0.0
    good, bad = (sum(len(c.compress(data[i : i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES)) for c in compressors)
    return (bad - good) / len(data)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton steps, with a light pull of the slope to 0."""
    design = np.column_stack([x, np.ones_like(x)])
    pull = np.diag([1e-3, 1e-3])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull, design.T @ (y - p) - pull @ w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def dictionary(texts: list[str]) -> bytes:
    """At most ``DICTIONARY_BYTES`` of text; if there is more, texts evenly spread over the list."""
    share = min(1.0, DICTIONARY_BYTES / max(1, sum(len(t.encode()) for t in texts)))
    chosen = [t for i, t in enumerate(texts) if int((i + 1) * share) > int(i * share)]
    return " \n".join(chosen).encode()[:DICTIONARY_BYTES]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> CompressionModel:
    """Fit on a bounded sample of the labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). Of each kind ``TRAINING_TEXTS``
    documents are taken at most. Half of them are for the dictionaries (see ``dictionary``), the other
    half sets the logistic curve. If either kind is missing, every text scores 0.5.
    """
    sample = [
        labelled_sample(labels, F.col("quality") == kind, TRAINING_TEXTS).select(F.col("doc_id").alias("_labelled"), F.lit(kind).alias("_kind"))
        for kind in (0, 1)
    ]
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .where(F.length("_text").between(1, LONGEST_TRAINING_CHARS))
        .join(F.broadcast(sample[0].union(sample[1])), F.col("_id") == F.col("_labelled"))
        .select("_id", "_kind", "_text")
        .toPandas()
        .sort_values(["_id", "_text"])
    )
    texts = [rows["_text"][rows["_kind"] == kind].tolist() for kind in (0, 1)]
    if min(map(len, texts)) < 2:
        return CompressionModel(b"", b"", 0.0, 0.0)
    bad, good = (dictionary(t[::2]) for t in texts)
    compressors = CompressionModel(good, bad, 0.0, 0.0).compressors()
    x = np.array([size_difference(t, compressors) for kind in texts for t in kind[1::2]])
    y = np.repeat([0.0, 1.0], [len(kind[1::2]) for kind in texts])
    slope, offset = logistic(x, y)
    # The sample holds as many texts of either kind; the score is to hold at the labels' own shares.
    n_bad, n_good = labels.agg(F.count_if(F.col("quality") == 0), F.count_if(F.col("quality") == 1)).first()
    return CompressionModel(good, bad, slope, offset + float(np.log(n_good / n_bad) - np.log(y.sum() / (1 - y).sum())))


def score_column(text: Column, model: CompressionModel) -> Column:
    """The probability, 0 to 1, that a text is good."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.compressors()
        for texts in batches:
            x = np.array([size_difference(t, compressors) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30))))

    return score.asNondeterministic()(text)  # so that Spark scores each text once
