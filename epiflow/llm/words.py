"""Words, shingles and labelled samples shared by the text operators.

A word is a run of characters other than the ASCII blanks (space, tab, line feed, vertical
tab, form feed, carriage return), which is exactly how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
# ASCII letters lower-cased, other ASCII characters than letters and digits blank, the rest unchanged.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL and for a text of blanks only."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len((t or "").encode().split()) for t in texts], dtype="int64")

    return count.asNondeterministic()(text)  # so that Spark counts each text once


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, ASCII letters lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word, equal on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash from two aligned ones; the order of the two matters."""
    out = (left ^ (left >> np.uint64(32))) * _MIX + right
    out ^= out >> np.uint64(29)
    return out * _MIX


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` successive values, in order."""
    n = len(h) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(width):
        out = mixed(out, h[i : i + len(out)])
    return out


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted set of hashed word shingles of a text, ASCII letters lower-cased.

    A text with fewer words than ``width`` has one shingle, its whole word sequence. NULL,
    empty and blank texts have none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes(words), min(width, len(words))))


def labelled_ids(labels: DataFrame, wanted: Column, id_col: str = "doc_id") -> DataFrame:
    """The distinct ids all of whose label rows satisfy ``wanted``."""
    ids = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(F.coalesce(wanted, F.lit(False))).alias("_wanted"))
    return ids.where("_wanted").select(id_col)


def labelled_sample(labels: DataFrame, wanted: Column, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` ids of labelled rows that satisfy ``wanted``, the same on every run.

    Ids are taken in the order of their hash, so the sample is spread over the table. An id
    with several label rows counts only if all of them satisfy ``wanted``.
    """
    return labelled_ids(labels, wanted, id_col).orderBy(F.xxhash64(id_col), id_col).limit(limit)
