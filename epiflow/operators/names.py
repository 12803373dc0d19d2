"""Nearly equal location names: misspelt locations that find no population.

Names are compared as keys (outer white space stripped, composed to NFC, lower-cased). Two keys at most
two single-character edits apart share a string that is left when up to two characters are deleted
from each. So both sides list these strings and an equi-join finds every candidate. No name is
compared with all others. The lists grow with the square of a name's length, so names over
``LONG_NAME`` characters are cut in three instead: two edits leave one of the parts whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions import location_key

MAX_EDITS = 2
LONG_NAME = 64
PARTS = MAX_EDITS + 1


def _shortened(key: Column) -> Column:
    """Hashes of a string with none, one or two of its characters deleted."""
    length = F.char_length(key)

    def without(i: Column, j: Column) -> Column:
        # Positions count from 1. If i is 0 or equals j only one character goes, if both are 0 none.
        return F.xxhash64(F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, j - i - 1), F.substring(key, j + 1, length)))

    return F.flatten(F.transform(F.sequence(F.lit(0), length), lambda i: F.transform(F.sequence(i, length), lambda j: without(i, j))))


def _part(key: Column, length: Column, part: Column, shift: Column) -> Column:
    """Hash of one of the parts that a string of ``length`` has, read ``shift`` characters further on."""
    start = F.floor(part * length / PARTS).cast("int")
    size = F.floor((part + 1) * length / PARTS).cast("int") - start
    at = start + shift
    return F.when(at >= 0, F.xxhash64(length, part, F.substring(key, at + 1, size)))


def _parts(key: Column, slack: int) -> Column:
    """Hashes of the parts, for strings up to ``slack`` characters shorter or longer."""
    length, parts = F.char_length(key), F.sequence(F.lit(0), F.lit(PARTS - 1))
    near = F.sequence(F.lit(-slack), F.lit(slack))
    hashes = F.transform(near, lambda d: F.flatten(F.transform(parts, lambda p: F.transform(near, lambda s: _part(key, length + d, p, s)))))
    return F.filter(F.flatten(hashes), lambda h: h.isNotNull())


def _marks(key: Column, slack: int) -> Column:
    """What a string is found by: two within ``MAX_EDITS`` edits have one of these in common."""
    length, none = F.char_length(key), F.array().cast("array<bigint>")
    short = F.when(length <= LONG_NAME + MAX_EDITS, _shortened(key)).otherwise(none)
    return F.explode(F.array_distinct(F.concat(short, F.when(length > LONG_NAME, _parts(key, slack)).otherwise(none))))


def suggested_names(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each reporting location that ``lookup`` lacks, the most similar location that it has.

    ``lookup`` has one row per location. ``suggestion`` is at most ``MAX_EDITS`` insertions,
    deletions or replacements away (``distance``); of several equally near ones, ``n_nearest`` in
    number, it is the first in code-point order. Without any it is NULL, with ``n_nearest`` 0.
    Returns ``location, suggestion, distance, n_nearest``.
    """
    known = lookup.select("location").where(F.col("location").isNotNull())
    lost = (
        reports.select("location").where(F.col("location").isNotNull()).distinct().join(known, "location", "left_anti")
        .select("location", location_key("location").alias("lost_key"))
    )
    # Spellings with the same key are looked for, and found, once.
    targets = known.groupBy(location_key("location").alias("key")).agg(F.min("location").alias("first"), F.count(F.lit(1)).alias("n"))
    # A name has hundreds of marks. Spark's size estimate misses that and would have the driver collect them.
    candidates = (
        lost.select("lost_key").distinct().select("lost_key", _marks(F.col("lost_key"), MAX_EDITS).alias("mark"))
        .join(targets.select("key", _marks(F.col("key"), 0).alias("mark")).hint("merge"), "mark")
        .select("lost_key", "key").distinct()
    )
    nearest = (
        candidates.withColumn("distance", F.levenshtein("lost_key", "key", MAX_EDITS))
        .where(F.col("distance") >= 0)
        .join(targets, "key")
        .groupBy("lost_key", "distance")
        .agg(F.min("first").alias("suggestion"), F.sum("n").alias("n_nearest"))
        .groupBy("lost_key")
        .agg(F.min(F.struct("distance", "suggestion", "n_nearest")).alias("best"))
    )
    return lost.join(nearest, "lost_key", "left").select(
        "location", "best.suggestion", "best.distance", F.coalesce("best.n_nearest", F.lit(0)).alias("n_nearest")
    )
