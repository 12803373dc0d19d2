"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows are numbered over the whole table. A keyed Feistel network permutes the numbers of a
power-of-four range, and numbers that leave the table's own range walk on until they are back in
it. The permuted number is the row's place: its remainder is the shard, its quotient the slot.
Any place can thus be computed from a row number alone, and shards differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.words import free_name

# Rows are numbered in this many slices by hash, each on its own.
SLICES = 4096
ROUNDS = 6


def numbered(df: DataFrame, keys: list[Column], into: str = "_row") -> DataFrame:
    """Add a row number from 0 over the whole table, without sorting it as a whole.

    Rows are ordered by the hash of ``keys``, then by ``keys``; rows equal in all of them are
    interchangeable. The order depends on nothing else, such as files or partitions. All columns
    of ``df`` stay; ``into`` must not be one of them.
    """
    slice_col, start_col, within_col = (free_name(df, name) for name in ("_slice", "_start", "_within"))
    hashed = F.xxhash64(*keys)
    sliced = df.withColumn(into, F.struct(F.shiftrightunsigned(hashed, 52).cast("int").alias("slice"), hashed.alias("hash")))
    counts = sliced.groupBy(F.col(into)["slice"].alias(slice_col)).agg(F.count(F.lit(1)).alias("_n"))
    # At most SLICES rows, so the running sum and the broadcast are small whatever the table's size.
    earlier = F.sum("_n").over(Window.orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(slice_col, F.coalesce(earlier, F.lit(0)).alias(start_col))
    within = F.row_number().over(Window.partitionBy(F.col(into)["slice"]).orderBy(F.col(into)["hash"], *keys))
    joined = sliced.withColumn(within_col, within).join(F.broadcast(starts), F.col(into)["slice"] == F.col(slice_col))
    return joined.withColumn(into, F.col(start_col) + F.col(within_col) - 1).drop(slice_col, start_col, within_col)


def permute(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A permutation of 0 .. n-1, applied to some of its numbers."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(1, 2**63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            scrambled = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            scrambled = (scrambled ^ (scrambled >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (scrambled >> np.uint64(32)) & mask
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def sharded(df: DataFrame, keys: list[Column], shards: int, into: str = "_place", seed: int = 0) -> DataFrame:
    """Every row with a struct ``into``: its ``shard`` from 0, and its ``slot`` there from 0.

    Slots have no gaps. NULL keys are keys like others. An empty table stays empty. All columns
    of ``df`` stay. The table is read once more than needed for the result, to count it.
    """
    n = df.count()

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, seed))

    placed = numbered(df, keys, into).withColumn(into, place(F.col(into)))
    return placed.withColumn(into, F.struct((F.col(into) % shards).cast("int").alias("shard"), F.expr(f"`{into}` div {shards}").alias("slot")))


def write_shards(placed: DataFrame, path: str, into: str = "_place") -> None:
    """Write one folder per shard, ``shard=<n>``, with the rows in the order of their slots."""
    rows = placed.select("*", F.col(into)["shard"].alias("shard"), F.col(into)["slot"].alias("slot")).drop(into)
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
