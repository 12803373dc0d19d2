"""Mixing sources to target weights by systematic sampling.

Each source gets a target size, in proportion to its weight but at most a given multiple of its own
size. Every document of a source is expected as often as the target is larger than the source.
Along the source's documents these expected copies add up; one random offset per source is
added, and a document is taken once for each whole number that the sum passes at it. Documents
stand in order of size, so the taken sizes come very near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.words import free_name

# Documents of one source and size class are counted in this many slices, so that none of them
# is ever numbered as a whole in one task.
SLICES = 64


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """The target size of each source.

    ``sources`` has one row per source: ``source, source_size, weight``. The targets share
    ``share`` times the total size by weight; what a source can't take beyond ``most`` times
    its size goes to the others by their weights, until none is above. Adds ``target``.
    """
    # A level L gives every source min(most * size, L * weight). Sources reach their limit in the
    # order of limit / weight. For each source, take L as if just those before it were full; counting
    # too few or too many of them as full both give less, so the true L is the largest.
    limit, weight = F.col("source_size") * F.lit(float(most)), F.coalesce("weight", F.lit(0)).cast("double")
    ratio = F.when(weight > 0, limit / weight).otherwise(F.lit(float("inf")))
    rows = sources.withColumns({"_limit": limit, "_weight": weight, "_ratio": ratio})
    order = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    levels = rows.withColumn("_level", F.try_divide(total - full, left))
    target = F.least("_limit", F.coalesce(F.max("_level").over(Window.partitionBy()), F.lit(0.0)) * F.col("_weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give each source a weight from a repeating list, sources by code point and NULL last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), number % len(weights)))


def source_sizes(docs: DataFrame, size: Column, source_col: str = "source") -> DataFrame:
    """``source, source_size``: the sum of the documents' sizes; one row per source."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("source_size"))


def _earlier(*keys: str) -> Column:
    """Sum of ``n`` over the rows before this one in the last key's order, within the other keys."""
    order = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(order), F.lit(0))


def mixed(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    into: str = "_mix",
    seed: int = 0,
) -> DataFrame:
    """Every document with a struct ``into``: ``size, source_size, target, copies``.

    ``targets`` comes from ``source_targets``. ``copies`` is how often the mix takes the
    document, 0 included; it never exceeds the target over the source's size, rounded up. The
    same input gives the same mix. Documents of size 0, NULL texts among them, are taken like
    others but add nothing. NULL is a source of its own. All columns of ``docs`` stay;
    ``into`` must not be one of them.
    """
    own = F.coalesce(size, F.lit(0)).cast("long")
    hashed = F.xxhash64(F.col(id_col), F.lit(seed))
    # Eight classes to a doubling: sizes within one differ by a tenth.
    place = F.struct(F.col(source_col).alias("source"), F.floor(8 * F.log2(own + 1)).alias("step"), F.pmod(hashed, F.lit(SLICES)).alias("slice"))
    placed = docs.withColumn(into, F.struct(own.alias("size"), hashed.alias("hash"), place.alias("place")))

    # Documents before each slice: of earlier classes of the source, and of earlier slices of the class.
    counts = placed.groupBy(F.col(into)["place"].alias("place")).agg(F.count(F.lit(1)).alias("n"))
    steps = counts.groupBy("place.source", "place.step").agg(F.sum("n").alias("n"))
    steps = steps.select(F.struct("source", "step").alias("class"), _earlier("source", "step").alias("before"))
    slices = counts.select("place", F.struct("place.source", "place.step").alias("class"), _earlier("place.source", "place.step", "place.slice").alias("within"))
    rates = targets.select(F.struct("source").alias("key"), "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    start_col = free_name(placed, "_start")
    starts = (
        slices.join(steps, "class")
        .withColumn("key", F.struct("place.source"))
        .join(rates, "key")
        .select(F.struct("place", (F.col("before") + F.col("within")).alias("before"), "source_size", "target", "rate").alias(start_col))
    )

    start, mine = F.col(start_col), F.col(into)
    number = start["before"] + F.row_number().over(Window.partitionBy(start["place"]).orderBy(mine["hash"], id_col))
    offset = F.pmod(F.xxhash64(start["place"]["source"], F.lit(seed + 1)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    passed = F.floor(number * start["rate"] + offset) - F.floor((number - 1) * start["rate"] + offset)
    taken = placed.join(starts, mine["place"] == start["place"]).withColumn(
        into, F.struct(mine["size"].alias("size"), start["source_size"].alias("source_size"), start["target"].alias("target"), passed.alias("copies"))
    )
    return taken.drop(start_col)
