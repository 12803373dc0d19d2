"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of ids, in any order and repeated or not. Returns ``node,
    component`` with one row per node that has a link to another node; an empty table gives an
    empty one. Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both keep the components and
    turn them into stars within a few rounds, however long a chain of links is. Rounds are
    written to the shared checkpoint folder, so a lost executor costs only its own tasks.
    """
    a, b = links.columns
    stars = cut_lineage(
        links.select(F.least(a, b).alias("small"), F.greatest(a, b).alias("large")).where("small < large").distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("small", "large").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.union(stars.select("large", "small")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        wide = both.where("other > node").join(least, "node").select(F.col("least").alias("small"), F.col("other").alias("large")).distinct()
        least = wide.groupBy("large").agg(F.min("small").alias("least"))
        narrow = wide.join(least, "large")
        stars = cut_lineage(
            narrow.select("least", F.when(F.col("small") == F.col("least"), F.col("large")).otherwise(F.col("small")).alias("large"))
            .toDF("small", "large")
            .distinct()
        )
    return stars.select(F.col("large").alias("node"), F.col("small").alias("component")).union(
        stars.select("small", "small").distinct()
    )
