"""Case totals at every level of the drill-down: location, continent and world, by week and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import monday_on_or_before
from epiflow.operators.population import per_million, share_if_small
from epiflow.schema import WORLD


def totals_at_every_level(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cases and cases per million for each location, continent and the world, by week and overall.

    ``lookup`` is a ``population_lookup``. Overall rows have no ``week_start`` and include undated
    reports. Locations without a population count for the world, but for no continent and no rate.
    A rate divides the cases of a group's populated locations by all their inhabitants, whatever the
    week; it is NULL without any. ``World`` is left out, as it is the sum of the others.

    Reports are added up to one row per location and week first. Grouping sets then form all levels
    in one pass over these. Returns ``level, location, continent, week_start, total_cases,
    cases_per_million``.
    """
    weekly = (
        reports.where(F.col("location").isNotNull() & (F.col("location") != WORLD) & F.col("new_cases").isNotNull())
        .groupBy("location", monday_on_or_before("date").alias("week_start"))
        .agg(F.sum("new_cases").alias("cases"))
    )
    # A location's inhabitants stand in one of its rows, so that sums count them once.
    first = F.row_number().over(Window.partitionBy("location").orderBy("week_start")) == 1
    known = weekly.withColumn("first", first).join(
        share_if_small(lookup.select("location", "continent", "population")), "location", "left"
    )
    by, week = ["location", "continent"], ["week_start"]
    levels = known.groupingSets([by + week, by, by[1:] + week, by[1:], week, []], *by, *week).agg(
        F.when(F.grouping("location") == 0, "location").when(F.grouping("continent") == 0, "continent").otherwise("world").alias("level"),
        F.grouping("week_start").alias("overall"),
        F.sum("cases").alias("total_cases"),
        F.sum(F.when(F.col("population").isNotNull(), F.col("cases"))).alias("known_cases"),
        F.sum(F.when(F.col("first"), F.col("population"))).alias("population"),
    )
    inhabitants = F.max(F.when(F.col("overall") == 1, F.col("population"))).over(Window.partitionBy("level", *by))
    return (
        levels.withColumn("population", inhabitants)
        .where((F.col("overall") == 1) | F.col("week_start").isNotNull())
        .where((F.col("level") != "continent") | F.col("continent").isNotNull())
        # Without reports the world has no total.
        .where(F.col("total_cases").isNotNull())
        .select("level", *by, *week, "total_cases", per_million(F.coalesce("known_cases", F.lit(0)), F.col("population")).alias("cases_per_million"))
    )
