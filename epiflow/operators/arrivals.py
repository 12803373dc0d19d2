"""What was known when: report rows arrive after the day they describe, some of them weeks later.

``known_cases`` splits totals by whether their rows had arrived by a given day. ``nowcast`` estimates
what recent days will come to once their late rows are in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import utc_day_number
from epiflow.schema import WORLD
from epiflow.session import tasks_for

# Days before a cut-off that are still incomplete enough to be estimated.
RECENT_DAYS = 14
# Longest delay, in days, that the estimates allow for.
MAX_DELAY = 90
# A day is never taken to be less complete than this, however few rows there are to judge by.
MIN_COMPLETENESS = 0.05


def arrival_day(reported_at: str = "reported_at") -> Column:
    """The UTC calendar day on which a row arrived."""
    return F.date_from_unix_date(utc_day_number(reported_at))


def known_cases(figures: DataFrame, reports: DataFrame) -> DataFrame:
    """For each published figure, our cases up to its day, split by when their rows arrived.

    ``known_cases`` had arrived by the figure's ``as_of`` day, ``later_cases`` came afterwards; both
    are 0 when there are none. Re-sent copies and corrections count. Returns one row per row of
    ``figures``: ``figure_id, location, as_of, published, known_cases, later_cases``.

    A row counts as known from the later one of its own day and its arrival. So both numbers are
    running sums over one calendar, and figures are merged into it by a window per location, which
    holds one row per day and figure. No figure is compared with report rows.
    """
    day = F.struct(F.col("date").alias("day"), F.lit(0).cast("bigint").alias("known"), F.col("new_cases").alias("cases"))
    known_day = F.struct(
        F.greatest("date", arrival_day()).alias("day"), F.col("new_cases").alias("known"), F.lit(0).cast("bigint").alias("cases")
    )
    tasks = tasks_for(reports, rows_each=2)
    steps = (
        reports.where(F.col("location").isNotNull() & F.col("date").isNotNull() & F.col("new_cases").isNotNull())
        .select("location", F.inline(F.array(day, known_day)))
        .repartition(tasks, "location", "day")
        .groupBy("location", "day")
        .agg(F.sum("known").alias("known"), F.sum("cases").alias("cases"))
        .withColumn("figure", F.lit(None).cast("struct<figure_id: bigint, published: bigint>"))
    )
    asked = figures.select(
        "location",
        F.col("as_of").alias("day"),
        F.lit(0).cast("bigint").alias("known"),
        F.lit(0).cast("bigint").alias("cases"),
        F.struct("figure_id", F.col("cumulative_cases").alias("published")).alias("figure"),
    )
    so_far = Window.partitionBy("location").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        steps.unionByName(asked)
        .repartition(tasks, "location")
        .withColumn("known_cases", F.sum("known").over(so_far))
        .withColumn("all_cases", F.sum("cases").over(so_far))
        .where(F.col("figure").isNotNull())
        .select(
            "figure.figure_id",
            "location",
            F.col("day").alias("as_of"),
            "figure.published",
            "known_cases",
            (F.col("all_cases") - F.col("known_cases")).alias("later_cases"),
        )
    )


def completeness(reports: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """The share of a day's rows that have arrived by each cut-off, by the day's age.

    Estimated from the rows known at the cut-off alone. Of the rows that came within k days, the
    share that took exactly k days is taken over all days old enough to show it; a day of age m
    lacks what would come after 1, 2, ... more days. Returns ``as_of, age, complete`` for ages from
    0 to ``MAX_DELAY``.
    """
    delay = F.greatest(F.date_diff(arrival_day(), "date"), F.lit(0))
    counts = reports.select("date", delay.alias("delay")).where(F.col("delay") <= MAX_DELAY).groupBy("date", "delay").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per calendar day and delay.
    blank = counts.select("date").distinct().select("date", F.explode(F.sequence(F.lit(0), F.lit(MAX_DELAY))).alias("delay"), F.lit(0).cast("bigint").alias("n"))
    within = Window.partitionBy("date").orderBy("delay")
    triangle = counts.union(blank).groupBy("date", "delay").agg(F.sum("n").alias("n")).withColumn("n_within", F.sum("n").over(within))
    shown = F.filter(F.array(*map(F.lit, cutoffs)), lambda as_of: F.date_add("date", F.col("delay")) <= as_of)
    late = (
        triangle.select(F.explode(shown).alias("as_of"), "delay", "n", "n_within")
        .groupBy("as_of", "delay")
        .agg(F.try_divide(F.sum("n"), F.sum("n_within")).alias("share"))
    )
    longer = Window.partitionBy("as_of").orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum(F.ln(F.greatest(1 - F.coalesce("share", F.lit(0.0)), F.lit(MIN_COMPLETENESS)))).over(longer)
    return late.select("as_of", F.col("delay").alias("age"), F.greatest(F.exp(F.coalesce(rest, F.lit(0.0))), F.lit(MIN_COMPLETENESS)).alias("complete"))


def nowcast(reports: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Daily cases of the last ``RECENT_DAYS`` before each cut-off, as reported and as expected.

    Only rows that had arrived by the cut-off count. The rows still missing follow from the day's
    ``completeness``; each is taken to hold the location's usual count, its median over these days,
    so that one slipped decimal is not multiplied. ``World`` is left out, as it is the sum of the
    others. Returns ``as_of, location, date, reported_cases, expected_cases`` with a row for every
    day and every location that had reported anything by the cut-off.
    """
    usable = reports.where(
        F.col("location").isNotNull() & (F.col("location") != WORLD) & F.col("date").isNotNull() & F.col("new_cases").isNotNull()
    )
    all_cutoffs = F.array(*map(F.lit, cutoffs))
    arrived = arrival_day()
    first_day, last_day = (lambda as_of: F.date_sub(as_of, RECENT_DAYS)), (lambda as_of: F.date_sub(as_of, 1))
    grid = (
        usable.groupBy("location")
        .agg(F.min(arrived).alias("first"))
        .select("location", F.explode(F.filter(all_cutoffs, lambda as_of: as_of >= F.col("first"))).alias("as_of"))
        .select("location", "as_of", F.explode(F.sequence(first_day(F.col("as_of")), last_day(F.col("as_of")))).alias("date"))
    )
    open_at = F.filter(all_cutoffs, lambda as_of: (as_of >= arrived) & F.col("date").between(first_day(as_of), last_day(as_of)))
    recent = usable.select("location", "date", "new_cases", F.explode(open_at).alias("as_of"))
    usual = recent.groupBy("as_of", "location").agg(F.greatest(F.percentile_approx("new_cases", 0.5), F.lit(0)).alias("usual"))
    daily = recent.groupBy("as_of", "location", "date").agg(F.sum("new_cases").alias("cases"), F.count(F.lit(1)).alias("n"))
    shares = F.broadcast(completeness(usable, cutoffs))  # one row per cut-off and age
    estimated = (
        grid.join(daily, ["as_of", "location", "date"], "left")
        .join(usual, ["as_of", "location"], "left")
        .withColumn("age", F.date_diff("as_of", "date"))
        .join(shares, ["as_of", "age"], "left")
    )
    missing = F.coalesce("n", F.lit(0)) * (1 / F.coalesce("complete", F.lit(1.0)) - 1)
    reported = F.coalesce("cases", F.lit(0))
    return estimated.select(
        "as_of", "location", "date", reported.alias("reported_cases"), (reported + missing * F.coalesce("usual", F.lit(0))).alias("expected_cases")
    )
