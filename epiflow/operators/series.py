"""Gap-free daily series per location, and what is read off them: waves, outliers, forecasts.

Report rows are first added up to one row per location and day. A location's days are then bounded
by the calendar, so they fit in one row, and a location with many report rows costs no more than
any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import day_number, location_key
from epiflow.operators.population import per_million, share_if_small
from epiflow.operators.totals import daily_counts
from epiflow.session import tasks_for

# A count is implausible above this many times the usual count.
IMPLAUSIBLE_FACTOR = 100


def reported_days(reports: DataFrame, tasks: int) -> DataFrame:
    """``location, days, n_rows``: each location's reported days with their counts, NULLs as 0.

    Locations are spread over ``tasks`` tasks, and stay so for what is done with their days.
    """
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("new_cases", "new_deaths")]
    rows = reports.select("location", "date", "new_cases", "new_deaths").repartition(tasks, "location", "date")
    return daily_counts(rows).repartition(tasks, "location").groupBy("location").agg(
        F.collect_list(F.struct("date", *counts)).alias("days"), F.sum("n_rows").alias("n_rows")
    )


def every_day(series: DataFrame, *keys: str) -> DataFrame:
    """One row per series and calendar day from its first to its last reported day.

    ``series`` has unique ``keys`` and an array ``days`` (see ``reported_days``) in which a day may
    come more than once. Days without reports get zero counts. Returns the keys and ``date,
    new_cases, new_deaths``.
    """
    dates = F.transform("days", lambda day: day["date"])
    zero = F.lit(0).cast("bigint")
    blank = F.transform(
        F.sequence(F.array_min(dates), F.array_max(dates)),
        lambda date: F.struct(date.alias("date"), zero.alias("new_cases"), zero.alias("new_deaths")),
    )
    return (
        series.select(*keys, F.inline(F.concat("days", blank)))
        .groupBy(*keys, "date")
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    )


def harmonized_series(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """A gap-free daily series per location, with all spellings of its name merged.

    Names that differ only in outer blanks, letter case or Unicode composition share a
    ``location_key``; ``location`` is the spelling with the most rows, ties by code point.
    ``lookup`` is a ``population_lookup``; of several spellings the latest listed row counts.
    Returns ``location_key, date, location, new_cases, new_deaths, cumulative_cases, population,
    cases_per_million``.
    """
    tasks = tasks_for(reports)
    merged = (
        reported_days(reports, tasks)
        .withColumn("location_key", location_key("location"))
        .repartition(tasks, "location_key")
        .groupBy("location_key")
        .agg(
            F.min(F.struct(-F.col("n_rows"), "location"))["location"].alias("location"),
            F.flatten(F.collect_list("days")).alias("days"),
        )
    )
    populations = (
        lookup.withColumn("location_key", location_key("location"))
        .groupBy("location_key")
        .agg(F.max_by("population", "row_pos").alias("population"))
    )
    series = merged.join(share_if_small(populations), "location_key", "left")
    so_far = Window.partitionBy("location_key").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    daily = every_day(series, "location_key", "location", "population").withColumn(
        "cumulative_cases", F.sum("new_cases").over(so_far)
    )
    rate = per_million(F.col("cumulative_cases"), F.col("population"))
    return daily.select(
        "location_key", "date", "location", "new_cases", "new_deaths", "cumulative_cases", "population",
        rate.alias("cases_per_million"),
    )


def high_incidence(reports: DataFrame, lookup: DataFrame, weekly_per_100k: int = 50) -> DataFrame:
    """Unbroken periods in which a location's cases of the last seven days stay high.

    High means at least ``weekly_per_100k`` cases per 100,000 inhabitants. Locations without a
    population above 0 are left out. Returns ``location, start_date, end_date, total_cases,
    peak_date, peak_incidence``; the peak is the first day with the most cases in its week.
    """
    populated = share_if_small(lookup.where("population > 0").select("location", "population"))
    daily = every_day(reported_days(reports, tasks_for(reports)).join(populated, "location"), "location", "population")
    by_day = Window.partitionBy("location").orderBy("date")
    high = daily.withColumn("week_cases", F.sum("new_cases").over(by_day.rowsBetween(-6, 0))).where(
        F.col("week_cases") * 100_000 >= F.col("population") * weekly_per_100k
    )
    # Within a run of consecutive days, day and row number grow together.
    run = day_number("date") - F.row_number().over(by_day)
    peak = F.max(F.struct("week_cases", -day_number("date")))
    return (
        high.withColumn("run", run)
        .groupBy("location", "population", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("new_cases").alias("total_cases"),
            peak.alias("peak"),
        )
        .select(
            "location", "start_date", "end_date", "total_cases",
            F.date_from_unix_date(-F.col("peak.col2")).alias("peak_date"),
            (F.col("peak.week_cases") * 100_000 / F.col("population")).alias("peak_incidence"),
        )
    )


def implausible_counts(reports: DataFrame, days: int = 7, factor: int = IMPLAUSIBLE_FACTOR) -> DataFrame:
    """Report rows with more than ``factor`` times the location's usual cases around that day.

    Usual is the lower median over all rows of the location at most ``days`` days away, at least 1.
    Returns ``report_id, date, location, new_cases, typical_cases``.

    The median of several days is never below the smallest of the days' own medians. That bound,
    one number a day, rules out nearly all days; only the rest have their neighbours' counts
    gathered. Equal counts of a day are counted first, so a day with very many rows stays small.
    """
    usable = reports.where("date IS NOT NULL AND location IS NOT NULL AND new_cases IS NOT NULL")
    own_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY new_cases)")
    near = Window.partitionBy("location").orderBy(day_number("date")).rangeBetween(-days, days)
    suspects = (
        usable.groupBy("location", "date")
        .agg(F.max("new_cases").alias("largest"), own_median.alias("median"))
        .withColumn("least", F.min("median").over(near))
        .where(F.col("largest") > factor * F.greatest("least", F.lit(1)))
    )
    around = suspects.select(
        "location",
        F.col("date").alias("suspect_date"),
        F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days))).alias("date"),
    )
    counted = usable.groupBy("location", "date", "new_cases").agg(F.count(F.lit(1)).alias("n"))
    neighbours = (
        counted.join(share_if_small(around), ["location", "date"])
        .groupBy("location", "suspect_date", "new_cases")
        .agg(F.sum("n").alias("n"))
    )
    suspect = Window.partitionBy("location", "suspect_date")
    up_to = suspect.orderBy("new_cases").rowsBetween(Window.unboundedPreceding, 0)
    typical = (
        neighbours.select("*", F.sum("n").over(up_to).alias("position"), F.sum("n").over(suspect).alias("total"))
        .where("2 * position >= total")
        .groupBy("location", F.col("suspect_date").alias("date"))
        .agg(F.min("new_cases").alias("typical_cases"))
    )
    return (
        usable.where(F.col("new_cases") > factor)
        .join(share_if_small(typical), ["location", "date"])
        .where(F.col("new_cases") > factor * F.greatest("typical_cases", F.lit(1)))
        .select("report_id", "date", "location", "new_cases", "typical_cases")
    )


def forecast_cases(reports: DataFrame, cutoff: dt.date, days: int = 14, world: str = "World") -> DataFrame:
    """Expected new cases per location for each of the ``days`` days after ``cutoff``.

    The forecast is the median of the last seven days' counts, days without reports being 0, and
    never below 0. A median follows the current level and ignores slipped decimals and late
    corrections. Later rows aren't read, and the pre-computed ``world`` total is left out. Returns
    ``location, date, forecast``.
    """
    known = reports.where((F.col("date") <= F.lit(cutoff)) & (F.col("location") != world))
    recent = F.when(F.col("date") > F.lit(cutoff - dt.timedelta(days=7)), F.coalesce("new_cases", F.lit(0)))
    week = F.concat(F.col("recent"), F.array_repeat(F.lit(0).cast("bigint"), 7 - F.size("recent")))
    ahead = F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=days)))
    return (
        daily_counts(known)
        .groupBy("location")
        .agg(F.collect_list(recent).alias("recent"))
        .select(
            "location",
            F.explode(ahead).alias("date"),
            F.greatest(F.sort_array(week)[3], F.lit(0)).cast("double").alias("forecast"),
        )
    )
