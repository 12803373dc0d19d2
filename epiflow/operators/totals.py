"""Per-location totals and daily time series over typed report rows.

Input is any DataFrame with the typed report columns ``date, location, new_cases,
new_deaths`` (the ``case_reports`` table, or rows parsed from raw lines). Every job is a
grouped sum that Spark plans as a partial aggregate before the shuffle, so a location that
holds a large share of the rows still sends only one partial row per task across the network.
Window functions run only after rows are collapsed to one per location and day, so a window
partition is bounded by the number of days, never by the number of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import day_number, monday_on_or_before
from epiflow.schema import AGGREGATE_LOCATIONS, COVERAGE


def in_days(date_col: str, first: dt.date, last: dt.date):
    """Rows whose date lies in ``first..last`` inclusive; NULL dates are outside."""
    return F.col(date_col).between(F.lit(first), F.lit(last))


def total_cases(
    reports: DataFrame,
    include_aggregates: bool = False,
    coverage: tuple[dt.date, dt.date] = COVERAGE,
) -> DataFrame:
    """Total new cases per location inside the coverage window.

    A row counts when its date is in the window and location and new_cases are set. Without
    ``include_aggregates`` the pre-computed ``World`` row and the ``International`` bucket are
    left out. Locations are compared exactly as stored. Returns ``location, total_cases``.
    """
    cond = in_days("date", *coverage) & F.col("location").isNotNull() & F.col("new_cases").isNotNull()
    if not include_aggregates:
        cond = cond & ~F.col("location").isin(*AGGREGATE_LOCATIONS)
    return (
        reports.where(cond)
        .groupBy("location")
        .agg(F.sum("new_cases").alias("total_cases"))
    )


def deaths_between(reports: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Total new deaths per location between two days inclusive, every location kept.

    The days are taken as already validated. Returns ``location, total_deaths``.
    """
    cond = in_days("date", first, last) & F.col("location").isNotNull() & F.col("new_deaths").isNotNull()
    return reports.where(cond).groupBy("location").agg(F.sum("new_deaths").alias("total_deaths"))


def daily_counts(reports: DataFrame) -> DataFrame:
    """One row per location and day: summed cases and deaths and the number of rows.

    Partial and repeated rows all add up. A sum over only NULL counts is NULL.
    Returns ``location, date, new_cases, new_deaths, n_rows``.
    """
    return (
        reports.where(F.col("date").isNotNull() & F.col("location").isNotNull())
        .groupBy("location", "date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def cumulative_counts(daily: DataFrame) -> DataFrame:
    """Running totals of cases and deaths per location, day by day.

    ``daily`` holds one row per location and day (see ``daily_counts``); NULL counts add 0.
    Returns ``location, date, cumulative_cases, cumulative_deaths``.
    """
    w = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "location",
        "date",
        F.sum(F.coalesce("new_cases", F.lit(0))).over(w).alias("cumulative_cases"),
        F.sum(F.coalesce("new_deaths", F.lit(0))).over(w).alias("cumulative_deaths"),
    )


def moving_average_cases(daily: DataFrame, days: int = 7) -> DataFrame:
    """Average daily new cases over the ``days`` calendar days ending on each reported day.

    Days without a row count as zero, so the window is a range over the day number, not a
    count of rows. Returns ``location, date, avg_<days>d``.
    """
    w = Window.partitionBy("location").orderBy(day_number("date")).rangeBetween(-(days - 1), 0)
    total = F.sum(F.coalesce("new_cases", F.lit(0))).over(w)
    return daily.select("location", "date", (total / F.lit(float(days))).alias(f"avg_{days}d"))


def weekly_totals(reports: DataFrame) -> DataFrame:
    """Cases and deaths per location and week, weeks starting on Monday.

    Returns ``location, week_start, new_cases, new_deaths``; a sum of only NULLs is NULL.
    """
    return (
        reports.where(F.col("date").isNotNull() & F.col("location").isNotNull())
        .groupBy("location", monday_on_or_before("date").alias("week_start"))
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    )


def first_case_dates(reports: DataFrame) -> DataFrame:
    """The first day with a positive case count per location, and that day's positive cases.

    Rows are first summed per location and day, then the earliest day is picked, so the
    second aggregation sees at most one row per day. Returns
    ``location, first_case_date, first_day_cases``.
    """
    positive = (
        reports.where(
            F.col("date").isNotNull() & F.col("location").isNotNull() & (F.col("new_cases") > 0)
        )
        .groupBy("location", "date")
        .agg(F.sum("new_cases").alias("cases"))
    )
    first = F.min(F.struct("date", "cases"))
    return positive.groupBy("location").agg(first.alias("f")).select(
        "location", F.col("f.date").alias("first_case_date"), F.col("f.cases").alias("first_day_cases")
    )


def peak_days(daily: DataFrame) -> DataFrame:
    """The day with the most new cases per location; ties go to the earlier day.

    Returns ``location, peak_date, peak_cases``; zero or negative peaks are kept.
    """
    best = F.max(F.struct(F.col("new_cases"), (-day_number("date")).alias("neg_day"), F.col("date")))
    return (
        daily.where(F.col("new_cases").isNotNull())
        .groupBy("location")
        .agg(best.alias("b"))
        .select("location", F.col("b.date").alias("peak_date"), F.col("b.new_cases").alias("peak_cases"))
    )


def case_fatality(reports: DataFrame, coverage: tuple[dt.date, dt.date] = COVERAGE) -> DataFrame:
    """Cases, deaths and their ratio per location over the coverage window.

    ``fatality_ratio`` is deaths over cases, NULL when the case total is not positive.
    Returns ``location, total_cases, total_deaths, fatality_ratio``.
    """
    totals = (
        reports.where(in_days("date", *coverage) & F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.coalesce(F.sum("new_cases"), F.lit(0)).alias("total_cases"),
            F.coalesce(F.sum("new_deaths"), F.lit(0)).alias("total_deaths"),
        )
    )
    ratio = F.when(
        F.col("total_cases") > 0, F.col("total_deaths").cast("double") / F.col("total_cases")
    )
    return totals.withColumn("fatality_ratio", ratio)


def weekly_growth(weekly: DataFrame) -> DataFrame:
    """Week-over-week growth of cases per location.

    ``weekly`` holds one row per location and Monday (see ``weekly_totals``). The previous
    week is the calendar week seven days earlier; it is looked up with a range window over
    the day number, so a week without rows gives NULL, not the week before it. Returns
    ``location, week_start, new_cases, previous_week_cases, growth_ratio``; the ratio is
    NULL when either week's cases are NULL or the previous week's are not positive.
    """
    w = Window.partitionBy("location").orderBy(day_number("week_start")).rangeBetween(-7, -7)
    previous = F.max("new_cases").over(w)
    out = weekly.select("location", "week_start", "new_cases", previous.alias("previous_week_cases"))
    ratio = F.when(
        F.col("previous_week_cases") > 0,
        F.col("new_cases").cast("double") / F.col("previous_week_cases"),
    )
    return out.withColumn("growth_ratio", ratio)


def _make_doubling_days():
    # Built in a closure so the function travels to Python workers by value.
    import numpy as np
    import pandas as pd

    def latest_at_or_below(avg: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """For every i, the largest j < i with avg[j] <= threshold[i], or -1.

        A sparse table holds the minimum of every run of 2**k values ending at each index;
        each row then steps back over whole runs whose minimum is above its threshold,
        largest runs first, for all rows at once.
        """
        n = len(avg)
        levels = max(1, int(n).bit_length())
        mins = [avg]
        for k in range(1, levels):
            half = 1 << (k - 1)
            prev = mins[-1]
            cur = np.full(n, np.inf)
            cur[half:] = np.minimum(prev[half:], prev[:-half])
            mins.append(cur)
        pos = np.arange(n) - 1
        for k in reversed(range(levels)):
            size = 1 << k
            run_min = mins[k][np.clip(pos, 0, None)]
            step = (pos - size + 1 >= 0) & (run_min > threshold)
            pos = np.where(step, pos - size, pos)
        ok = (pos >= 0) & (avg[np.clip(pos, 0, None)] <= threshold)
        return np.where(ok, pos, -1)

    def per_location(pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(pdf["day"].to_numpy(dtype=np.int64), kind="stable")
        days = pdf["day"].to_numpy(dtype=np.int64)[order]
        avg = pdf["avg_7d"].to_numpy(dtype=float)[order]
        back = latest_at_or_below(avg, avg / 2)
        found = (avg > 0) & (back >= 0)
        gap = np.where(found, days - days[np.clip(back, 0, None)], 0).astype(np.int32)
        return pd.DataFrame(
            {
                "location": pdf["location"].to_numpy()[order],
                "date": pdf["date"].to_numpy()[order],
                "avg_7d": avg,
                "doubling_days": pd.arrays.IntegerArray(gap, ~found),
            }
        )

    return per_location


_doubling_days_of_location = _make_doubling_days()


def doubling_days(averages: DataFrame) -> DataFrame:
    """Days since the seven-day average was last at or below half of its current value.

    ``averages`` holds ``location, date, avg_7d``, one row per location and reported day (see
    ``moving_average_cases``). For each row with a positive average, ``doubling_days`` is the
    number of days back to the latest earlier reported day whose average is at most half of
    it; NULL when there is none or the average is not positive.

    Window frames cannot look for "the latest earlier row meeting a condition on this row",
    so each location's series goes through a pandas function, grouped by location. A group
    holds one row per reported day, bounded by the calendar, and is searched with vectorized
    range minima (a sparse table and binary lifting), O(n log n) per location.
    """
    schema = "location string, date date, avg_7d double, doubling_days int"
    series = averages.select("location", "date", day_number("date").alias("day"), "avg_7d")
    return series.groupBy("location").applyInPandas(_doubling_days_of_location, schema)
