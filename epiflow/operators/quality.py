"""Data-quality checks over typed report rows.

These explain why totals look the way they do: rows missing a value, downward corrections,
late arrivals, gaps in a daily series, repeated rows, name spellings that split one place in
two, and pre-computed ``World`` rows that disagree with the detail rows. All are grouped
aggregations with map-side combine; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions import day_number, location_key, utc_day_number


def null_reason():
    """The first missing required value of a report row, or NULL when none is missing."""
    return (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("location").isNull(), F.lit("null_location"))
        .when(F.col("new_cases").isNull(), F.lit("null_cases"))
        .when(F.col("new_deaths").isNull(), F.lit("null_deaths"))
    )


def split_valid(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split report rows into usable rows, unchanged, and a quarantine with reasons.

    Negative counts, blanks in names and repeated rows are not reasons. Returns
    ``(clean, quarantine)``; the quarantine has ``report_id, reason``.
    """
    tagged = reports.withColumn("_reason", null_reason())
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "report_id", F.col("_reason").alias("reason")
    )
    return clean, quarantine


def negative_corrections(reports: DataFrame) -> DataFrame:
    """Rows with a negative case or death count, summarized per location.

    Returns ``location, n_corrections, negative_cases, negative_deaths``.
    """
    neg_cases = F.col("new_cases") < 0
    neg_deaths = F.col("new_deaths") < 0
    return (
        reports.where(F.col("location").isNotNull() & (neg_cases | neg_deaths))
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n_corrections"),
            F.coalesce(F.sum(F.when(neg_cases, F.col("new_cases"))), F.lit(0)).alias("negative_cases"),
            F.coalesce(F.sum(F.when(neg_deaths, F.col("new_deaths"))), F.lit(0)).alias("negative_deaths"),
        )
    )


def report_delay():
    """Days from a row's date to the UTC calendar day it arrived (negative if earlier)."""
    return utc_day_number("reported_at") - day_number("date")


def late_reports(reports: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Reporting delay per location: rows, rows later than ``late_after_days``, largest delay.

    Returns ``location, n_rows, n_late, max_delay``.
    """
    delay = report_delay()
    return (
        reports.where(F.col("date").isNotNull() & F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(delay > late_after_days, F.lit(1))).alias("n_late"),
            F.max(delay).cast("int").alias("max_delay"),
        )
    )


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """First and last reported day per location, days reported and days missing between.

    Rows are first reduced to distinct (location, day) pairs, so the per-location step sees at
    most one row per day. Returns
    ``location, first_date, last_date, days_reported, missing_days``.
    """
    days = (
        reports.where(F.col("date").isNotNull() & F.col("location").isNotNull())
        .select("location", "date")
        .distinct()
    )
    span = F.datediff(F.col("last_date"), F.col("first_date")) + F.lit(1)
    return (
        days.groupBy("location")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days_reported"),
        )
        .withColumn("missing_days", (span - F.col("days_reported")).cast("bigint"))
    )


def spelling_variants(reports: DataFrame) -> DataFrame:
    """Location names that differ only in surrounding blanks, letter case or composition.

    Rows are counted per exact name first; only the distinct names then go through the
    Unicode normalization. Returns ``location_key, spellings, n_rows`` for keys with two or
    more spellings, spellings in ascending code-point order.
    """
    per_name = reports.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = per_name.withColumn("location_key", location_key("location"))
    return (
        keyed.groupBy("location_key")
        .agg(
            F.sort_array(F.collect_list("location")).alias("spellings"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def repeated_rows(reports: DataFrame) -> DataFrame:
    """Groups of rows equal in date, location and both counts (NULLs equal), seen twice or more.

    Returns ``date, location, new_cases, new_deaths, copies, first_reported_at,
    last_reported_at``.
    """
    return (
        reports.groupBy("date", "location", "new_cases", "new_deaths")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
        .where(F.col("copies") >= 2)
    )


def world_consistency(reports: DataFrame, world: str = "World") -> DataFrame:
    """Per day, the pre-computed ``World`` totals against the sum of every other location.

    Returns ``date, world_cases, other_cases, world_deaths, other_deaths, consistent``.
    """
    is_world = F.col("location") == world

    def part(value: str, want_world: bool):
        cond = is_world if want_world else ~is_world
        return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0))

    sums = (
        reports.where(F.col("date").isNotNull() & F.col("location").isNotNull())
        .groupBy("date")
        .agg(
            part("new_cases", True).alias("world_cases"),
            part("new_cases", False).alias("other_cases"),
            part("new_deaths", True).alias("world_deaths"),
            part("new_deaths", False).alias("other_deaths"),
        )
    )
    consistent = (F.col("world_cases") == F.col("other_cases")) & (
        F.col("world_deaths") == F.col("other_deaths")
    )
    return sums.withColumn("consistent", consistent)


def delay_histogram(reports: DataFrame) -> DataFrame:
    """How many rows arrived how many days after the day they describe.

    Rows with a date count; the delay is measured to the UTC calendar day of arrival. The
    share is over all such rows, taken from a scalar subquery over the same grouped counts.
    Returns ``delay_days, n_rows, share``.
    """
    counts = (
        reports.where(F.col("date").isNotNull())
        .groupBy(report_delay().cast("int").alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.withColumn("share", F.col("n_rows").cast("double") / total)
