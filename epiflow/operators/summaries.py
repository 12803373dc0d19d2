"""Stored daily summaries that answer questions about any range of days without the reports.

A day's summary holds two mergeable sketches: a theta sketch of its locations and a KLL sketch of its
case counts. Their size is bounded however many reports a day has, and a range is the merger of its
days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.population import share_if_small

# Up to 2 ** 14 locations are counted exactly, more with a standard error of 0.8 %.
THETA_LOG_ENTRIES = 14
# Ranks of quantiles are off by 0.4 % of the rows at most, with 99 % confidence.
KLL_K = 800


def daily_summaries(reports: DataFrame) -> DataFrame:
    """One row per day with usable reports: ``date, locations, cases``, the latter two being sketches."""
    usable = reports.where(F.col("date").isNotNull() & F.col("location").isNotNull() & F.col("new_cases").isNotNull())
    return usable.groupBy("date").agg(
        F.theta_sketch_agg("location", THETA_LOG_ENTRIES).alias("locations"), F.kll_sketch_agg_bigint("new_cases", KLL_K).alias("cases")
    )


def summarized_ranges(ranges: DataFrame, summaries: DataFrame) -> DataFrame:
    """Number of locations and typical case counts of each range of days.

    ``ranges`` has ``request_id, start_date, end_date``, both days included. Returns ``request_id,
    locations_estimate, median_cases, p90_cases`` for ranges with any reports. Quantiles are counts
    that occur in the range.
    """
    days = ranges.select("request_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    merged = summaries.join(share_if_small(days), "date").groupBy("request_id").agg(
        F.theta_union_agg("locations", THETA_LOG_ENTRIES).alias("locations"), F.kll_merge_agg_bigint("cases", KLL_K).alias("cases")
    )
    return merged.select(
        "request_id",
        F.theta_sketch_estimate("locations").cast("double").alias("locations_estimate"),
        F.kll_sketch_get_quantile_bigint("cases", F.lit(0.5)).alias("median_cases"),
        F.kll_sketch_get_quantile_bigint("cases", F.lit(0.9)).alias("p90_cases"),
    )
