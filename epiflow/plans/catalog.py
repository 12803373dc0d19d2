"""Every named job as a function of a Spark session and the folder holding the tables.

Each function reads the tables it needs from ``tables_dir`` (``<name>.parquet`` files),
builds the plan from the operators and returns the result DataFrame. Jobs that also write
tables or text reports put them in a fresh folder under the session's shared work folder and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epiflow import sinks
from epiflow.operators import (
    approx,
    arrivals,
    files,
    levels,
    names,
    population,
    quality,
    ranges,
    reconcile,
    segments,
    series,
    summaries,
    totals,
)
from epiflow.plans import reports
from epiflow.session import fresh_dir
from epiflow.sources import lines as raw
from epiflow.sources import tables

# Day range used by the fixed deaths-in-range jobs.
DEFAULT_DEATHS_RANGE = ("2020-03-01", "2020-03-31")
# Last day whose reports the forecast may use.
FORECAST_CUTOFF = dt.date(2020, 12, 17)
# Month ends for which recent days are estimated.
NOWCAST_DAYS = tuple(dt.date(2020, month + 1, 1) - dt.timedelta(days=1) for month in range(3, 12))


# Totals over the typed report table.


def total_cases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cases per location in the coverage window, without World and International."""
    return totals.total_cases(tables.case_reports(spark, tables_dir), include_aggregates=False)


def total_cases_all_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cases per location in the coverage window, World and International kept."""
    return totals.total_cases(tables.case_reports(spark, tables_dir), include_aggregates=True)


def deaths_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per location for the default validated range."""
    start, end = DEFAULT_DEATHS_RANGE
    return ranges.deaths_in_range(tables.case_reports(spark, tables_dir), start, end)


def daily_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily count of cases and deaths per location and day."""
    return totals.daily_counts(tables.case_reports(spark, tables_dir))


def cumulative_cases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of cases and deaths per location, day by day."""
    return totals.cumulative_counts(totals.daily_counts(tables.case_reports(spark, tables_dir)))


def seven_day_average_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily new cases per location."""
    return totals.moving_average_cases(totals.daily_counts(tables.case_reports(spark, tables_dir)), 7)


def doubling_time_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the seven-day average of cases took to double, per location and reported day."""
    daily = totals.daily_counts(tables.case_reports(spark, tables_dir))
    return totals.doubling_days(totals.moving_average_cases(daily, 7))


def weekly_totals_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals per location, weeks starting on Monday."""
    return totals.weekly_totals(tables.case_reports(spark, tables_dir))


def weekly_growth_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week growth of cases per location."""
    return totals.weekly_growth(totals.weekly_totals(tables.case_reports(spark, tables_dir)))


def first_case_date_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day with a positive case count per location."""
    return totals.first_case_dates(tables.case_reports(spark, tables_dir))


def peak_day_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day with the most new cases per location."""
    return totals.peak_days(totals.daily_counts(tables.case_reports(spark, tables_dir)))


def case_fatality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths over cases per location in the coverage window."""
    return totals.case_fatality(tables.case_reports(spark, tables_dir))


# Population lookup and rates.


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.population_lookup(tables.populations(spark, tables_dir))


def population_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One population per location, the latest listed row winning."""
    return _lookup(spark, tables_dir)


def population_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations listed more than once and whether their populations disagree."""
    return population.key_conflicts(tables.populations(spark, tables_dir))


def population_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting locations without a population, and population rows without reports."""
    return population.population_match(
        tables.case_reports(spark, tables_dir), tables.populations(spark, tables_dir)
    )


def cases_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per million per location over all dates, sum then divide."""
    return population.cases_per_million(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))


def cases_per_million_row_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per million per location, each row divided then summed."""
    return population.cases_per_million_row_rates(
        tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir)
    )


def cases_per_million_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per million limited to the coverage window."""
    windowed = totals.total_cases(tables.case_reports(spark, tables_dir), include_aggregates=True)
    return population.rate_per_million(windowed, _lookup(spark, tables_dir), "total_cases", "cases_per_million")


def cases_per_million_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per million per location."""
    daily = totals.daily_counts(tables.case_reports(spark, tables_dir))
    return population.daily_rate_per_million(daily, _lookup(spark, tables_dir))


def cumulative_cases_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative cases per million per location and day."""
    daily = totals.daily_counts(tables.case_reports(spark, tables_dir))
    return population.cumulative_rate_per_million(totals.cumulative_counts(daily), _lookup(spark, tables_dir))


def deaths_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per million per location over all dates."""
    return population.deaths_per_million(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))


def continent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, population and cases per million per continent."""
    return population.continent_totals(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))


def totals_at_every_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and their rates for every location, continent and the world, by week and overall."""
    return levels.totals_at_every_level(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))


def top_locations_by_cases_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the highest cases per million."""
    return population.top_by_rate(cases_per_million(spark, tables_dir), "cases_per_million", 10)


def reconcile_rate_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum-then-divide against divide-then-sum cases per million, for every location."""
    left = cases_per_million(spark, tables_dir).withColumnRenamed("cases_per_million", "per_total")
    right = cases_per_million_row_rates(spark, tables_dir).withColumnRenamed("cases_per_million", "per_row")
    return reconcile.reconcile(left, right, "location", "per_total", "per_row", rel_tol=1e-9)


def reconcile_published_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published cumulative cases against cumulative cases from the reports."""
    return reconcile.published_vs_computed(
        tables.external_figures(spark, tables_dir), tables.case_reports(spark, tables_dir), rel_tol=0.05
    )


def reconcile_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed case totals of the typed report table against those of the raw report files."""
    typed = totals.total_cases(tables.case_reports(spark, tables_dir), include_aggregates=True)
    from_lines = reports.total_cases_from_lines(_lines(spark, tables_dir), include_aggregates=True)
    return reconcile.reconcile(
        typed.withColumnRenamed("total_cases", "typed_cases"),
        from_lines.withColumnRenamed("total_cases", "raw_cases"),
        "location",
        "typed_cases",
        "raw_cases",
        rel_tol=0.05,
    )


def cases_known_at_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each published figure, our cases known by its day and those that arrived later."""
    return arrivals.known_cases(tables.external_figures(spark, tables_dir), tables.case_reports(spark, tables_dir))


def suggest_population_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar populated name for each reporting location without a population."""
    return names.suggested_names(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))


# Gap-free series.


def harmonized_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-free series per location, spellings merged, written as a table and read back."""
    out = fresh_dir(spark, "harmonized_daily_series")
    result = series.harmonized_series(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))
    sinks.write_table(result, out)
    return spark.read.parquet(out)


def high_incidence_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbreak waves: periods with at least 50 weekly cases per 100,000 inhabitants."""
    return series.high_incidence(tables.case_reports(spark, tables_dir), _lookup(spark, tables_dir))


def forecast_cases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily new cases per location for the two weeks after the cut-off day."""
    return series.forecast_cases(tables.case_reports(spark, tables_dir), FORECAST_CUTOFF)


def nowcast_recent_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and expected cases of the two weeks before each month end, March to November."""
    return arrivals.nowcast(tables.case_reports(spark, tables_dir), NOWCAST_DAYS)


def turning_points_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of steady daily counts that best describe each location's series."""
    return segments.steady_stretches(totals.daily_counts(tables.case_reports(spark, tables_dir)))


# Data quality.


def implausible_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with over 100 times the location's usual cases around that day."""
    return series.implausible_counts(tables.case_reports(spark, tables_dir))


def validate_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean rows and a quarantine with reasons; return the quarantine."""
    clean, quarantine = quality.split_valid(tables.case_reports(spark, tables_dir))
    out = fresh_dir(spark, "validate_case_reports")
    clean.write.parquet(f"{out}/clean")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def negative_corrections_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downward corrections per location."""
    return quality.negative_corrections(tables.case_reports(spark, tables_dir))


def late_reports_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per location that arrived more than two weeks after their day."""
    return quality.late_reports(tables.case_reports(spark, tables_dir), late_after_days=14)


def reporting_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per number of days between a report's day and its arrival."""
    return quality.delay_histogram(tables.case_reports(spark, tables_dir))


def reporting_gaps_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reported day and missing days per location."""
    return quality.reporting_gaps(tables.case_reports(spark, tables_dir))


def location_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in blanks, case or Unicode composition."""
    return quality.spelling_variants(tables.case_reports(spark, tables_dir))


def repeated_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating the same day, location and counts."""
    return quality.repeated_rows(tables.case_reports(spark, tables_dir))


def world_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, World rows against the sum of all other locations."""
    return quality.world_consistency(tables.case_reports(spark, tables_dir))


def resent_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw report files delivered again with identical content."""
    return files.resent_files(tables.report_lines(spark, tables_dir))


# Range requests.


def range_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every stored range request."""
    return ranges.request_status(tables.range_requests(spark, tables_dir))


def deaths_for_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per location for every valid stored request; rejected ones are written beside."""
    answers, rejected = ranges.deaths_for_requests(
        tables.range_requests(spark, tables_dir), tables.case_reports(spark, tables_dir)
    )
    out = fresh_dir(spark, "deaths_for_range_requests")
    rejected.write.parquet(f"{out}/rejected")
    answers.write.parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def range_request_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations and typical case counts of every valid request, from summaries stored per day."""
    out = fresh_dir(spark, "range_request_summaries")
    summaries.daily_summaries(tables.case_reports(spark, tables_dir)).write.parquet(out)
    valid = range_request_validation(spark, tables_dir).where("status = 'ok'")
    return summaries.summarized_ranges(valid, spark.read.parquet(out))


# Approximate dashboard figures.


def approx_distinct_locations_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting locations per day."""
    return approx.distinct_locations_by_date(tables.case_reports(spark, tables_dir))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of cases per million across locations."""
    return approx.rate_quantiles(cases_per_million(spark, tables_dir), "cases_per_million")


def approx_top_locations_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding at least one percent of all positive cases."""
    return approx.heavy_hitters(tables.case_reports(spark, tables_dir), min_share=0.01)


# Raw feeds: ingest.


def parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows from the raw report lines, written beside their quarantine."""
    out = fresh_dir(spark, "parse_report_lines")
    lines = raw.spread_for_parsing(tables.report_lines(spark, tables_dir).select("source_file", "line_no", "line"))
    raw.write_parsed_lines(lines, out)
    return raw.stored_rows(spark, out)


def rejected_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of raw report lines with the first failed check, written beside the typed rows."""
    out = fresh_dir(spark, "rejected_report_lines")
    lines = raw.spread_for_parsing(tables.report_lines(spark, tables_dir).select("source_file", "line_no", "line"))
    raw.write_parsed_lines(lines, out)
    return raw.stored_rejects(spark, out)


def audit_ingested_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw report file balanced against the typed and quarantined rows stored from it."""
    out = fresh_dir(spark, "audit_ingested_files")
    lines = raw.spread_for_parsing(tables.report_lines(spark, tables_dir).select("source_file", "line_no", "line"))
    raw.write_parsed_lines(lines, out)
    return files.ingestion_audit(lines, raw.stored_rows(spark, out), raw.stored_rejects(spark, out))


def parse_population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One population per location from the raw population listing."""
    return raw.parse_population_lines(tables.population_lines(spark, tables_dir), quotes=True)


# Raw feeds: text reports.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Only the text is read; it is spread over the cores after the projection.
    return raw.spread_for_parsing(tables.report_lines(spark, tables_dir).select("line"))


def total_cases_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted TSV of windowed case totals without World and International, read back."""
    out = fresh_dir(spark, "total_cases_report")
    reports.total_cases_report(_lines(spark, tables_dir), out, include_aggregates=False)
    return sinks.read_tsv(spark, out, "location", "total_cases", "bigint")


def total_cases_report_all_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted TSV of windowed case totals for every location, read back."""
    out = fresh_dir(spark, "total_cases_report_all_locations")
    reports.total_cases_report(_lines(spark, tables_dir), out, include_aggregates=True)
    return sinks.read_tsv(spark, out, "location", "total_cases", "bigint")


def deaths_in_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(location,total_deaths)`` lines for the default range, read back."""
    start, end = DEFAULT_DEATHS_RANGE
    out = fresh_dir(spark, "deaths_in_range_report")
    reports.deaths_in_range_report(_lines(spark, tables_dir), start, end, out)
    return sinks.read_tuples(spark, out, "location", "total_deaths", "bigint")


def total_cases_without_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed case totals from the raw lines with each re-delivered file counted once."""
    lines = tables.report_lines(spark, tables_dir)
    resent = files.resent_files(lines)
    return reports.total_cases_without_resent(
        raw.spread_for_parsing(lines.select("source_file", "line")), resent
    )


def cases_per_million_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted TSV of cases per million from the raw feeds, read back."""
    out = fresh_dir(spark, "cases_per_million_report")
    reports.cases_per_million_report(
        _lines(spark, tables_dir), tables.population_lines(spark, tables_dir), out, quotes=True
    )
    return sinks.read_tsv(spark, out, "location", "cases_per_million", "double")


def cases_per_million_report_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted TSV of cases per million with the listing split at every comma, read back."""
    out = fresh_dir(spark, "cases_per_million_report_unquoted")
    reports.cases_per_million_report(
        _lines(spark, tables_dir), tables.population_lines(spark, tables_dir), out, quotes=False
    )
    return sinks.read_tsv(spark, out, "location", "cases_per_million", "double")


def cases_per_million_row_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(location,value)`` lines of per-line cases per million, read back."""
    out = fresh_dir(spark, "cases_per_million_row_rates_report")
    reports.cases_per_million_row_rates_report(
        _lines(spark, tables_dir), tables.population_lines(spark, tables_dir), out, quotes=True
    )
    return sinks.read_tuples(spark, out, "location", "cases_per_million", "double")
