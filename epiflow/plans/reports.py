"""Report jobs over the raw CSV feeds: compute from text lines, then write a text report.

These are the batch jobs an operator runs with ``python -m epiflow``. Each reads raw report
lines (and the raw population listing where needed), applies positional parsing with per-job
line rules, aggregates per location, and writes the report. Malformed lines are skipped,
never fatal. The rules differ per report on purpose, matching what each report reads:

* totals of cases need exactly four fields, a strict in-window date and whole-number cases;
* deaths in a range need at least four fields, a strict in-range date and whole-number deaths;
* cases per million need at least three fields and whole-number cases, and never read the date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.population import per_million, share_if_small, summed_row_rates
from epiflow.operators.ranges import validate_range
from epiflow.schema import AGGREGATE_LOCATIONS, COVERAGE
from epiflow.sinks import write_tsv, write_tuples
from epiflow.sources.lines import parse_population_lines, report_fields


def total_cases_from_lines(
    lines: DataFrame,
    include_aggregates: bool = False,
    coverage: tuple[dt.date, dt.date] = COVERAGE,
) -> DataFrame:
    """Total cases per location in the coverage window from raw report lines.

    A line counts with exactly 4 fields, a real day yyyy-MM-dd inside the window, and a
    whole-number third field; without ``include_aggregates``, World and International lines
    are left out. Returns ``location, total_cases``.
    """
    cond = (
        (F.col("n_fields") == 4)
        & F.col("date").between(F.lit(coverage[0]), F.lit(coverage[1]))
        & F.col("new_cases").isNotNull()
    )
    if not include_aggregates:
        cond = cond & ~F.col("location").isin(*AGGREGATE_LOCATIONS)
    return (
        report_fields(lines)
        .where(cond)
        .groupBy("location")
        .agg(F.sum("new_cases").alias("total_cases"))
    )


def deaths_between_from_lines(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Total deaths per location between two validated days from raw report lines.

    A line counts with at least 4 fields, a real day in ``first..last`` and a whole-number
    fourth field. Returns ``location, total_deaths``.
    """
    cond = (
        (F.col("n_fields") >= 4)
        & F.col("date").between(F.lit(first), F.lit(last))
        & F.col("new_deaths").isNotNull()
    )
    return (
        report_fields(lines)
        .where(cond)
        .groupBy("location")
        .agg(F.sum("new_deaths").alias("total_deaths"))
    )


def _counted_cases(lines: DataFrame) -> DataFrame:
    """Lines with at least 3 fields and whole-number cases; the date is not read."""
    return (
        report_fields(lines)
        .where((F.col("n_fields") >= 3) & F.col("new_cases").isNotNull())
        .select("location", F.col("new_cases").alias("cases"))
    )


def cases_per_million_from_lines(
    lines: DataFrame, population_lines: DataFrame, quotes: bool = True
) -> DataFrame:
    """Cases per million from raw lines: sum each location's cases, then divide.

    The date is not read. The population comes from the raw listing (see
    ``parse_population_lines``; ``quotes=False`` splits it at every comma). Returns
    ``location, cases_per_million``.
    """
    totals = _counted_cases(lines).groupBy("location").agg(F.sum("cases").alias("total"))
    lookup = share_if_small(parse_population_lines(population_lines, quotes).select("location", "population"))
    return totals.join(lookup, "location", "inner").select(
        "location", per_million(F.col("total"), F.col("population")).alias("cases_per_million")
    )


def cases_per_million_row_rates_from_lines(
    lines: DataFrame, population_lines: DataFrame, quotes: bool = True
) -> DataFrame:
    """Cases per million from raw lines, per line: each line's cases over the population, summed.

    Returns ``location, cases_per_million``.
    """
    return summed_row_rates(_counted_cases(lines), parse_population_lines(population_lines, quotes), "cases")


def total_cases_without_resent(
    lines: DataFrame,
    resent: DataFrame,
    include_aggregates: bool = True,
    coverage: tuple[dt.date, dt.date] = COVERAGE,
) -> DataFrame:
    """Windowed case totals from raw lines, each re-delivered file counted once.

    ``lines`` has ``source_file`` and ``line``; ``resent`` lists the copies
    (``source_file`` column, see ``operators.files.resent_files``), whose lines are left out
    with an anti join on the file path. Returns ``location, total_cases``.
    """
    kept = lines.join(share_if_small(resent.select("source_file")), "source_file", "left_anti")
    return total_cases_from_lines(kept, include_aggregates, coverage)


def total_cases_report(
    lines: DataFrame,
    out_path: str,
    include_aggregates: bool = False,
    coverage: tuple[dt.date, dt.date] = COVERAGE,
) -> DataFrame:
    """Write total cases per location as one sorted tab-separated file; return the result."""
    return write_tsv(
        total_cases_from_lines(lines, include_aggregates, coverage), "location", "total_cases", out_path
    )


def deaths_in_range_report(
    lines: DataFrame,
    start: str,
    end: str,
    out_path: str,
    coverage: tuple[dt.date, dt.date] = COVERAGE,
) -> DataFrame:
    """Validate the range, then write ``(location,total_deaths)`` lines; return the result.

    A rejected range raises ``RangeError`` before anything is read or written, so earlier
    output stays as it was.
    """
    first, last = validate_range(start, end, coverage)
    return write_tuples(deaths_between_from_lines(lines, first, last), "location", "total_deaths", out_path)


def cases_per_million_report(
    lines: DataFrame, population_lines: DataFrame, out_path: str, quotes: bool = True
) -> DataFrame:
    """Write cases per million as one sorted tab-separated file; return the result."""
    return write_tsv(
        cases_per_million_from_lines(lines, population_lines, quotes), "location", "cases_per_million", out_path
    )


def cases_per_million_row_rates_report(
    lines: DataFrame, population_lines: DataFrame, out_path: str, quotes: bool = True
) -> DataFrame:
    """Write per-line cases per million as ``(location,value)`` lines; return the result."""
    return write_tuples(
        cases_per_million_row_rates_from_lines(lines, population_lines, quotes),
        "location",
        "cases_per_million",
        out_path,
    )
