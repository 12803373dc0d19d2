"""Table schemas and the fixed parameters shared by every job.

Schemas are applied on read, so no job ever infers types from data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# First and last day of the reporting window used by the windowed totals, both inclusive.
COVERAGE = (dt.date(2020, 1, 1), dt.date(2020, 4, 8))

# Locations that are pre-computed aggregates or buckets rather than countries.
WORLD = "World"
AGGREGATE_LOCATIONS = (WORLD, "International")

# Header markers: a report line whose first field is exactly this is a header.
REPORT_HEADER_FIRST_FIELD = "date"
POPULATION_HEADER_FIRST_FIELD = "countriesAndTerritories"

CASE_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

REPORT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# What is stored of raw report lines; only rejected ones keep their text and have a reason.
PARSED_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

POPULATIONS = T.StructType(
    [
        T.StructField("row_pos", T.LongType()),
        T.StructField("territory", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("population_year", T.IntegerType()),
        T.StructField("population", T.LongType()),
    ]
)

POPULATION_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RANGE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("start_text", T.StringType()),
        T.StructField("end_text", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

EXTERNAL_FIGURES = T.StructType(
    [
        T.StructField("figure_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("cumulative_cases", T.LongType()),
        T.StructField("cumulative_deaths", T.LongType()),
        T.StructField("publisher", T.StringType()),
    ]
)

TABLES = {
    "case_reports": CASE_REPORTS,
    "report_lines": REPORT_LINES,
    "populations": POPULATIONS,
    "population_lines": POPULATION_LINES,
    "range_requests": RANGE_REQUESTS,
    "external_figures": EXTERNAL_FIGURES,
}

# Typed rows produced from raw report lines.
PARSED_REPORT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
)

REJECTED_REPORT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
