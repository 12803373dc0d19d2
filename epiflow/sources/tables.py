"""Readers for the typed Parquet tables.

Each table is read with its fixed schema, so filters and column selections reach the Parquet
scan (pushed filters, pruned read schema) and nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.schema import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder holding ``<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "populations")


def population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "population_lines")


def range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_requests")


def external_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "external_figures")
