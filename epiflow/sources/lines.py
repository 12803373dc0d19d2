"""Ingest of raw CSV text: report files and the population listing.

Raw lines are parsed positionally with the expressions in ``epiflow.functions``; there is no
header interpretation and no schema inference. A header is recognised wherever it recurs by
its first field, and malformed lines become NULL fields or quarantine rows, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.functions import (
    comma_fields,
    evaluated_once,
    field,
    field_count,
    quoted_csv_fields,
    strict_day,
    whole_number,
)
from epiflow.operators.population import share_if_small
from epiflow.schema import PARSED_LINES, POPULATION_HEADER_FIRST_FIELD, REPORT_HEADER_FIRST_FIELD
from epiflow.session import cut_lineage


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file, or of every file under a folder (searched recursively), with
    where each line came from.

    Works with any Hadoop file system URI. Returns ``source_file, line_no, line`` where
    ``line_no`` orders the lines of the input as they stand in their files: a struct of the
    file path, the start of the file split and an id that grows along each split. It is
    not a line count, but later lines always compare greater, which is what "later lines
    supersede earlier ones" needs.
    """
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    scan = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"), position.alias("line_no"), F.col("value").alias("line")
    )
    return spread_for_parsing(scan)


def read_report_file_lines(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw report files under a folder (searched recursively), one row per line, with the
    position each line was read from: ``source_file, block, row_id, line, received_at``.

    ``block`` is the start of the file split the line was read from and ``row_id`` grows
    along each split; ``number_lines`` turns these into exact line numbers. ``received_at``
    is the file's modification time, its arrival. With ``stream`` the folder is read as a
    stream of arriving files, oldest first, at most ``max_files_per_trigger`` per batch; a
    batch always holds whole files. A stream carries no ``row_id`` (Spark gives none to
    streaming rows); ``number_lines`` adds it to each micro-batch, which is a static frame.
    """
    if stream:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = reader.text(path, recursiveFileLookup=True)
    else:
        files = spark.read.text(path, recursiveFileLookup=True)
    columns = [
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    ]
    if not stream:
        columns.insert(2, F.monotonically_increasing_id().alias("row_id"))
    return files.select(*columns)


def number_lines(positioned: DataFrame) -> DataFrame:
    """Exact 1-based line numbers for lines read by ``read_report_file_lines``.

    Lines of a file split are read in order and get consecutive row ids, so a line's number
    is the count of lines in the file's earlier splits plus its offset inside its split. The
    per-split counts are one small row per split; their running sum per file is a window over
    those rows only. No file is ever held whole. Without a ``row_id`` column (a streaming
    micro-batch), one is added here, straight on the batch as it was read. Returns
    ``source_file, line_no, line, received_at``.
    """
    if "row_id" not in positioned.columns:
        positioned = positioned.withColumn("row_id", F.monotonically_increasing_id())
    splits = positioned.groupBy("source_file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")
    )
    w = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split, materialized once so the lines are scanned only twice in all.
    offsets = cut_lineage(
        splits.select(
            "source_file", "block", "first_row", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before")
        )
    )
    numbered = positioned.join(share_if_small(offsets), ["source_file", "block"], "inner")
    line_no = F.col("before") + (F.col("row_id") - F.col("first_row")) + F.lit(1)
    return numbered.select("source_file", line_no.cast("bigint").alias("line_no"), "line", "received_at")


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw report files under a folder as ``source_file, line_no, line, received_at``, with
    exact 1-based line numbers (see ``number_lines``)."""
    return number_lines(read_report_file_lines(spark, path))


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread freshly read raw lines over every core before CPU-bound parsing, when the scan
    yields fewer partitions than the session has cores (a single unsplittable file, say).

    Apply it directly to a file scan: the partition count of a scan is known without running
    anything. A large input already split into many partitions is returned as it is, so at
    scale no shuffle is added. Rows are dealt out in turn, so many equal lines don't meet in one
    task.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def report_fields(lines: DataFrame) -> DataFrame:
    """Data lines of raw report files with their fields parsed once.

    Blank lines and header lines (first field exactly ``date``) are dropped. Each remaining
    line keeps its columns and gains ``n_fields`` (fields after a comma split with trailing
    empty fields dropped), ``date`` (field 1 when a real day written yyyy-MM-dd),
    ``location`` (field 2 as is), ``new_cases`` and ``new_deaths`` (fields 3 and 4 when
    64-bit whole numbers); a value that does not parse is NULL.

    The split and the typed values are produced by generators, so each is computed once
    per line however many filters and aggregations read it afterwards.
    """
    split = lines.where(F.col("line") != "").select("*", evaluated_once(fields=comma_fields("line")))
    data = split.where(F.coalesce(F.get("fields", 0) != REPORT_HEADER_FIRST_FIELD, F.lit(True)))
    f = F.col("fields")
    typed = data.select(
        "*",
        evaluated_once(
            n_fields=field_count(f).cast("int"),
            date=strict_day(field(f, 1)),
            location=field(f, 2),
            new_cases=whole_number(field(f, 3)),
            new_deaths=whole_number(field(f, 4)),
        ),
    )
    return typed.drop("fields")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from raw report lines, one per data line, keeping position and field count.

    ``date`` is field 1 when it is a real day written yyyy-MM-dd; ``location`` is field 2 as
    is; ``new_cases``/``new_deaths`` are fields 3 and 4 when whole numbers. Anything else is
    NULL. Nothing is trimmed, re-cased or deduplicated; re-sent files give their own rows.
    """
    return report_fields(lines).select(
        "source_file", "line_no", "date", "location", "new_cases", "new_deaths", "n_fields"
    )


def rejection_reason() -> Column:
    """The first failed check of a parsed report line, or NULL when it passes all of them."""
    return (
        F.when(F.col("n_fields") != 4, F.lit("field_count"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("new_cases").isNull(), F.lit("bad_cases"))
        .when(F.col("new_deaths").isNull(), F.lit("bad_deaths"))
    )


def rejected_report_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of data lines that some report job would skip, with the first reason.

    Checks in order: exactly 4 fields, a strict date, whole-number cases, whole-number deaths.
    """
    return (
        report_fields(lines)
        .select("source_file", "line_no", "line", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def write_parsed_lines(lines: DataFrame, path: str) -> None:
    """Parse raw lines once and write typed rows and quarantine as one table.

    The table is partitioned by ``outcome``, ``accepted`` or ``rejected``. Only rejected rows keep
    their line. Read it with ``stored_rows`` and ``stored_rejects``.
    """
    parsed = report_fields(lines).select("*", evaluated_once(reason=rejection_reason()))
    rejected = F.col("reason").isNotNull()
    outcome = F.when(rejected, "rejected").otherwise("accepted")
    rows = parsed.withColumn("line", F.when(rejected, F.col("line"))).withColumn("outcome", outcome)
    rows.select(*PARSED_LINES.names).write.partitionBy("outcome").parquet(path)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every typed row of a table that ``write_parsed_lines`` wrote (see ``parse_report_lines``)."""
    stored = spark.read.schema(PARSED_LINES).parquet(path)
    return stored.select("source_file", "line_no", "date", "location", "new_cases", "new_deaths", "n_fields")


def stored_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of such a table (see ``rejected_report_lines``); accepted rows are not read."""
    stored = spark.read.schema(PARSED_LINES).parquet(path).where(F.col("outcome") == "rejected")
    return stored.select("source_file", "line_no", "line", "reason")


def population_line_fields(lines: DataFrame, quotes: bool = True) -> DataFrame:
    """Population lines that yield a usable population: ``location, population, line_no``.

    With ``quotes`` (the default) a line is read as CSV with double-quote quoting, so a
    quoted display name may hold a comma. With ``quotes=False`` it is split at every comma,
    trailing empty fields dropped (the compatibility mode of older reports): such a name then
    gives six fields and the line is lost. Either way blank and header lines are skipped, and a line is kept
    only with exactly five fields and a whole-number fifth field.
    """
    split = quoted_csv_fields("line", 5) if quotes else comma_fields("line")
    parsed = lines.where(F.col("line") != "").select(
        "line_no", split.alias("fields")
    )
    f = F.col("fields")
    return (
        parsed.where(F.coalesce(field(f, 1) != POPULATION_HEADER_FIRST_FIELD, F.lit(True)))
        .where(F.size(f) == 5)
        .select(
            field(f, 2).alias("location"),
            whole_number(field(f, 5)).alias("population"),
            "line_no",
        )
        .where(F.col("population").isNotNull())
    )


def parse_population_lines(lines: DataFrame, quotes: bool = True) -> DataFrame:
    """One population per location from a raw listing; later lines supersede earlier ones.

    Returns ``location, population, line_no`` where ``line_no`` is the winning line's.
    A zero population is kept as 0.
    """
    latest = F.max_by(F.struct("population", "line_no"), "line_no")
    return (
        population_line_fields(lines, quotes)
        .groupBy("location")
        .agg(latest.alias("w"))
        .select("location", "w.population", "w.line_no")
    )
