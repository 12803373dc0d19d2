"""Checks of delivered raw report files: which came again under another path, which were stored whole.

A file's content is its lines in ``line_no`` order. Each file is summarized by a fingerprint
(line count and two independent order-insensitive 64-bit hash combinations over
``(line_no, line)``), computed with a partial aggregate, so even a very large file is never
gathered in one task. Files with equal fingerprints are candidates; each candidate is then
checked line by line against its group's original with an equi-join on ``line_no``, so the
answer is exact and no pair other than (copy, original) is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions import whole_number
from epiflow.operators.population import share_if_small
from epiflow.schema import REPORT_HEADER_FIRST_FIELD
from epiflow.session import cut_lineage


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file, received_at, n_lines, h1, h2``."""
    return lines.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("content"), "line", "line_no", F.length("line"))).alias("h2"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file's; the earliest-received file is the original.

    Ties in arrival go to the smallest path in byte order. Returns
    ``source_file, original_file, n_lines`` for every file except the originals.

    The fingerprints (one row per file) and the candidate list (one row per suspected copy)
    are materialized once in the checkpoint folder. Only the lines of candidate files and of their originals enter the exact check,
    and the check joins on ``(file, line_no)``, so even a very large file spreads over many
    tasks.
    """
    # One row per file, used twice below: materialized once instead of scanning lines twice.
    prints = cut_lineage(file_fingerprints(lines))
    groups = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min(F.struct("received_at", "source_file")).alias("first"),
        F.count(F.lit(1)).alias("n_files"),
    ).where(F.col("n_files") >= 2)
    candidates = cut_lineage(
        prints.join(groups, ["n_lines", "h1", "h2"], "inner")
        .select("source_file", F.col("first.source_file").alias("original_file"), "n_lines")
        .where(F.col("source_file") != F.col("original_file"))
    )

    copy_lines = lines.select("source_file", "line_no", F.col("line").alias("copy_line")).join(
        share_if_small(candidates), "source_file", "inner"
    )
    originals = candidates.select(F.col("original_file").alias("source_file")).distinct()
    orig_lines = (
        lines.join(share_if_small(originals), "source_file", "left_semi")
        .select(F.col("source_file").alias("original_file"), "line_no", F.col("line").alias("orig_line"))
    )
    differs = F.col("orig_line").isNull() | (F.col("orig_line") != F.col("copy_line"))
    checked = (
        copy_lines.join(orig_lines, ["original_file", "line_no"], "left_outer")
        .groupBy("source_file", "original_file", "n_lines")
        .agg(F.count(F.when(differs, F.lit(1))).alias("n_diff"))
    )
    return checked.where(F.col("n_diff") == 0).select("source_file", "original_file", "n_lines")


def ingestion_audit(lines: DataFrame, typed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Balance every delivered file against the rows that ingestion stored from it.

    ``lines`` are the raw lines; ``typed`` and ``quarantine`` are the stored tables (see
    ``sources.lines.write_parsed_lines``). Blank, header and other lines are counted here anew, and
    the cases are added up from the text. A file is balanced when every line is accounted for and
    both sums of cases agree. Each side is added up per file in its tasks before the shuffle, so a
    very large file is no burden. Returns ``source_file, n_lines, n_blank, n_headers, n_typed,
    n_rejected, raw_cases, stored_cases, balanced``.
    """
    header = F.substring_index("line", ",", 1) == REPORT_HEADER_FIRST_FIELD
    cases = whole_number(F.get(F.split("line", ",", 4), F.lit(2)))
    figures = {
        "n_lines": (lines, F.lit(1)),
        "n_blank": (lines, F.when(F.col("line") == "", 1)),
        "n_headers": (lines, F.when(header, 1)),
        "n_typed": (typed, F.lit(1)),
        "n_rejected": (quarantine, F.lit(1)),
        "raw_cases": (lines, F.when(~header, cases)),
        "stored_cases": (typed, F.col("new_cases")),
    }

    def part(table: DataFrame) -> DataFrame:
        own = [(value if source is table else F.lit(None)).cast("bigint").alias(name) for name, (source, value) in figures.items()]
        return table.select("source_file", *own)

    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in figures]
    balanced = (F.col("n_lines") == F.col("n_blank") + F.col("n_headers") + F.col("n_typed")) & (
        F.col("raw_cases") == F.col("stored_cases")
    )
    parts = part(lines).unionByName(part(typed)).unionByName(part(quarantine))
    return parts.groupBy("source_file").agg(*sums).withColumn("balanced", balanced)
