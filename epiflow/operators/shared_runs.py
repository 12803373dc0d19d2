"""Raw report files that repeat a stretch of another file without being equal to it.

Every run of ``RUN_LINES`` successive lines gets a fingerprint, and an equi-join brings equal ones of
different files together. Of a longer common run only the first and the last fingerprint are kept;
both have the same offset between the files, and their distance gives its length. Fingerprints are
as long as the shortest run that counts, so files that share less never meet. Files with
equal content are compared once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.operators.population import share_if_small
from epiflow.session import cut_lineage

RUN_LINES = 10


def _hashed_lines(lines: DataFrame) -> DataFrame:
    """``source_file, place, hash``: each file's lines numbered from 1 without gaps or copies."""
    in_file = Window.partitionBy("source_file").orderBy("line_no")
    return (
        lines.select("source_file", "line_no", F.xxhash64("line").alias("hash"))
        .withColumn("before", F.lag("line_no").over(in_file))
        .where(~F.col("line_no").eqNullSafe(F.col("before")))
        .select("source_file", F.row_number().over(in_file).alias("place"), "hash")
    )


def _contents(lines: DataFrame) -> DataFrame:
    """``source_file, content``: the smallest path of the files with the same lines."""
    prints = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(F.xxhash64("place", "hash")).alias("h1"), F.bit_xor(F.xxhash64("hash", F.lit("content"), "place")).alias("h2")
    )
    same = prints.groupBy("n_lines", "h1", "h2").agg(F.min("source_file").alias("content"))
    return prints.join(same, ["n_lines", "h1", "h2"]).select("source_file", "content")


def shared_runs(lines: DataFrame) -> DataFrame:
    """Pairs of different files with ``RUN_LINES`` or more successive lines in common.

    A file's content is its lines in ``line_no`` order, headers and blank lines included; repeated
    ``(source_file, line_no)`` rows count once. The run may stand anywhere in either file. Returns
    ``file_a, file_b, longest_run``, the smaller path first. Files with equal content are no pair.
    """
    hashed = cut_lineage(_hashed_lines(lines))
    contents = cut_lineage(_contents(hashed))
    distinct_files = share_if_small(contents.where(F.col("source_file") == F.col("content")).select("source_file"))
    in_file = Window.partitionBy("source_file").orderBy("place")
    run = F.collect_list("hash").over(in_file.rowsBetween(0, RUN_LINES - 1))
    prints = (
        hashed.join(distinct_files, "source_file", "left_semi")
        .select("source_file", "place", run.alias("run"), F.lag("hash").over(in_file).alias("before"), F.lead("hash", RUN_LINES).over(in_file).alias("after"))
        .where(F.size("run") == RUN_LINES)
        .select("source_file", "place", F.xxhash64("run").alias("h1"), F.xxhash64(F.lit("run"), "run").alias("h2"), "before", "after")
    )
    a, b = prints.alias("a"), prints.alias("b")
    # At either end of a common run the next lines differ, or one of the files ends.
    starts, ends = (F.coalesce(F.col(f"a.{side}") != F.col(f"b.{side}"), F.lit(True)) for side in ("before", "after"))
    same = (F.col("a.h1") == F.col("b.h1")) & (F.col("a.h2") == F.col("b.h2")) & (F.col("a.source_file") < F.col("b.source_file"))
    edges = a.join(b, same & (starts | ends)).select(
        F.col("a.source_file").alias("a"), F.col("b.source_file").alias("b"), F.col("a.place").alias("place"),
        (F.col("b.place") - F.col("a.place")).alias("offset"), starts.alias("starts"), ends.alias("ends"),
    )
    along = Window.partitionBy("a", "b", "offset").orderBy("place")
    last = F.when(F.col("ends"), F.col("place")).otherwise(F.lead("place").over(along))
    longest = (
        edges.select("a", "b", "starts", (last - F.col("place") + RUN_LINES).cast("bigint").alias("n_lines"))
        .where("starts")
        .groupBy("a", "b")
        .agg(F.max("n_lines").alias("longest_run"))
    )
    of_a, of_b = (contents.select(F.col("content").alias(side), F.col("source_file").alias(f"file_{side}")) for side in "ab")
    return longest.join(of_a, "a").join(of_b, "b").select(
        F.least("file_a", "file_b").alias("file_a"), F.greatest("file_a", "file_b").alias("file_b"), "longest_run"
    )
