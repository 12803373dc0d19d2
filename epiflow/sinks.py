"""Report and table writers that never leave earlier output half replaced.

Reports come in two layouts: ``location<TAB>value`` in one file sorted by location in ascending
byte order, and ``(location,value)`` lines, one file per partition, unordered. Numbers are
printed at full precision (Spark's cast to string), NULL as an empty value.

A report is written to a folder beside its target, which takes the target's name only when it is
complete. Earlier output keeps its files under a name of its own, ``<target>.replaced-<id>``, so a
failure at any point loses none. The single-file layout is used only for results already reduced to
one row per location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.session import cut_lineage, hadoop_files


def _replace(output: DataFrame, path: str, layout: str = "text") -> None:
    """Write to ``path``, moving earlier output aside once the new one is complete."""
    spark, run = output.sparkSession, uuid.uuid4().hex
    target = path.rstrip("/")
    output.write.format(layout).save(f"{target}.writing-{run}")
    files, place = hadoop_files(spark, target)
    moves = [(f"{target}.writing-{run}", target)]
    if files.exists(place(target)):
        moves.insert(0, (target, f"{target}.replaced-{run}"))
    for old, new in moves:
        if not files.rename(place(old), place(new)):
            raise OSError(f"could not rename {old} to {new}")


def _text(value: str):
    return F.coalesce(F.col(value).cast("string"), F.lit(""))


def tsv_lines(result: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text lines."""
    return result.select(F.concat_ws("\t", F.col(key), _text(value)).alias("value"), F.col(key).alias("_k"))


def tuple_lines(result: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` text lines."""
    line = F.concat(F.lit("("), F.col(key), F.lit(","), _text(value), F.lit(")"))
    return result.select(line.alias("value"))


def write_tsv(result: DataFrame, key: str, value: str, path: str) -> DataFrame:
    """Write one sorted tab-separated file without header; return the staged result."""
    staged = cut_lineage(result.select(key, value))
    _replace(tsv_lines(staged, key, value).repartition(1).sortWithinPartitions("_k").select("value"), path)
    return staged


def write_tuples(result: DataFrame, key: str, value: str, path: str) -> DataFrame:
    """Write ``(key,value)`` lines, one file per partition; return the staged result."""
    staged = cut_lineage(result.select(key, value))
    _replace(tuple_lines(staged, key, value), path)
    return staged


def write_table(result: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing the earlier one only once the new one is complete."""
    _replace(result, path, "parquet")


def read_tsv(spark, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read a report written by ``write_tsv`` back into typed columns; keys may hold tabs."""
    return _read(spark, path, r"(?s)\A(.*)\t([^\t]*)\z", key, value, value_type)


def read_tuples(spark, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read ``(key,value)`` lines back; keys may hold commas and parentheses."""
    return _read(spark, path, r"(?s)\A\((.*),([^,]*)\)\z", key, value, value_type)


def _read(spark, path: str, pattern: str, key: str, value: str, value_type: str) -> DataFrame:
    k, v = (F.regexp_extract("value", pattern, group) for group in (1, 2))
    return spark.read.option("lineSep", "\n").text(path).select(k.alias(key), F.nullif(v, F.lit("")).cast(value_type).alias(value))
