"""Text report writers: layout, ordering, round trips and replacement of earlier output.

Location names and values are made up for the test.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from epiflow import sinks
from epiflow.operators.ranges import RangeError
from epiflow.plans import reports


def part_files(path: str) -> list[str]:
    return sorted(f for f in glob.glob(f"{path}/part-*") if not f.endswith(".crc"))


def read_text(path: str) -> list[str]:
    out = []
    for f in part_files(path):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_tsv_is_one_file_in_byte_order(spark, scratch):
    keys = ["b", "B", "a", "Ä", "A b", "Z", "Åland", "Isle (North)"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "location string, total_cases bigint").repartition(4)
    out = f"{scratch}/tsv"
    sinks.write_tsv(df, "location", "total_cases", out)
    assert len(part_files(out)) == 1
    lines = read_text(out)
    written_keys = [line.split("\t")[0] for line in lines]
    assert written_keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert lines[0] == "A b\t4"


def test_tsv_prints_doubles_at_full_precision_and_null_as_empty(spark, scratch):
    df = spark.createDataFrame(
        [("x", 1 / 3), ("y", None), ("z", 1.5e-7)], "location string, cases_per_million double"
    )
    out = f"{scratch}/tsv"
    sinks.write_tsv(df, "location", "cases_per_million", out)
    assert read_text(out) == ["x\t0.3333333333333333", "y\t", "z\t1.5E-7"]
    back = {r.location: r.cases_per_million for r in sinks.read_tsv(spark, out, "location", "cases_per_million", "double").collect()}
    assert back == {"x": 1 / 3, "y": None, "z": 1.5e-7}


def test_tuples_round_trip_keys_with_commas_and_parentheses(spark, scratch):
    rows = [("Isle (North)", 3), ("Bonaire, Sint Eustatius and Saba", 4), ("(odd),name", -2)]
    df = spark.createDataFrame(rows, "location string, total_deaths bigint")
    out = f"{scratch}/tuples"
    sinks.write_tuples(df, "location", "total_deaths", out)
    assert sorted(read_text(out)) == sorted(f"({k},{v})" for k, v in rows)
    back = sinks.read_tuples(spark, out, "location", "total_deaths", "bigint").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_rerun_replaces_earlier_output(spark, scratch):
    out = f"{scratch}/tsv"
    sinks.write_tsv(spark.createDataFrame([("a", 1)], "location string, v bigint"), "location", "v", out)
    sinks.write_tsv(spark.createDataFrame([("b", 2)], "location string, v bigint"), "location", "v", out)
    assert read_text(out) == ["b\t2"]


def test_rejected_range_leaves_earlier_output_untouched(spark, scratch):
    lines = spark.createDataFrame(
        [("f", 1, "2020-03-02,A,1,5")], "source_file string, line_no bigint, line string"
    )
    out = f"{scratch}/deaths"
    reports.deaths_in_range_report(lines, "2020-03-01", "2020-03-31", out)
    before = read_text(out)
    assert before == ["(A,5)"]
    with pytest.raises(RangeError):
        reports.deaths_in_range_report(lines, "2020-03-31", "2020-03-01", out)
    assert read_text(out) == before
    assert os.path.exists(f"{out}/_SUCCESS")


def test_empty_result_replaces_earlier_output_with_an_empty_report(spark, scratch):
    out = f"{scratch}/tsv"
    sinks.write_tsv(spark.createDataFrame([("a", 1)], "location string, v bigint"), "location", "v", out)
    empty = spark.createDataFrame([], "location string, v bigint")
    sinks.write_tsv(empty, "location", "v", out)
    assert read_text(out) == []
    assert sinks.read_tsv(spark, out, "location", "v", "bigint").count() == 0
    tuples = f"{scratch}/tuples"
    sinks.write_tuples(empty, "location", "v", tuples)
    assert read_text(tuples) == []


def test_keys_with_tabs_and_carriage_returns_round_trip(spark, scratch):
    rows = [("a\tb", 1), ("c\rd", 2)]
    df = spark.createDataFrame(rows, "location string, total_cases bigint")
    for write, read in ((sinks.write_tsv, sinks.read_tsv), (sinks.write_tuples, sinks.read_tuples)):
        out = f"{scratch}/{write.__name__}"
        write(df, "location", "total_cases", out)
        assert sorted(map(tuple, read(spark, out, "location", "total_cases", "bigint").collect())) == rows


@pytest.mark.parametrize("write", [sinks.write_tsv, sinks.write_tuples])
def test_failure_while_writing_keeps_the_earlier_report(spark, scratch, write, monkeypatch):
    out = f"{scratch}/report"
    write(spark.createDataFrame([("a", 1)], "k string, v bigint"), "k", "v", out)
    before = read_text(out)
    fail = F.raise_error(F.lit("made to fail")).cast("string")
    monkeypatch.setattr(sinks, "_text", lambda value: fail)
    with pytest.raises(Exception, match="made to fail"):
        write(spark.createDataFrame([("b", 2)], "k string, v bigint"), "k", "v", out)
    assert read_text(out) == before
