"""The parsing expressions agree with a plain-Python statement of the same rules.

Inputs are generated: digit strings with signs and padding, day-like strings (real and
impossible days, other layouts, trailing text), comma lists with empty and quoted fields.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiflow.functions import comma_fields, field_count, quoted_csv_fields, strict_day, whole_number

SETTINGS = settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def py_whole_number(s):
    if s is None or not re.fullmatch(r" *[+-]?[0-9]+ *", s):
        return None
    v = int(s.strip())
    return v if -(2**63) <= v < 2**63 else None


def py_strict_day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def py_comma_fields(s):
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_quoted_fields(s):
    # Python's own CSV reader, default dialect (comma, double-quote quoting).
    return next(csv.reader([s])) if s else [""]


numbers = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.builds(
        lambda pad1, sign, digits, pad2: " " * pad1 + sign + digits + " " * pad2,
        st.integers(0, 2), st.sampled_from(["", "+", "-", "--", "+-"]),
        st.text("0123456789", min_size=0, max_size=21), st.integers(0, 2),
    ),
    st.sampled_from(["1.5", "3e2", "NA", "x", "", " ", "\t5", "٣", "１２", "0x10", "+", "- 3"]),
)

days = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(
        lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)
    ),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(2019, 2021), st.integers(1, 12), st.integers(1, 31)),
    st.sampled_from(["2020-02-30", "2020-03-05x", " 2020-03-05", "03/01/2020", "2020/03/05", "", "date", "２０２０-03-05"]),
)

fields = st.lists(st.one_of(st.text(' abc;"é()', max_size=6), st.just("")), min_size=1, max_size=7)


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.v for r in df.select("i", expr(F.col("s")).alias("v")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(numbers, min_size=200, max_size=200))
def test_whole_number(spark, values):
    assert evaluate(spark, values, whole_number) == [py_whole_number(v) for v in values]


@SETTINGS
@given(st.lists(days, min_size=200, max_size=200))
def test_strict_day(spark, values):
    assert evaluate(spark, values, strict_day) == [py_strict_day(v) for v in values]


@SETTINGS
@given(st.lists(fields, min_size=200, max_size=200))
def test_comma_fields(spark, rows):
    lines = [",".join(r) for r in rows]
    got = evaluate(spark, lines, lambda c: F.struct(comma_fields(c).alias("f"), field_count(comma_fields(c)).alias("n")))
    want = [py_comma_fields(line) for line in lines]
    assert [g.n for g in got] == [len(w) for w in want]
    assert [g.f[: g.n] for g in got] == want


# Well-formed CSV fields: plain text without quotes, or a quoted field that may hold commas
# and doubled quotes. Readers disagree on malformed quoting, so it is not generated.
csv_fields = st.lists(
    st.one_of(
        st.text(" abc;é()", max_size=6),
        st.builds(lambda t: '"' + t.replace('"', '""') + '"', st.text('a,b "', max_size=6)),
    ),
    min_size=1, max_size=5,
)


@SETTINGS
@given(st.lists(csv_fields, min_size=200, max_size=200))
def test_quoted_fields(spark, rows):
    lines = [",".join(r) for r in rows]
    want = [f if len(f := py_quoted_fields(line)) == 3 else None for line in lines]
    assert evaluate(spark, lines, lambda c: quoted_csv_fields(c, 3)) == want


def test_awkward_quotes(spark):
    lines = ['X,Lo"c,Eu', '"' * 40_000 + ",b,c", '"a,b', "5\r,b,c"]
    got = evaluate(spark, lines, lambda c: quoted_csv_fields(c, 3))
    assert got[0] == ["X", 'Lo"c', "Eu"] and got[2] is None


def test_line_breaks_are_no_part_of_values(spark):
    assert evaluate(spark, ["5\r", "5\n", "5"], whole_number) == [None, None, 5]
    assert evaluate(spark, ["2020-01-01\n"], strict_day) == [None]
    assert len(evaluate(spark, ["a,b,,\r"], comma_fields)[0]) == 4
