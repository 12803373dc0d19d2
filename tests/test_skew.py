"""One location holding a third of all rows, with broadcasting disabled, so the shuffle-join
path behind the lookup size check is taken. Names and counts are made up for the test."""

from __future__ import annotations

import contextlib
import io
import random
from collections import defaultdict

import pytest

from epiflow.operators import population, totals

SCHEMA = "report_id bigint, date date, location string, new_cases bigint, new_deaths bigint, reported_at timestamp"


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(population, "BROADCAST_ROW_LIMIT", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def skewed_rows(n=30000, seed=7):
    import datetime as dt

    rng = random.Random(seed)
    rows = []
    for i in range(n):
        loc = "Hot" if i % 3 == 0 else f"L{rng.randrange(200)}"
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(120))
        cases = None if rng.random() < 0.01 else rng.randrange(-2, 50)
        rows.append((i, day, loc, cases, rng.randrange(3), dt.datetime(2020, 6, 1)))
    return rows


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_location_through_the_shuffle_join(spark, no_broadcast):
    rows = skewed_rows()
    reports = spark.createDataFrame(rows, SCHEMA).repartition(16)
    pops = spark.createDataFrame(
        [(i, f"L{i}", f"L{i}", "Eu", 2020, 1000 + i) for i in range(200)] + [(999, "Hot", "Hot", "Eu", 2020, 50000)],
        "row_pos bigint, territory string, location string, continent string, population_year int, population bigint",
    )
    lookup = population.population_lookup(pops)
    per_total = population.cases_per_million(reports, lookup)
    per_row = population.cases_per_million_row_rates(reports, lookup)
    for df in (per_total, per_row):
        p = plan(df)
        assert "BroadcastHashJoin" not in p and ("SortMergeJoin" in p or "ShuffledHashJoin" in p)

    sums = defaultdict(int)
    for _, _, loc, cases, _, _ in rows:
        if cases is not None:
            sums[loc] += cases
    pop = {f"L{i}": 1000 + i for i in range(200)} | {"Hot": 50000}
    want = {k: v / pop[k] * 1e6 for k, v in sums.items()}
    got_total = {r.location: r.cases_per_million for r in per_total.collect()}
    got_row = {r.location: r.cases_per_million for r in per_row.collect()}
    assert got_total.keys() == want.keys() == got_row.keys()
    for k, v in want.items():
        assert got_total[k] == pytest.approx(v, rel=1e-12)
        assert got_row[k] == pytest.approx(v, rel=1e-9)


def test_hot_location_totals_and_series(spark):
    rows = skewed_rows()
    reports = spark.createDataFrame(rows, SCHEMA).repartition(16)
    daily = totals.daily_counts(reports)
    cum = {(r.location, r.date): r.cumulative_cases for r in totals.cumulative_counts(daily).collect()}
    expected = defaultdict(int)
    by_day = defaultdict(int)
    for _, day, loc, cases, _, _ in rows:
        by_day[(loc, day)] += cases or 0
    running = defaultdict(int)
    for (loc, day) in sorted(by_day):
        running[loc] += by_day[(loc, day)]
        expected[(loc, day)] = running[loc]
    assert cum == dict(expected)
