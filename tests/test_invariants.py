"""Laws that tie the jobs together, checked on the tables with nulls and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiflow.operators import population, ranges, totals
from epiflow.plans import catalog
from epiflow.schema import AGGREGATE_LOCATIONS, COVERAGE
from epiflow.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def as_dict(df, key="location"):
    cols = [c for c in df.columns if c != key]
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_totals_without_aggregates_are_all_totals_minus_two_keys(spark, odd):
    without = as_dict(catalog.total_cases_by_location(spark, odd))
    everything = as_dict(catalog.total_cases_all_locations(spark, odd))
    assert without == {k: v for k, v in everything.items() if k not in AGGREGATE_LOCATIONS}


def test_adjacent_day_ranges_add_up(spark, odd):
    reports = tables.case_reports(spark, odd)
    a = as_dict(ranges.deaths_in_range(reports, "2020-02-01", "2020-02-29"))
    b = as_dict(ranges.deaths_in_range(reports, "2020-03-01", "2020-03-20"))
    both = as_dict(ranges.deaths_in_range(reports, "2020-02-01", "2020-03-20"))
    summed = {k: a.get(k, 0) + b.get(k, 0) for k in a.keys() | b.keys()}
    assert summed == both


def test_last_cumulative_row_is_the_all_dates_total(spark, odd):
    cum = catalog.cumulative_cases_by_location(spark, odd)
    last = cum.groupBy("location").agg(F.max_by("cumulative_cases", "date").alias("c"))
    daily = catalog.daily_counts_by_location(spark, odd)
    total = daily.groupBy("location").agg(F.sum(F.coalesce("new_cases", F.lit(0))).alias("c"))
    assert as_dict(last) == as_dict(total)


def test_daily_counts_sum_to_the_windowed_totals(spark, odd):
    daily = catalog.daily_counts_by_location(spark, odd)
    lo, hi = COVERAGE
    summed = (
        daily.where(F.col("date").between(lo, hi) & F.col("new_cases").isNotNull())
        .groupBy("location")
        .agg(F.sum("new_cases").alias("t"))
    )
    assert as_dict(summed) == as_dict(catalog.total_cases_all_locations(spark, odd))


def test_windowed_rate_is_windowed_total_over_population(spark, odd):
    rate = as_dict(catalog.cases_per_million_in_window(spark, odd))
    totals_ = as_dict(catalog.total_cases_all_locations(spark, odd))
    pops = {k: v[0] for k, v in as_dict(catalog.population_lookup(spark, odd)).items()}
    expected = {
        k: (None if pops[k] == 0 else totals_[k] / pops[k] * 1e6) for k in totals_ if k in pops
    }
    assert rate.keys() == expected.keys()
    for k, v in expected.items():
        assert rate[k] == (None if v is None else pytest.approx(v, rel=1e-12))


def test_rate_methods_agree_everywhere(spark, odd):
    statuses = {r.status for r in catalog.reconcile_rate_methods(spark, odd).collect()}
    assert statuses == {"match"}


def test_lookup_has_no_repeated_location(spark, odd):
    lookup = catalog.population_lookup(spark, odd)
    assert lookup.count() == lookup.select("location").distinct().count()


@pytest.mark.parametrize("n", [1, 7, 32])
def test_repartitioning_changes_no_integer_result(spark, odd, n):
    reports = tables.case_reports(spark, odd)
    shuffled = reports.repartition(n)
    assert as_dict(totals.total_cases(shuffled)) == as_dict(totals.total_cases(reports))
    lookup = population.population_lookup(tables.populations(spark, odd).repartition(n))
    assert as_dict(lookup) == as_dict(population.population_lookup(tables.populations(spark, odd)))


def test_requests_answered_together_equal_each_request_alone(spark, odd):
    requests = tables.range_requests(spark, odd)
    reports = tables.case_reports(spark, odd)
    answers, _ = ranges.deaths_for_requests(requests, reports)
    together = {(r.request_id, r.location): r.total_deaths for r in answers.collect()}
    valid = ranges.request_status(requests).where(F.col("status") == "ok").collect()
    alone = {}
    for r in valid:
        for x in totals.deaths_between(reports, r.start_date, r.end_date).collect():
            alone[(r.request_id, x.location)] = x.total_deaths
    assert together == alone


def test_world_check_matches_a_hand_sum(spark, odd):
    check = {r.date: r for r in catalog.world_consistency_check(spark, odd).collect()}
    reports = tables.case_reports(spark, odd).where(F.col("date").isNotNull() & F.col("location").isNotNull())
    day = dt.date(2020, 3, 15)
    rows = reports.where(F.col("date") == day).collect()
    world = sum(r.new_cases for r in rows if r.location == "World" and r.new_cases is not None)
    other = sum(r.new_cases for r in rows if r.location != "World" and r.new_cases is not None)
    assert (check[day].world_cases, check[day].other_cases) == (world, other)
