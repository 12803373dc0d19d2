"""Jobs on a few rows each, with every expected value worked out by hand.

All locations, counts and file names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epiflow import session
from epiflow.operators import files, population, quality, series, totals
from epiflow.plans import reports as line_reports
from epiflow.sources.lines import stored_rejects, stored_rows, write_parsed_lines
from tests.test_operators import d, pops, reports

ARRIVAL = "2020-04-20 00:00:00"


def in_order(values):
    return sorted(values, key=lambda row: [str(v) for v in row])


def rows(df):
    return in_order(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark):
    return reports(spark, [
        ("2020-01-06", "Aru", 10, 1, "2020-01-07 08:00:00"),
        ("2020-01-08", "Aru", 30, 3, "2020-01-09 08:00:00"),
        ("2020-01-08", "Aru", 30, 3, "2020-01-11 08:00:00"),
        ("2020-01-15", "Aru", 35, None, "2020-01-16 08:00:00"),
        ("2020-01-27", "Aru", None, 2, "2020-01-28 08:00:00"),
        ("2020-01-06", "Bel", 0, 0, "2020-01-07 08:00:00"),
        ("2020-06-01", "Bel", 50, 5, "2020-06-02 08:00:00"),
        ("2020-01-06", "Cim", 8, 1, "2020-01-07 08:00:00"),
        (None, "Cim", 2, 1, "2020-01-07 08:00:00"),
    ])


@pytest.fixture(scope="module")
def listing(spark):
    return pops(spark, [(1, "Aru", "North", 1_000), (2, "Aru", "North", 500_000), (3, "Bel", "North", 250_000), (4, "Dor", "South", 9), (5, "Cim", "South", None)])


@pytest.fixture(scope="module")
def lookup(listing):
    return population.population_lookup(listing)


def test_deaths_per_million(feed, lookup):
    assert rows(population.deaths_per_million(feed, lookup)) == [("Aru", 18.0), ("Bel", 20.0)]


def test_continent_totals(feed, lookup):
    # 105 + 50 cases over 500,000 + 250,000 inhabitants.
    [(continent, cases, people, rate)] = rows(population.continent_totals(feed, lookup))
    assert (continent, cases, people) == ("North", 155, 750_000)
    assert rate == pytest.approx(206.6666667)


def test_top_locations(spark):
    rates = spark.createDataFrame([("c", 5.0), ("b", 7.0), ("a", 5.0), ("none", None), ("d", 1.0)], "location string, rate double")
    assert rows(population.top_by_rate(rates, "rate", 3)) == [(1, "b", 7.0), (2, "a", 5.0), (3, "c", 5.0)]


def test_population_match(feed, listing):
    assert rows(population.population_match(feed, listing)) == [
        ("Aru", "both", 5), ("Bel", "both", 2), ("Cim", "reports_only", 2), ("Dor", "population_only", 0)
    ]


def test_reporting_gaps(feed):
    assert rows(quality.reporting_gaps(feed)) == [
        ("Aru", d("2020-01-06"), d("2020-01-27"), 4, 18),
        ("Bel", d("2020-01-06"), d("2020-06-01"), 2, 146),
        ("Cim", d("2020-01-06"), d("2020-01-06"), 1, 0),
    ]


def test_repeated_rows(feed):
    first, last = dt.datetime(2020, 1, 9, 8), dt.datetime(2020, 1, 11, 8)
    assert rows(quality.repeated_rows(feed)) == [(d("2020-01-08"), "Aru", 30, 3, 2, first, last)]


def test_case_fatality(feed):
    # Bel's June rows lie outside the coverage window, which leaves no cases to divide by.
    assert rows(totals.case_fatality(feed)) == [("Aru", 105, 9, 9 / 105), ("Bel", 0, 0, None), ("Cim", 8, 1, 0.125)]


def test_weekly_growth(feed):
    aru = totals.weekly_growth(totals.weekly_totals(feed.where("location = 'Aru'")))
    assert rows(aru) == [
        ("Aru", d("2020-01-06"), 70, None, None),
        ("Aru", d("2020-01-13"), 35, 70, 0.5),
        ("Aru", d("2020-01-27"), None, None, None),
    ]


def test_delay_histogram(feed):
    assert rows(quality.delay_histogram(feed)) == [(1, 7, 0.875), (3, 1, 0.125)]


def test_daily_and_cumulative_rates(feed, lookup):
    daily = totals.daily_counts(feed.where("location = 'Aru'"))
    assert rows(population.daily_rate_per_million(daily, lookup)) == [
        ("Aru", d("2020-01-06"), 10, 20.0), ("Aru", d("2020-01-08"), 60, 120.0),
        ("Aru", d("2020-01-15"), 35, 70.0), ("Aru", d("2020-01-27"), None, None),
    ]
    assert rows(population.cumulative_rate_per_million(totals.cumulative_counts(daily), lookup)) == [
        ("Aru", d("2020-01-06"), 10, 20.0), ("Aru", d("2020-01-08"), 70, 140.0),
        ("Aru", d("2020-01-15"), 105, 210.0), ("Aru", d("2020-01-27"), 105, 210.0),
    ]


def raw_files(spark, contents):
    lines = [
        (name, number, line, dt.datetime(2020, 2, day))
        for name, day, text in contents
        for number, line in enumerate(text, start=1)
    ]
    return spark.createDataFrame(lines, "source_file string, line_no bigint, line string, received_at timestamp")


HEADER = "date,location,new_cases,new_deaths"


def test_totals_without_resent_files(spark):
    text = [HEADER, "2020-01-05,Aru,4,0", "2020-01-06,Aru,6,0"]
    lines = raw_files(spark, [("one", 1, text), ("again", 3, text), ("other", 2, [HEADER, "2020-01-05,Aru,4,0"])])
    resent = files.resent_files(lines)
    assert rows(resent) == [("again", "one", 3)]
    assert rows(line_reports.total_cases_without_resent(lines, resent)) == [("Aru", 14)]


def test_feed_without_data_lines_is_stored_empty(spark, scratch):
    write_parsed_lines(raw_files(spark, [("headers", 1, [HEADER, ""])]), f"{scratch}/stored")
    assert stored_rows(spark, f"{scratch}/stored").count() == stored_rejects(spark, f"{scratch}/stored").count() == 0


def test_ingestion_audit(spark, scratch):
    lines = raw_files(spark, [
        ("whole", 1, [HEADER, "", "2020-01-05,Aru, 4 ,0", "2020-01-06,Aru,x,0", "bad,Aru,7", ",,,"]),
        ("lost", 1, [HEADER, "2020-01-05,Bel,1,0", "2020-01-06,Bel,2,0"]),
        ("altered", 1, ["2020-01-05,Cim,1,0"]),
        ("headers", 1, [HEADER, "date"]),
    ])
    write_parsed_lines(lines, f"{scratch}/stored")
    typed, quarantine = stored_rows(spark, f"{scratch}/stored"), stored_rejects(spark, f"{scratch}/stored")
    good = {
        "whole": (6, 1, 1, 4, 3, 11, 11, True),
        "lost": (3, 0, 1, 2, 0, 3, 3, True),
        "altered": (1, 0, 0, 1, 0, 1, 1, True),
        "headers": (2, 0, 2, 0, 0, 0, 0, True),
    }
    assert {r[0]: r[1:] for r in rows(files.ingestion_audit(lines, typed, quarantine))} == good
    damaged = typed.where("NOT (source_file = 'lost' AND line_no = 2)").selectExpr(
        "source_file", "line_no", "if(source_file = 'altered', 9, new_cases) AS new_cases"
    )
    assert {r[0]: r[1:] for r in rows(files.ingestion_audit(lines, damaged, quarantine))} == good | {
        "lost": (3, 0, 1, 1, 0, 3, 2, False), "altered": (1, 0, 0, 1, 0, 1, 9, False)
    }


def test_harmonized_series_merges_spellings_and_fills_gaps(spark):
    feed = reports(spark, [
        ("2020-01-01", "Café", 4, None, ARRIVAL), ("2020-01-01", " café", 1, 1, ARRIVAL), ("2020-01-03", "Café", 5, 0, ARRIVAL),
        ("2020-01-02", "Zed", None, None, ARRIVAL), (None, "Zed", 5, 5, ARRIVAL),
    ])
    lookup = population.population_lookup(pops(spark, [(1, "CAFÉ", "North", 100), (2, "Café ", "North", 1000)]))
    assert rows(series.harmonized_series(feed, lookup)) == [
        ("café", d("2020-01-01"), "Café", 5, 1, 5, 1000, 5000.0),
        ("café", d("2020-01-02"), "Café", 0, 0, 5, 1000, 5000.0),
        ("café", d("2020-01-03"), "Café", 5, 0, 10, 1000, 10000.0),
        ("zed", d("2020-01-02"), "Zed", 0, 0, 0, None, None),
    ]


def test_high_incidence_periods(spark):
    # 100,000 inhabitants: high from 50 cases in a week. 60 cases stay in the week for 7 days.
    feed = reports(spark, [
        ("2020-01-01", "Aru", 60, 0, ARRIVAL), ("2020-01-04", "Aru", 5, 0, ARRIVAL), ("2020-02-01", "Aru", 50, 0, ARRIVAL),
        ("2020-01-01", "Nil", 60, 0, ARRIVAL), ("2020-01-01", "Low", 49, 0, ARRIVAL),
    ])
    lookup = population.population_lookup(pops(spark, [(1, "Aru", "N", 100_000), (2, "Nil", "N", 0), (3, "Low", "N", 100_000)]))
    assert rows(series.high_incidence(feed, lookup)) == [
        ("Aru", d("2020-01-01"), d("2020-01-07"), 65, d("2020-01-04"), 65.0),
        ("Aru", d("2020-02-01"), d("2020-02-01"), 50, d("2020-02-01"), 50.0),
    ]


def test_implausible_counts(spark):
    feed = reports(spark, [
        ("2020-01-01", "Aru", 3, 0, ARRIVAL), ("2020-01-02", "Aru", 4, 0, ARRIVAL), ("2020-01-03", "Aru", 301, 0, ARRIVAL),
        ("2020-01-03", "Aru", 300, 0, ARRIVAL), ("2020-01-05", "Aru", 2, 0, ARRIVAL), ("2020-01-30", "Aru", 900, 0, ARRIVAL),
        ("2020-01-03", "Bel", 101, 0, ARRIVAL), ("2020-01-10", "Bel", -9, 0, ARRIVAL), ("2020-01-11", "Bel", -9, 0, ARRIVAL),
    ])
    # Aru: the third of 2, 3, 4, 300, 301 is 4, so nothing is above 400. Bel: the first of -9, 101.
    assert rows(series.implausible_counts(feed)) == [(7, d("2020-01-03"), "Bel", 101, -9)]
    more = feed.union(reports(spark, [("2020-01-04", "Aru", 3, 0, ARRIVAL)]))
    assert rows(series.implausible_counts(more))[0] == (3, d("2020-01-03"), "Aru", 301, 3)


def test_forecast_ignores_later_rows_and_outliers(spark):
    cutoff = d("2020-03-10")
    past = [(f"2020-03-{day:02}", "Aru", 5000 if day == 8 else day, 0, ARRIVAL) for day in range(1, 11)]
    past += [("2020-01-01", "Old", 7, 0, ARRIVAL), ("2020-03-09", "World", 7, 0, ARRIVAL), ("2020-03-10", "Nul", None, 0, ARRIVAL)]
    later = [("2020-03-11", "Aru", 9999, 0, ARRIVAL), ("2020-03-11", "New", 1, 0, ARRIVAL)]
    got = rows(series.forecast_cases(reports(spark, past + later), cutoff))
    ahead = [cutoff + dt.timedelta(days=i) for i in range(1, 15)]
    # Aru's last seven counts are 4, 5, 6, 7, 5000, 9, 10.
    assert got == in_order((name, day, value) for name, value in [("Aru", 7.0), ("Nul", 0.0), ("Old", 0.0)] for day in ahead)


@pytest.mark.parametrize("cutoff", ["2020-12-17", "2020-09-01"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, cutoff):
    feed = spark.read.parquet(f"{data_root}/sf0.01/case_reports.parquet")
    last = d(cutoff)
    actual = {(r.location, r.date): r.new_cases for r in totals.daily_counts(feed).collect() if r.new_cases is not None}
    ours = plain = 0.0
    for location, date, forecast in rows(series.forecast_cases(feed, last)):
        if (location, date) in actual:
            back = dt.timedelta(days=7 if (date - last).days <= 7 else 14)
            ours += abs(forecast - actual[location, date])
            plain += abs(actual.get((location, date - back), 0) - actual[location, date])
    assert 0 < ours < plain


def test_daily_series_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    feed = reports(spark, [("2020-01-01", f"L{i % 40}", 1, 0, ARRIVAL) for i in range(200)])
    lookup = population.population_lookup(pops(spark, [(i, f"L{i}", "N", 1000) for i in range(40)]))
    for result in (series.harmonized_series(feed, lookup), series.high_incidence(feed, lookup)):
        assert result.rdd.getNumPartitions() == 20 and result.count() == 40
