"""Operators on small rows built here, with the awkward cases written out.

Every location name and count below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from epiflow.operators import files, population, quality, ranges, totals

REPORTS_SCHEMA = "report_id bigint, date date, location string, new_cases bigint, new_deaths bigint, reported_at timestamp"


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def reports(spark, rows):
    full = [(i + 1, d(a) if a else None, loc, c, x, ts(r)) for i, (a, loc, c, x, r) in enumerate(rows)]
    return spark.createDataFrame(full, REPORTS_SCHEMA)


def pops(spark, rows):
    return spark.createDataFrame(
        [(pos, loc.replace(" ", "_"), loc, cont, 2020, p) for pos, loc, cont, p in rows],
        "row_pos bigint, territory string, location string, continent string, population_year int, population bigint",
    )


def test_population_lookup_keeps_latest_and_never_multiplies(spark):
    p = pops(spark, [(1, "Cura", "Eu", 100), (2, "Cura", "Eu", 100), (3, "Cura", "Eu", 200), (4, "Zero", "Af", 0), (5, "Gone", "Af", None)])
    r = reports(spark, [("2020-01-02", "Cura", 13, 1, "2020-01-03 00:00:00"), (None, "Zero", 5, 0, "2020-01-03 00:00:00")])
    lookup = population.population_lookup(p)
    assert {x.location: x.population for x in lookup.collect()} == {"Cura": 200, "Zero": 0}
    rates = {x.location: x.cases_per_million for x in population.cases_per_million(r, lookup).collect()}
    assert rates == {"Cura": pytest.approx(13 / 200 * 1e6), "Zero": None}
    per_row = {x.location: x.cases_per_million for x in population.cases_per_million_row_rates(r, lookup).collect()}
    assert per_row == {"Cura": pytest.approx(13 / 200 * 1e6), "Zero": None}


def test_key_conflicts(spark):
    p = pops(spark, [(1, "A", "Eu", 1), (2, "A", "Eu", 1), (3, "B", "Eu", 1), (4, "B", "Eu", 2), (5, "C", "Eu", None), (6, "C", "Eu", 7), (7, "C", "Eu", None)])
    got = {r.location: (r.n_rows, r.n_values, r.conflicting, r.kept_population) for r in population.key_conflicts(p).collect()}
    assert got == {"A": (2, 1, False, 1), "B": (2, 2, True, 2), "C": (3, 1, False, 7)}


def test_daily_series_windows(spark):
    r = reports(
        spark,
        [
            ("2020-03-01", "A", 7, 0, "2020-03-02 00:00:00"),
            ("2020-03-01", "A", None, 1, "2020-03-02 00:00:00"),
            ("2020-03-03", "A", 14, None, "2020-03-04 00:00:00"),
            ("2020-03-09", "A", 21, 2, "2020-03-10 00:00:00"),
            ("2020-03-02", "B", None, None, "2020-03-03 00:00:00"),
        ],
    )
    daily = totals.daily_counts(r)
    got = {(x.location, x.date): (x.new_cases, x.new_deaths, x.n_rows) for x in daily.collect()}
    assert got[("A", d("2020-03-01"))] == (7, 1, 2)
    assert got[("B", d("2020-03-02"))] == (None, None, 1)
    cum = {(x.location, x.date): (x.cumulative_cases, x.cumulative_deaths) for x in totals.cumulative_counts(daily).collect()}
    assert cum[("A", d("2020-03-09"))] == (42, 3)
    assert cum[("B", d("2020-03-02"))] == (0, 0)
    avg = {(x.location, x.date): x.avg_7d for x in totals.moving_average_cases(daily).collect()}
    assert avg[("A", d("2020-03-03"))] == pytest.approx(21 / 7)
    # 2020-03-09 looks back to 2020-03-03 inclusive.
    assert avg[("A", d("2020-03-09"))] == pytest.approx(35 / 7)
    weeks = {(x.location, x.week_start): x.new_cases for x in totals.weekly_totals(r).collect()}
    # 2020-03-01 is a Sunday; 2020-03-02 and 2020-03-09 are Mondays.
    assert weeks == {("A", d("2020-02-24")): 7, ("A", d("2020-03-02")): 14, ("A", d("2020-03-09")): 21, ("B", d("2020-03-02")): None}


def test_peaks_and_first_cases(spark):
    r = reports(
        spark,
        [
            ("2020-03-05", "A", 9, 0, "2020-03-06 00:00:00"),
            ("2020-03-02", "A", 5, 0, "2020-03-03 00:00:00"),
            ("2020-03-02", "A", 4, 0, "2020-03-03 00:00:00"),
            ("2020-03-01", "A", -3, 0, "2020-03-02 00:00:00"),
            ("2020-03-04", "N", -2, 0, "2020-03-05 00:00:00"),
        ],
    )
    peaks = {x.location: (x.peak_date, x.peak_cases) for x in totals.peak_days(totals.daily_counts(r)).collect()}
    assert peaks == {"A": (d("2020-03-02"), 9), "N": (d("2020-03-04"), -2)}
    first = {x.location: (x.first_case_date, x.first_day_cases) for x in totals.first_case_dates(r).collect()}
    assert first == {"A": (d("2020-03-02"), 9)}


def test_late_reports_use_the_utc_day_whatever_the_session_zone(spark):
    r = reports(
        spark,
        [
            ("2020-03-01", "A", 1, 0, "2020-03-16 00:30:00"),
            ("2020-03-01", "A", 1, 0, "2020-03-15 23:59:59"),
            ("2020-03-10", "A", 1, 0, "2020-03-09 12:00:00"),
        ],
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = quality.late_reports(r).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(x.n_rows, x.n_late, x.max_delay) for x in got] == [(3, 1, 15)]


def test_spelling_variants(spark):
    decomposed = unicodedata.normalize("NFD", "Åland")
    r = reports(
        spark,
        [
            (None, "Åland", 1, 0, "2020-03-02 00:00:00"),
            (None, decomposed, 1, 0, "2020-03-02 00:00:00"),
            (None, " åland ", 1, 0, "2020-03-02 00:00:00"),
            (None, "Åland", 1, 0, "2020-03-02 00:00:00"),
            (None, "Other", 1, 0, "2020-03-02 00:00:00"),
        ],
    )
    got = quality.spelling_variants(r).collect()
    assert len(got) == 1
    assert got[0].location_key == "åland"
    assert got[0].spellings == sorted({"Åland", decomposed, " åland "})
    assert got[0].n_rows == 4


def test_world_consistency_and_corrections(spark):
    r = reports(
        spark,
        [
            ("2020-03-01", "World", 5, 1, "2020-03-02 00:00:00"),
            ("2020-03-01", "A", 3, 1, "2020-03-02 00:00:00"),
            ("2020-03-01", "International", 2, None, "2020-03-02 00:00:00"),
            ("2020-03-02", "A", -1, -2, "2020-03-03 00:00:00"),
        ],
    )
    w = {x.date: (x.world_cases, x.other_cases, x.consistent) for x in quality.world_consistency(r).collect()}
    assert w == {d("2020-03-01"): (5, 5, True), d("2020-03-02"): (0, -1, False)}
    neg = quality.negative_corrections(r).collect()
    assert [(x.location, x.n_corrections, x.negative_cases, x.negative_deaths) for x in neg] == [("A", 1, -1, -2)]


def test_split_valid_keeps_rows_unchanged(spark):
    r = reports(
        spark,
        [
            (None, "A", 1, 1, "2020-03-02 00:00:00"),
            ("2020-03-01", None, None, 1, "2020-03-02 00:00:00"),
            ("2020-03-01", "A", None, None, "2020-03-02 00:00:00"),
            ("2020-03-01", "A", 1, None, "2020-03-02 00:00:00"),
            ("2020-03-01", " A", -4, 0, "2020-03-02 00:00:00"),
        ],
    )
    clean, quarantine = quality.split_valid(r)
    assert {x.report_id: x.reason for x in quarantine.collect()} == {
        1: "null_date", 2: "null_location", 3: "null_cases", 4: "null_deaths",
    }
    assert [tuple(x) for x in clean.collect()] == [tuple(r.collect()[4])]


def brute_force_resent(rows):
    by_file = {}
    for src, no, line, at in rows:
        by_file.setdefault(src, {"at": at, "lines": {}})["lines"][no] = line
    content = {f: tuple(v["lines"][k] for k in sorted(v["lines"])) for f, v in by_file.items()}
    out = {}
    for f, c in content.items():
        same = sorted((by_file[g]["at"], g) for g, cg in content.items() if cg == c)
        if len(same) > 1 and same[0][1] != f:
            out[f] = (same[0][1], len(c))
    return out


def test_resent_files_match_a_brute_force(spark):
    t0, t1, t2 = ts("2020-03-02 08:00:00"), ts("2020-03-05 08:00:00"), ts("2020-03-01 08:00:00")
    body = ["date,location,new_cases,new_deaths", "2020-03-01,A,1,0", "2020-03-01,B,2,0"]
    rows = []
    for src, at, lines in [
        ("in/a.csv", t0, body),
        ("in/resent/a.csv", t1, body),
        ("in/b.csv", t0, body[:2]),
        ("in/c.csv", t2, list(reversed(body))),
        ("in/d.csv", t0, body),
        ("in/e.csv", t1, body[:2]),
    ]:
        rows += [(src, i + 1, line, at) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, received_at timestamp")
    got = {x.source_file: (x.original_file, x.n_lines) for x in files.resent_files(df).collect()}
    assert got == brute_force_resent(rows)
    assert got == {"in/resent/a.csv": ("in/a.csv", 3), "in/d.csv": ("in/a.csv", 3), "in/e.csv": ("in/b.csv", 2)}


def test_requests_answered_together_equal_one_by_one(spark):
    r = reports(
        spark,
        [
            ("2020-03-01", "A", 0, 1, "2020-03-02 00:00:00"),
            ("2020-03-02", "A", 0, 2, "2020-03-03 00:00:00"),
            ("2020-03-03", "B", 0, 4, "2020-03-04 00:00:00"),
            ("2020-04-08", "B", 0, 8, "2020-04-09 00:00:00"),
            ("2020-03-02", "C", 0, None, "2020-03-03 00:00:00"),
        ],
    )
    req = spark.createDataFrame(
        [(1, "2020-03-01", "2020-03-02"), (2, "2020-03-02", "2020-04-08"), (3, "2020-03-05", "2020-03-01"), (4, "2020-3-1", "2020-03-02"), (5, None, "2020-03-02")],
        "request_id bigint, start_text string, end_text string",
    )
    answers, rejected = ranges.deaths_for_requests(req, r)
    got = {(x.request_id, x.location): x.total_deaths for x in answers.collect()}
    expected = {}
    for rid, s, e in [(1, "2020-03-01", "2020-03-02"), (2, "2020-03-02", "2020-04-08")]:
        for x in ranges.deaths_in_range(r, s, e).collect():
            expected[(rid, x.location)] = x.total_deaths
    assert got == expected
    assert {x.request_id: x.status for x in rejected.collect()} == {3: "reversed", 4: "unparsable", 5: "unparsable"}


def brute_force_doubling(series):
    out = {}
    for i, (day, a) in enumerate(series):
        back = [d for d, b in series[:i] if b <= a / 2]
        out[day] = (day - max(back)).days if a > 0 and back else None
    return out


def test_doubling_days_match_a_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = []
    locations = []
    for n_loc in range(12):
        loc = f"S{n_loc}"
        locations.append(loc)
        day = d("2020-03-01")
        for _ in range(rng.choice([1, 2, 3, 17, 64, 200])):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 5]))
            value = rng.choice([-1.0, 0.0, 0.5, 1.0, 2.0, 2.0, 3.0, 4.0, 8.0, 16.0, rng.random() * 20])
            rows.append((loc, day, value))
    averages = spark.createDataFrame(rows, "location string, date date, avg_7d double")
    got = {(r.location, r.date): r.doubling_days for r in totals.doubling_days(averages).collect()}
    want = {}
    for loc in locations:
        series = sorted((day, a) for l_, day, a in rows if l_ == loc)
        want.update({(loc, day): v for day, v in brute_force_doubling(series).items()})
    assert got == want
