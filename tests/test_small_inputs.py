"""The report jobs on small invented feeds whose answers are worked out by hand.

The facts cover both window edges, a negative correction, a zero total, punctuation in keys
and the World/International rows; the population listing covers a conflicting duplicate, an
empty population, a quoted comma and an unused key. The dirty feed uses powers of two as
measures, so a wrong total shows which line was mishandled. All names and counts are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epiflow.operators.ranges import RangeError, validate_range
from epiflow.plans import reports
from epiflow.sources.lines import parse_population_lines, parse_report_lines, rejected_report_lines

FACTS_SMALL = """date,location,new_cases,new_deaths
2019-12-31,Aland,27,0
2020-01-01,Aland,10,1
2020-04-08,Aland,5,2
2020-04-09,Aland,100,50
2020-03-03,Cote d'Or,20,0
2020-03-04,Cote d'Or,-2,0
2020-03-03,Isle (North),13,1
2020-03-03,Nopop,4,0
2020-03-03,Quoted,2,0
2020-03-03,International,6,1
2020-03-03,World,45,2"""

POPULATIONS_SMALL = """countriesAndTerritories,location,continent,population_year,population
Aland,Aland,Asia,2020,2000000
Cote_dOr,Cote d'Or,Europe,2020,9000000
Cote_d_Or,Cote d'Or,Europe,2020,4000000
Isle_North,Isle (North),Oceania,2020,500000
Nopop,Nopop,Europe,,
"Quoted, The",Quoted,Africa,2020,250000
Unused,Unused,Africa,2020,1000"""

FACTS_DIRTY = """date,location,new_cases,new_deaths
2020-03-01,A,1,1

not-a-day,A,2,2
2020-03-02,A,4
2020-03-03,A,8,8,extra
2020-03-04,A,x,16
2020-03-05,A,1.5,32
2020-03-06,A,64,x
2020-02-30,A,128,128
date,location,new_cases,new_deaths
2020-03-07,Mandate,256,256"""


def report_lines(spark, text: str, source: str = "incoming/2020-04-09/counts-1.csv"):
    rows = [(source, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def population_lines(spark, text: str):
    rows = [(i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_total_cases_without_aggregates(spark):
    got = as_dict(reports.total_cases_from_lines(report_lines(spark, FACTS_SMALL)))
    assert got == {"Aland": 15, "Cote d'Or": 18, "Isle (North)": 13, "Nopop": 4, "Quoted": 2}


def test_total_cases_with_aggregates(spark):
    got = as_dict(reports.total_cases_from_lines(report_lines(spark, FACTS_SMALL), include_aggregates=True))
    assert got == {
        "Aland": 15, "Cote d'Or": 18, "Isle (North)": 13, "Nopop": 4, "Quoted": 2,
        "International": 6, "World": 45,
    }


def test_deaths_over_the_full_window_and_a_single_day(spark):
    lines = report_lines(spark, FACTS_SMALL)
    full = as_dict(reports.deaths_between_from_lines(lines, dt.date(2020, 1, 1), dt.date(2020, 4, 8)))
    assert full == {
        "Aland": 3, "Cote d'Or": 0, "International": 1, "Isle (North)": 1, "Nopop": 0, "Quoted": 0, "World": 2,
    }
    one = as_dict(reports.deaths_between_from_lines(lines, dt.date(2020, 3, 3), dt.date(2020, 3, 3)))
    assert one == {"Cote d'Or": 0, "International": 1, "Isle (North)": 1, "Nopop": 0, "Quoted": 0, "World": 2}


@pytest.mark.parametrize("per_row", [False, True])
def test_cases_per_million_quoted_listing(spark, per_row):
    job = reports.cases_per_million_row_rates_from_lines if per_row else reports.cases_per_million_from_lines
    got = as_dict(job(report_lines(spark, FACTS_SMALL), population_lines(spark, POPULATIONS_SMALL)))
    assert got.keys() == {"Aland", "Cote d'Or", "Isle (North)", "Quoted"}
    for key, want in {"Aland": 71.0, "Cote d'Or": 4.5, "Isle (North)": 26.0, "Quoted": 8.0}.items():
        assert got[key] == pytest.approx(want, rel=1e-12)


def test_cases_per_million_unquoted_listing_loses_the_quoted_name(spark):
    got = as_dict(
        reports.cases_per_million_from_lines(
            report_lines(spark, FACTS_SMALL), population_lines(spark, POPULATIONS_SMALL), quotes=False
        )
    )
    assert got == pytest.approx({"Aland": 71.0, "Cote d'Or": 4.5, "Isle (North)": 26.0})


def test_population_listing_last_line_wins(spark):
    got = {r.location: (r.population, r.line_no) for r in parse_population_lines(population_lines(spark, POPULATIONS_SMALL)).collect()}
    assert got["Cote d'Or"] == (4000000, 4)
    assert "Nopop" not in got
    assert got["Quoted"] == (250000, 7)


def test_dirty_feed_rules_per_report(spark):
    lines = report_lines(spark, FACTS_DIRTY)
    assert as_dict(reports.total_cases_from_lines(lines)) == {"A": 65, "Mandate": 256}
    deaths = reports.deaths_between_from_lines(lines, dt.date(2020, 1, 1), dt.date(2020, 4, 8))
    assert as_dict(deaths) == {"A": 57, "Mandate": 256}
    pops = population_lines(spark, "countriesAndTerritories,location,c,y,p\nA,A,X,2020,1000000\nM,Mandate,X,2020,1000000")
    rates = as_dict(reports.cases_per_million_from_lines(lines, pops))
    assert rates == pytest.approx({"A": 207.0, "Mandate": 256.0})


def test_dirty_feed_quarantine_reasons(spark):
    got = {r.line_no: r.reason for r in rejected_report_lines(report_lines(spark, FACTS_DIRTY)).collect()}
    assert got == {
        4: "bad_date", 5: "field_count", 6: "field_count", 7: "bad_cases", 8: "bad_cases",
        9: "bad_deaths", 10: "bad_date",
    }


def test_parsed_lines_keep_position_and_field_count(spark):
    rows = {r.line_no: r for r in parse_report_lines(report_lines(spark, FACTS_DIRTY)).collect()}
    assert set(rows) == {2, 4, 5, 6, 7, 8, 9, 10, 12}
    assert rows[5].n_fields == 3 and rows[5].new_deaths is None
    assert rows[6].n_fields == 5 and rows[6].new_cases == 8
    assert rows[10].date is None and rows[10].new_cases == 128
    assert rows[12].location == "Mandate"


def test_trailing_empty_fields_and_padding(spark):
    text = "2020-03-01,B, 7 ,,\n2020-03-01,B,+3,1\n2020-3-5,B,1,1\n2020-03-01x,B,1,1\n,,,"
    rows = {r.line_no: r for r in parse_report_lines(report_lines(spark, text)).collect()}
    assert rows[1].n_fields == 3 and rows[1].new_cases == 7
    assert rows[2].new_cases == 3
    assert rows[3].date is None and rows[4].date is None
    assert rows[5].n_fields == 0 and rows[5].location is None


@pytest.mark.parametrize(
    "start,end,status",
    [
        ("2020-03-30", "2020-03-29", "reversed"),
        ("2019-01-02", "2021-04-07", "out_of_coverage"),
        ("2021-01-01", "2020-03-01", "reversed"),
        ("03/01/2020", "2020-03-29", "unparsable"),
        ("2020-02-30", "2020-03-01", "unparsable"),
        (None, "2020-03-01", "unparsable"),
        ("", "2020-03-01", "unparsable"),
    ],
)
def test_rejected_ranges(start, end, status):
    with pytest.raises(RangeError) as err:
        validate_range(start, end)
    assert err.value.status == status


@pytest.mark.parametrize("start,end", [("2020-03-03", "2020-03-03"), ("2020-01-01", "2020-04-08")])
def test_accepted_ranges(start, end):
    first, last = validate_range(start, end)
    assert first.isoformat() == start and last.isoformat() == end
