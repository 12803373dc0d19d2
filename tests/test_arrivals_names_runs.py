"""Late reports, nearly equal names and partly repeated files, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from itertools import combinations

from epiflow import session
from epiflow.operators.arrivals import RECENT_DAYS, known_cases, nowcast
from epiflow.operators.names import LONG_NAME, suggested_names
from epiflow.operators.shared_runs import RUN_LINES, shared_runs
from tests.test_plans import plan

REPORTS = "location string, date date, new_cases long, reported_at timestamp"
DAY = dt.date(2020, 3, 1)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2020, 3, 1, hour, tzinfo=dt.UTC) + dt.timedelta(days=day)


def test_cases_are_known_from_their_arrival(spark):
    reports = spark.createDataFrame(
        [
            ("A", DAY, 5, at(0, 23)), ("A", DAY, 7, at(1, 0)), ("A", DAY + dt.timedelta(1), 100, at(0)), ("A", DAY, None, at(0)),
            ("A", None, 50, at(0)), (None, DAY, 60, at(0)), ("a", DAY, 70, at(0)), ("A", DAY, -2, at(40)),
        ],
        REPORTS,
    )
    figures = spark.createDataFrame(
        [(1, "A", DAY, 10), (2, "A", DAY, None), (3, "A", DAY + dt.timedelta(1), 9), (4, "A", DAY - dt.timedelta(1), 9), (5, "B", DAY, 9), (6, "A", DAY + dt.timedelta(90), 9)],
        "figure_id long, location string, as_of date, cumulative_cases long",
    )
    got = {r.figure_id: (r.known_cases, r.later_cases) for r in known_cases(figures, reports).collect()}
    assert got == {1: (5, 5), 2: (5, 5), 3: (112, -2), 4: (0, 0), 5: (0, 0), 6: (110, 0)}


def test_known_cases_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    reports = spark.createDataFrame([(f"L{i % 40}", DAY, 1, at(0)) for i in range(200)], REPORTS)
    figures = spark.createDataFrame([(1, "L1", DAY, 10)], "figure_id long, location string, as_of date, cumulative_cases long")
    got = known_cases(figures, reports)
    assert got.rdd.getNumPartitions() == 40 and got.first().known_cases == 5


def test_nowcast_comes_closer_than_the_reported_counts(spark):
    rng = random.Random(7)
    rows, cutoff = [], DAY + dt.timedelta(80)
    for day in range(90):
        for place, size in (("A", 40), ("B", 10), ("World", 1000)):
            for _ in range(12):
                delay = 1 if rng.random() < 0.6 else rng.randint(2, 12)
                rows.append((place, DAY + dt.timedelta(day), rng.randint(size // 2, size), at(day + delay)))
    rows += [("C", DAY, 3, at(1)), ("D", DAY, 3, at(85)), ("A", None, 9, at(1)), ("A", cutoff - dt.timedelta(3), None, at(78))]
    reports = spark.createDataFrame(rows, REPORTS)
    got = nowcast(reports, [cutoff]).collect()
    assert {r.location for r in got} == {"A", "B", "C"} and len(got) == 3 * RECENT_DAYS
    assert {r.date for r in got} == {cutoff - dt.timedelta(d) for d in range(1, RECENT_DAYS + 1)}
    recent = {(r.location, r.date) for r in got}
    known = sum(c for p, d, c, t in rows if (p, d) in recent and c and t.date() <= cutoff)
    final = sum(c for p, d, c, t in rows if (p, d) in recent and c)
    assert sum(r.reported_cases for r in got) == known < final
    assert abs(sum(r.expected_cases for r in got) - final) < 0.3 * (final - known)
    early = [row for row in rows if row[3].date() <= cutoff]
    assert sorted(nowcast(spark.createDataFrame(early, REPORTS), [cutoff]).collect()) == sorted(got)
    assert nowcast(reports.limit(0), [cutoff]).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def changed(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at, new = rng.randint(0, len(name)), rng.choice(["", "x", "é", "æ"])
        name = name[:at] + new + name[at + rng.randint(0, 1) :]
    return name


def test_names_are_found_within_two_edits(spark):
    rng = random.Random(11)
    known = {"", "a", "ab", "É-burg", "Same", "SAME"}
    for length in (3, 8, 20, LONG_NAME - 1, LONG_NAME, LONG_NAME + 1, LONG_NAME + 3, 200):
        known |= {"".join(rng.choices("abcdé ", k=length)) + "." for _ in range(6)}
    lost = {changed(rng, name, rng.randint(1, 3)) for name in known for _ in range(4)} | {"é-BURG ", "same", "sane", "zzzzzzzz"}
    lost -= known
    lookup = spark.createDataFrame([(name, 1) for name in known], "location string, population long")
    reports = spark.createDataFrame([(name,) for name in [*lost, *lost, *known, None]], "location string")

    def key(name: str) -> str:
        return unicodedata.normalize("NFC", name.strip()).lower()

    want = set()
    for name in lost:
        near = sorted((edits(key(name), key(other)), other) for other in known)
        best = [other for distance, other in near if distance == near[0][0]] if near[0][0] <= 2 else []
        want.add((name, min(best), near[0][0], len(best)) if best else (name, None, None, 0))
    assert set(map(tuple, suggested_names(reports, lookup).collect())) == want
    assert suggested_names(reports, lookup.limit(0)).where("n_nearest = 0").count() == len(lost | known)
    # The driver never collects the names' marks.
    assert re.search(r"SortMergeJoin.*\nLeft keys \[1\]: \[mark#", plan(suggested_names(reports, lookup)))


def longest_common_run(a: list[str], b: list[str]) -> int:
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0] + [row[j] + 1 if x == y else 0 for j, y in enumerate(b)]
        best = max(best, *row)
    return best


def test_shared_runs_have_their_full_length(spark):
    rng = random.Random(13)
    text = [f"line {i}" for i in range(60)]
    files = {
        "whole": text, "copy": text, "tail": text[20:], "moved": ["x"] * 3 + text[5:25] + ["y"] + text[30:55], "short": text[:9],
        "ten": ["z", *text[:10]], "nine": ["z", *text[:9]], "same a": [""] * 14 + ["end"], "same b": ["begin"] + [""] * 12 + ["end"], "same c": [""] * 30,
        "twice": text[:12] + ["-"] + text[:15],
    }
    files |= {f"mixed {i}": rng.choices(["a", "b"], k=40) for i in range(6)}
    rows = [(name, 3 * i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows + rows[::5], "source_file string, line_no long, line string").repartition(6)
    want = set()
    for a, b in combinations(sorted(files), 2):
        run = longest_common_run(files[a], files[b])
        if run >= RUN_LINES and files[a] != files[b]:
            want.add((a, b, run))
    assert set(map(tuple, shared_runs(table).collect())) == want
    assert ("same a", "same b", 13) in want and shared_runs(table.limit(0)).count() == 0
