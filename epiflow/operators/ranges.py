"""Date-range requests for the deaths report: validation and answering them together.

A range is rejected, in this order, when a day is not written exactly yyyy-MM-dd or is not a
real day (``unparsable``), when start is after end (``reversed``), or when a day lies outside
the coverage window (``out_of_coverage``). A single day (start equal to end) is allowed.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import strict_day
from epiflow.operators.population import share_if_small
from epiflow.operators.totals import deaths_between
from epiflow.schema import COVERAGE

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class RangeError(ValueError):
    """A rejected date range; ``status`` names the first failed check."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def _parse_day(text: str | None) -> dt.date | None:
    if text is None or not _ISO_DAY.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def validate_range(
    start: str | None, end: str | None, coverage: tuple[dt.date, dt.date] = COVERAGE
) -> tuple[dt.date, dt.date]:
    """Check a requested range before any data is read; return the two days.

    Raises ``RangeError`` with status ``unparsable``, ``reversed`` or ``out_of_coverage``.
    """
    first, last = _parse_day(start), _parse_day(end)
    if first is None or last is None:
        bad = start if first is None else end
        raise RangeError("unparsable", f"unparsable day {bad!r}: expected a real day written yyyy-MM-dd")
    if first > last:
        raise RangeError("reversed", f"reversed range: start {start} is after end {end}")
    lo, hi = coverage
    if first < lo or last > hi:
        raise RangeError(
            "out_of_coverage", f"range {start}..{end} lies outside the coverage window {lo}..{hi}"
        )
    return first, last


def deaths_in_range(
    reports: DataFrame,
    start: str,
    end: str,
    coverage: tuple[dt.date, dt.date] = COVERAGE,
) -> DataFrame:
    """Validate a range, then total new deaths per location between the two days.

    Validation happens here, on the driver, before a plan is even built. Returns
    ``location, total_deaths``; World and International are ordinary locations.
    """
    first, last = validate_range(start, end, coverage)
    return deaths_between(reports, first, last)


def request_status(requests: DataFrame, coverage: tuple[dt.date, dt.date] = COVERAGE) -> DataFrame:
    """Status of every stored range request under the same rules as ``validate_range``.

    Returns ``request_id, status, start_date, end_date``; a day that does not parse is NULL.
    """
    lo, hi = coverage
    s, e = strict_day("start_text"), strict_day("end_text")
    parsed = requests.select("request_id", s.alias("start_date"), e.alias("end_date"))
    sd, ed = F.col("start_date"), F.col("end_date")
    status = (
        F.when(sd.isNull() | ed.isNull(), F.lit("unparsable"))
        .when(sd > ed, F.lit("reversed"))
        .when((sd < F.lit(lo)) | (ed > F.lit(hi)), F.lit("out_of_coverage"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select("request_id", status.alias("status"), "start_date", "end_date")


def deaths_for_requests(
    requests: DataFrame, reports: DataFrame, coverage: tuple[dt.date, dt.date] = COVERAGE
) -> tuple[DataFrame, DataFrame]:
    """Answer every valid stored request at once; list the rejected ones beside the answers.

    Reports are reduced to running totals per location and day of the coverage window. A range's
    total is the running total of its last day less that of the day before its first, so a request
    costs two lookups per location, however long its range is. Requests are broadcast only when
    their number is within the bound.

    Returns ``(answers, rejected)``: ``request_id, location, total_deaths`` and
    ``request_id, status, start_date, end_date``.
    """
    lo, hi = coverage
    status = request_status(requests, coverage)
    valid = status.where(F.col("status") == "ok")
    rejected = status.where(F.col("status") != "ok")
    last = F.struct(F.col("end_date").alias("date"), F.lit(1).alias("sign"))
    before = F.struct(F.date_sub("start_date", 1).alias("date"), F.lit(-1).alias("sign"))
    ends = valid.select("request_id", F.inline(F.array(last, before)))
    by_day = Window.partitionBy("location").orderBy("date")
    running = (
        reports.where(
            F.col("date").between(F.lit(lo), F.lit(hi))
            & F.col("location").isNotNull()
            & F.col("new_deaths").isNotNull()
        )
        .groupBy("location", "date")
        .agg(F.sum("new_deaths").alias("deaths"), F.count(F.lit(1)).alias("n"))
        .select("location", "date", F.sum("deaths").over(by_day).alias("deaths"), F.sum("n").over(by_day).alias("n"), F.lead("date").over(by_day).alias("next"))
        # Up to the day before the next reported one, the totals stay the same.
        .withColumn("date", F.explode(F.sequence("date", F.coalesce(F.date_sub("next", 1), F.lit(hi)))))
    )
    answers = (
        running.join(share_if_small(ends), "date", "inner")
        .groupBy("request_id", "location")
        .agg(F.sum(F.col("sign") * F.col("deaths")).alias("total_deaths"), F.sum(F.col("sign") * F.col("n")).alias("n"))
        .where("n > 0")
        .drop("n")
    )
    return answers, rejected
