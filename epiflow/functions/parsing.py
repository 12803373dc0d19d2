"""Column expressions that turn raw text into typed values.

Every function here returns a ``Column`` built from Spark's own functions, so parsing runs
inside whole-stage code generation and never leaves the JVM. Bad input yields NULL instead
of an error, which lets a job skip malformed rows without aborting (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, ASCII digits, optional surrounding spaces.
WHOLE_NUMBER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# A day written exactly yyyy-MM-dd, nothing around it.
ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_fields(line: Column | str) -> Column:
    """Split at every comma, quotes being ordinary text, and drop trailing empty fields.

    ``"a,b,,"`` gives ``["a", "b"]``. A line made only of commas gives ``[""]``; use
    ``field_count`` for the number of fields, which is 0 there.
    """
    return F.split(F.regexp_replace(_col(line), r",+\z", ""), ",", -1)


def field_count(fields: Column) -> Column:
    """Number of fields of a ``comma_fields`` array (0 for a line made only of commas)."""
    return F.when((F.size(fields) == 1) & (F.get(fields, 0) == ""), F.lit(0)).otherwise(F.size(fields))


def evaluated_once(**columns: Column) -> Column:
    """A generator yielding one row with the given columns, each evaluated once per input row.

    Spark substitutes a projected expression into every filter and projection that reads
    it, so an expensive parse read in several places would run several times. Columns
    produced by a generator are not substituted: use ``df.select("*", evaluated_once(...))``
    to compute parsed fields once and let later filters read the stored values.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def quoted_csv_fields(line: Column | str, n_fields: int) -> Column:
    """The fields of a CSV line with exactly ``n_fields`` fields; NULL if it has more or fewer.

    A field in double quotes may hold commas, and a doubled quote there stands for one. Quotes
    inside an unquoted field are ordinary text. Spark's CSV parser reads the line in one pass,
    so a long run of quotes does no harm.
    """
    names = [f"f{i}" for i in range(n_fields)]
    schema = ", ".join(f"{name} string" for name in names) + ", _malformed string"
    row = F.from_csv(_col(line), F.lit(schema), {"escape": '"', "columnNameOfCorruptRecord": "_malformed"})
    fields = F.array(*[F.coalesce(row[name], F.lit("")) for name in names])
    # An empty line is one empty field, which the parser doesn't call malformed.
    return F.when(row["_malformed"].isNull() & ((_col(line) != "") | F.lit(n_fields == 1)), fields)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, NULL when the array is shorter."""
    return F.get(fields, position - 1)


def strict_day(text: Column | str) -> Column:
    """A real calendar day written exactly yyyy-MM-dd, else NULL.

    Lenient forms such as ``2020-3-5``, ``2020-02-30`` or trailing text are rejected, and so
    is year 0000, which the Gregorian calendar does not have.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DAY_PATTERN) & ~t.startswith("0000"), F.try_to_date(t, "yyyy-MM-dd"))


def whole_number(text: Column | str) -> Column:
    """A 64-bit whole number with optional sign and surrounding spaces, else NULL.

    ``1.5``, ``3e2``, ``NA`` and empty text are not whole numbers; values beyond 64 bits
    are NULL rather than wrapped.
    """
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.trim(t).try_cast("bigint"))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day of a timestamp, whatever the session zone."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(_col(d))


def monday_on_or_before(d: Column | str) -> Column:
    """The Monday on or before a date (weeks start on Monday)."""
    c = _col(d)
    # dayofweek: 1 = Sunday ... 7 = Saturday, so Monday maps to 0 days back.
    return F.date_sub(c, (F.dayofweek(c) + F.lit(5)) % F.lit(7))
