"""Population lookup and the per-million rates that depend on it.

The population table repeats keys, sometimes with conflicting values; a plain join would
multiply a location's cases. The lookup therefore keeps one row per location, the latest
listed one (largest ``row_pos``), with a partial-aggregating ``max_by``.

The lookup is joined to the report side after that side has been aggregated to one row per
location, so the join sees two small inputs. It is broadcast only after its row count has been
checked against a bound; beyond the bound a shuffle join is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.session import cut_lineage

# Largest lookup, in rows and in bytes of text, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 200_000_000


def share_if_small(lookup: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Compute a lookup once and mark it for broadcast if it is small.

    Small means at most ``row_limit`` rows (``BROADCAST_ROW_LIMIT`` by default) and
    ``BROADCAST_BYTE_LIMIT`` bytes of text. The lookup is written to the shared checkpoint
    folder first, so neither the check nor the join computes it again. A larger one is joined by
    shuffle.
    """
    limit = BROADCAST_ROW_LIMIT if row_limit is None else row_limit
    stored = cut_lineage(lookup)
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in stored.columns), F.lit(0))
    n_rows, n_bytes = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(stored) if n_rows <= limit and n_bytes <= BROADCAST_BYTE_LIMIT else stored


def population_lookup(populations: DataFrame, order_col: str = "row_pos") -> DataFrame:
    """One population per location, the row with the largest ``order_col`` winning.

    Rows with a NULL population are ignored, so a location with only NULL populations is
    absent. Returns ``location, population, continent, row_pos``.
    """
    latest = F.max_by(F.struct("population", "continent", order_col), order_col)
    return (
        populations.where(F.col("population").isNotNull() & F.col("location").isNotNull())
        .groupBy("location")
        .agg(latest.alias("w"))
        .select("location", "w.population", "w.continent", F.col(f"w.{order_col}").alias("row_pos"))
    )


def per_million(total: Column, population: Column) -> Column:
    """``total / population * 1e6`` in double, NULL for a zero population."""
    return F.try_divide(total.cast("double"), population.cast("double")) * F.lit(1_000_000.0)


def rate_per_million(
    totals: DataFrame, lookup: DataFrame, value_col: str, out_col: str
) -> DataFrame:
    """Divide a per-location total by the population: sum first, then divide.

    ``totals`` has one row per location. Locations missing on either side are absent.
    """
    joined = totals.join(share_if_small(lookup.select("location", "population")), "location", "inner")
    return joined.select("location", per_million(F.col(value_col), F.col("population")).alias(out_col))


def counted_sum(reports: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Sum of a count per location over rows where location and the count are set."""
    return (
        reports.where(F.col("location").isNotNull() & F.col(value_col).isNotNull())
        .groupBy("location")
        .agg(F.sum(value_col).alias(out_col))
    )


def cases_per_million(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cases per million inhabitants per location over all dates, sum then divide.

    The date is not read. Returns ``location, cases_per_million``.
    """
    return rate_per_million(counted_sum(reports, "new_cases", "total"), lookup, "total", "cases_per_million")


def deaths_per_million(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deaths per million inhabitants per location over all dates.

    Returns ``location, deaths_per_million``.
    """
    return rate_per_million(counted_sum(reports, "new_deaths", "total"), lookup, "total", "deaths_per_million")


def summed_row_rates(rows: DataFrame, lookup: DataFrame, cases_col: str) -> DataFrame:
    """Each row's cases over its location's population, times a million, summed per location.

    Rows of a location with the same count have the same rate, so they are counted before the
    join. Even a location with most of the rows is then no more than one row for each distinct
    count. Returns ``location, cases_per_million``.
    """
    equal = rows.groupBy("location", F.col(cases_col).alias("cases")).agg(F.count(F.lit(1)).alias("n"))
    joined = equal.join(share_if_small(lookup.select("location", "population")), "location", "inner")
    rate = F.try_divide(F.col("cases") * F.lit(1_000_000.0), F.col("population").cast("double"))
    # A zero population makes every row's rate NULL, and the sum of NULLs stays NULL.
    return joined.groupBy("location").agg(F.sum(F.col("n") * rate).alias("cases_per_million"))


def cases_per_million_row_rates(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cases per million computed per row: each row's cases over the population, then summed.

    Returns ``location, cases_per_million``.
    """
    rows = reports.where(F.col("location").isNotNull() & F.col("new_cases").isNotNull())
    return summed_row_rates(rows, lookup, "new_cases")


def continent_totals(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cases, population and cases per million per continent.

    Each location belongs to its winning lookup row's continent and contributes its population
    once. Locations without a lookup row are left out. Returns
    ``continent, total_cases, population, cases_per_million``.
    """
    per_location = counted_sum(reports, "new_cases", "total_cases").join(
        share_if_small(lookup.select("location", "population", "continent")), "location", "inner"
    )
    return (
        per_location.groupBy("continent")
        .agg(F.sum("total_cases").alias("total_cases"), F.sum("population").alias("population"))
        .withColumn("cases_per_million", per_million(F.col("total_cases"), F.col("population")))
    )


def top_by_rate(rates: DataFrame, value_col: str, n: int = 10) -> DataFrame:
    """The ``n`` locations with the highest non-NULL rate, ties by location ascending.

    Spark plans this as a per-partition top-n followed by a merge, so no full sort is done.
    Returns ``rank, location, <value_col>`` with ranks 1 to ``n``.
    """
    order = [F.col(value_col).desc(), F.col("location").asc()]
    top = rates.where(F.col(value_col).isNotNull()).orderBy(*order).limit(n)
    # The window below sees at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "location", value_col
    )


def key_conflicts(populations: DataFrame, order_col: str = "row_pos") -> DataFrame:
    """Locations listed more than once, whether their populations disagree, and the kept value.

    Returns ``location, n_rows, n_values, conflicting, kept_population``.
    """
    kept = F.max_by("population", F.when(F.col("population").isNotNull(), F.col(order_col)))
    return (
        populations.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("population").alias("n_values"),
            kept.alias("kept_population"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "location", "n_rows", "n_values", (F.col("n_values") > 1).alias("conflicting"), "kept_population"
        )
    )


def population_match(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Which reporting locations lack a population and which population rows lack reports.

    Returns ``location, status, report_rows`` with status ``both``, ``reports_only`` or
    ``population_only``.
    """
    reported = reports.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("report_rows")
    )
    listed = (
        populations.where(F.col("population").isNotNull() & F.col("location").isNotNull())
        .select("location")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    joined = reported.join(listed, "location", "full_outer")
    status = (
        F.when(F.col("report_rows").isNotNull() & F.col("listed").isNotNull(), F.lit("both"))
        .when(F.col("report_rows").isNotNull(), F.lit("reports_only"))
        .otherwise(F.lit("population_only"))
    )
    return joined.select(
        "location", status.alias("status"), F.coalesce("report_rows", F.lit(0)).alias("report_rows")
    )


def daily_rate_per_million(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily new cases per million inhabitants per location.

    ``daily`` holds one row per location and day (see ``daily_counts``). Returns
    ``location, date, new_cases, cases_per_million`` for locations with a population; the
    rate is NULL when the day's cases are NULL or the population is 0.
    """
    joined = daily.join(share_if_small(lookup.select("location", "population")), "location", "inner")
    return joined.select(
        "location", "date", "new_cases", per_million(F.col("new_cases"), F.col("population")).alias("cases_per_million")
    )


def cumulative_rate_per_million(cumulative: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cumulative cases per million inhabitants per location and day.

    ``cumulative`` holds ``location, date, cumulative_cases`` (see
    ``totals.cumulative_counts``). Returns ``location, date, cumulative_cases,
    cases_per_million``; NULL for a zero population.
    """
    joined = cumulative.join(share_if_small(lookup.select("location", "population")), "location", "inner")
    return joined.select(
        "location",
        "date",
        "cumulative_cases",
        per_million(F.col("cumulative_cases"), F.col("population")).alias("cases_per_million"),
    )
