"""Physical plans: filters and projections reach the scan, sums are partial before the
shuffle, lookups are broadcast, and no Python runs in the totals."""

from __future__ import annotations

import contextlib
import io

from epiflow.plans import catalog


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_windowed_totals_push_filters_and_prune_columns(spark, data_root):
    p = plan(catalog.total_cases_by_location(spark, f"{data_root}/sf0.001"))
    pushed = next(line for line in p.splitlines() if "PushedFilters" in line)
    for f in ["IsNotNull(date)", "IsNotNull(location)", "IsNotNull(new_cases)",
              "GreaterThanOrEqual(date,2020-01-01)", "LessThanOrEqual(date,2020-04-08)",
              "Not(In(location, [International,World]))"]:
        assert f in pushed, (f, pushed)
    assert "ReadSchema: struct<date:date,location:string,new_cases:bigint>" in p
    assert "partial_sum" in p
    assert "Python" not in p


def test_rates_aggregate_before_a_broadcast_join(spark, data_root):
    p = plan(catalog.cases_per_million(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "partial_sum" in p
    assert "partial_max_by" in plan(catalog.population_lookup(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<location:string,new_cases:bigint>" in p
    assert "Python" not in p


def test_series_windows_run_on_daily_rows(spark, data_root):
    p = plan(catalog.seven_day_average_cases(spark, f"{data_root}/sf0.001"))
    tree = p.split("\n\n")[0]
    assert tree.index("Window") < tree.index("HashAggregate")
    assert "partial_sum" in p


def test_only_the_name_key_uses_python(spark, data_root):
    p = plan(catalog.location_spelling_variants(spark, f"{data_root}/sf0.001"))
    assert "ArrowEvalPython" in p
    assert "BatchEvalPython" not in p


def test_doubling_time_runs_python_only_on_daily_averages(spark, data_root):
    tree = plan(catalog.doubling_time_by_location(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    python_at = tree.index("FlatMapGroupsInPandas")
    assert python_at < tree.index("Window") < tree.index("HashAggregate")
    assert "BatchEvalPython" not in tree
