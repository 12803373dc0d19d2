"""Every job with reference SQL returns exactly what the SQL returns, on two table sets.

``sf0.001`` is the small regular set; ``odd`` holds nulls, repeated rows and repeated keys.
Floating-point values are compared to 10 significant digits, since summation order differs.
"""

from __future__ import annotations

import pytest

from epiflow.plans import catalog, sql
from tests.compare import diff, duckdb_rows

BATCH_JOBS = [name for name in sql.names() if hasattr(catalog, name)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    result = getattr(catalog, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql.load(name))
    assert result.columns == cols
    only_spark, only_sql = diff([tuple(r) for r in result.collect()], expected, digits=10)
    assert not only_spark and not only_sql, (list(only_spark)[:5], list(only_sql)[:5])
