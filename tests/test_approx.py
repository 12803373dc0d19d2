"""Approximate figures stay within their stated bounds, checked against exact answers."""

from __future__ import annotations

import math
from epiflow.plans import catalog
from epiflow.sources import tables


def test_quantiles_are_values_of_the_right_rank(spark, data_root):
    tables_dir = f"{data_root}/odd"
    values = sorted(
        r.cases_per_million for r in catalog.cases_per_million(spark, tables_dir).collect()
        if r.cases_per_million is not None
    )
    n = len(values)
    got = {r.q: r.value for r in catalog.approx_rate_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, v
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
