"""Turning points: the days on which a location's daily cases change level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cost of each segment, so that a new one has to improve the fit by more than this.
SEGMENT_COST = 10.0


def _make_divider(cost: float):
    # Built in a closure so that the function travels to Python workers by value.
    import numpy as np
    import pandas as pd

    def starts(x: np.ndarray) -> list[int]:
        """First position of each segment of the division of ``x`` with the smallest total cost.

        ``best[i]`` is the cost of the days from i on. It is found from the end, so that of equally
        cheap divisions the one with fewer segments and then earlier starts can be told at once.
        """
        n = len(x)
        x = x - x.mean()
        sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
        best, count, then = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        for i in range(n - 1, -1, -1):
            ends = np.arange(i + 1, n + 1)
            fit = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
            total = cost + np.maximum(fit, 0) + best[ends]
            # Sums are rounded, so costs this close count as equal.
            equal = np.flatnonzero(total <= total.min() * (1 + 1e-10) + 1e-9)
            choice = equal[np.argmin(count[ends[equal]])]
            best[i], count[i], then[i] = total[choice], count[ends[choice]] + 1, ends[choice]
        found, at = [], 0
        while at < n:
            found.append(at)
            at = then[at]
        return found

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        cases = days["new_cases"].to_numpy(np.float64)
        first = starts(np.sqrt(np.maximum(cases, 0)))
        after = [*first[1:], len(days)]
        return pd.DataFrame({
            "location": days["location"][0],
            "start_date": days["date"].iloc[first].to_list(),
            "end_date": days["date"].iloc[[end - 1 for end in after]].to_list(),
            "mean_cases": [cases[a:b].mean() for a, b in zip(first, after, strict=True)],
        })

    return divide


def steady_stretches(daily: DataFrame, segment_cost: float = SEGMENT_COST) -> DataFrame:
    """Divide each location's daily series into the best-fitting stretches of steady counts.

    ``daily`` has one row per location and day (see ``totals.daily_counts``); days without a count are
    ignored. The square root of a day's cases (0 for negative ones) is compared with its stretch's
    mean, since the spread of counts grows with their size. The sum of squared differences plus
    ``segment_cost`` for each stretch is the smallest possible. Of equal divisions the one with
    fewer stretches wins, then the one that starts the next stretch earlier. Returns ``location, start_date,
    end_date, mean_cases``.

    A series has one row per calendar day, whatever the number of reports, so each fits in a task.
    """
    usable = daily.where(F.col("new_cases").isNotNull()).select("location", "date", "new_cases")
    return usable.groupBy("location").applyInPandas(
        _make_divider(segment_cost), "location string, start_date date, end_date date, mean_cases double"
    )
