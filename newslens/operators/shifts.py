"""Lasting changes in how much a country is covered."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewest months between two changes.
SHORTEST = 3
_PERIODS = "country string, first int, last int, mean_mentions double, change double"


def cheapest_cut(series: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First month of each period of the cheapest cut of a series into periods of at least ``shortest`` months.

    A cut costs the squared deviations from its periods' means, plus ln n times
    the mean squared monthly change for each period. On a tie the cut with fewer
    periods stands, then the one whose first differing start is earlier. The best
    cut of each opening part of the series is extended from shorter ones, so all
    cuts are considered in time that grows with the square of the months.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    # Deviations from the overall mean keep the sums of squares small, and so exact enough to tell ties.
    total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (series - series.mean(), (series - series.mean()) ** 2))
    price = math.log(n) * np.mean(np.diff(series) ** 2)
    near = 1e-10 * (squares[-1] + price)
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if best[start] is None:
                continue
            cost = best[start][0] + squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start) + price
            starts = [*best[start][1], start]
            now = best[end]
            if now is None or cost < now[0] - near or (cost <= now[0] + near and (len(starts), starts) < (len(now[1]), now[1])):
                best[end] = cost, starts
    return best[n][1]


def _periods(rows: pd.DataFrame) -> pd.DataFrame:
    series = np.zeros(rows["months"].iloc[0])
    series[rows["at"]] = rows["mentions"]
    starts = cheapest_cut(series)
    ends = [*starts[1:], len(series)]
    means = pd.Series([series[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame({"country": rows["country"].iloc[0], "first": starts, "last": [e - 1 for e in ends], "mean_mentions": means, "change": means.diff()})


def coverage_shifts(country_months: DataFrame) -> DataFrame:
    """Periods of steady coverage per country, each with its mean monthly mentions and the change from the period before.

    ``country_months`` has the ``mentions`` per ``country`` and ``mention_month``.
    Every country's series runs from the table's first to its last month, with 0
    where it has no row. A task gets one country's months.
    """
    every = Window.partitionBy()  # one row per country and month
    month = F.months_between("mention_month", "start").cast("int")
    rows = country_months.withColumn("start", F.min("mention_month").over(every)).withColumn("at", month)
    rows = rows.withColumn("months", F.max("at").over(every) + 1).where("country IS NOT NULL")
    start = rows.select("country", "start").distinct()
    periods = rows.groupBy("country").applyInPandas(_periods, _PERIODS).join(start, "country")
    return periods.select(
        "country", F.add_months("start", F.col("first")).alias("start_month"), F.add_months("start", F.col("last")).alias("end_month"), "mean_mentions", "change"
    )
