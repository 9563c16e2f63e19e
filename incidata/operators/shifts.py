"""Lasting shifts in the level of monthly series.

Every series is cut into spans of steady level so that squared deviations plus
a price per span are least.  Dynamic programming finds the best cuts exactly;
a series holds one row per calendar month, so each is a small task of its own.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidata.operators import timeseries

#: Costs closer than this, relative to the whole series' squares, are equal.
TOLERANCE = 1e-11


def best_spans(totals: np.ndarray, least: int = 12, price: float = 3.0) -> list[int]:
    """Ends (exclusive) of the spans of least cost, each at least `least` months long.

    The cost is the sum of squared deviations from the spans' means plus, per
    span, `price` * v * ln(months), where v is half the mean squared change
    over 12 months.  At equal cost the fewest spans win, then the earliest cuts.
    """
    n = len(totals)
    if n < 2 * least or n <= 12:
        return [n]
    x = totals.astype(float) - np.round(totals.mean())
    sums, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x**2)))
    each = price * ((x[12:] - x[:-12]) ** 2).mean() / 2 * np.log(n)
    same = TOLERANCE * max(squares[-1], 1.0)
    # From each month on: the least cost, its number of spans, and where its first span ends.
    cost, spans, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - least, -1, -1):
        stops = np.arange(start + least, n + 1)
        deviation = squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)
        total = deviation + each + cost[stops]
        tied = stops[total <= total.min() + same]
        chosen = tied[np.argmin(spans[tied])]
        cost[start], spans[start], end[start] = total[chosen - start - least], spans[chosen] + 1, chosen
    ends = [int(end[0])]
    while ends[-1] < n:
        ends.append(int(end[ends[-1]]))
    return ends


def spans_of(series: DataFrame) -> DataFrame:
    """(region_code, first_period, last_period, months, mean_total) of the spans of every series (region_code, period, total)."""

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        totals, periods = rows["total"].to_numpy(), rows["period"].to_numpy()
        ends = best_spans(totals)
        starts = [0, *ends[:-1]]
        return pd.DataFrame({
            "region_code": rows["region_code"].iloc[0], "first_period": periods[starts], "last_period": periods[[e - 1 for e in ends]],
            "months": np.subtract(ends, starts), "mean_total": [totals[a:b].mean() for a, b in zip(starts, ends)]})

    return series.groupBy("region_code").applyInPandas(cut, "region_code string, first_period int, last_period int, months int, mean_total double")


def level_shifts(clean: DataFrame) -> DataFrame:
    """Spans of steady level per region and, with a null region code, for the nation; the latest month, which may be partial, is left out."""
    nation = timeseries.gap_filled_series(clean, []).select(F.lit(None).cast("string").alias("region_code"), "period", "total")
    regions = timeseries.gap_filled_series(clean, ["region_code"]).select("region_code", "period", "total")
    latest = clean.agg(F.max("event_date")).scalar()
    series = nation.union(regions)
    return spans_of(series.where(F.col("period") < timeseries.period_of(F.year(latest), F.month(latest))))
