"""Expected victims per locality and month, for places with few incidents each.

A single locality has too few victims a month to fit a model of its own, so all
localities share one linear model of a few rates.  Each forecast month has its
own coefficients, fitted on the months before it only: past forecasts therefore
are what would have been published at the time, and measure the model honestly.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidata.operators import timeseries
from incidata.session import reliable_checkpoint

RATES = ("year_rate", "long_rate", "quarter_rate", "seasonal_rate")
# With little to learn from, the forecast is the mean of the last 12 months.
PRIOR = np.array([1.0, 0.0, 0.0, 0.0])
PRIOR_WEIGHT = 50.0


def locality_rates(series: DataFrame, key: str = "locality_code") -> DataFrame:
    """Monthly rates known before each month of a gap-filled series, and the month's total.

    Means of the 12, 36 and 3 months before, and the 12-month mean times the
    month's usual share of a year over all places together.  Months before a
    place's first count as zero.  A place's first month has nothing before it
    and is left out.
    """
    before = Window.partitionBy(key).orderBy("period")
    nation = series.groupBy("period").agg(F.sum("total").alias("total"))
    months = Window.orderBy("period")  # one row per calendar month, whatever the input's size
    same_month = sum(F.lag("total", n).over(months) for n in (12, 24, 36))
    three_years = F.sum("total").over(months.rowsBetween(-36, -1))
    season = nation.select("period", F.coalesce(F.try_divide(12 * same_month, three_years), F.lit(1.0)).alias("season"))

    def mean_of(n: int):
        return F.sum("total").over(before.rowsBetween(-n, -1)) / n

    rates = series.select(
        key, "period", "total", mean_of(12).alias("year_rate"), mean_of(36).alias("long_rate"), mean_of(3).alias("quarter_rate"))
    return (
        rates.where(F.col("year_rate").isNotNull())
        .join(F.broadcast(season), "period")
        .withColumn("seasonal_rate", F.col("year_rate") * F.col("season"))
    )


def monthly_moments(rates: DataFrame) -> dict[int, np.ndarray]:
    """Per period, the sums of products of all rates and the total that least squares needs.

    Victims vary about as much as their expected number, so each row weighs
    the less the more victims its place has.
    """
    columns = [*RATES, "total"]
    weight = 1 / (F.abs("long_rate") + F.abs("year_rate") + 0.1)
    products = [F.sum(weight * F.col(a) * F.col(b)) for a in columns for b in columns]
    found = rates.groupBy("period").agg(F.array(*products).alias("products")).collect()
    return {r.period: np.array(r.products).reshape(len(columns), -1) for r in found}


def fitted_weights(moments: dict[int, np.ndarray], period: int, months: int) -> np.ndarray:
    """Coefficients of the rates for `period`, from the `months` latest periods before it."""
    known = sorted(p for p in moments if p < period)[-months:]
    total = sum((moments[p] for p in known), np.zeros((len(RATES) + 1,) * 2))
    ridge = PRIOR_WEIGHT * np.eye(len(RATES))
    return np.linalg.solve(total[:-1, :-1] + ridge, total[:-1, -1] + ridge @ PRIOR)


def locality_risk(clean: DataFrame, past_months: int = 12, training_months: int = 60) -> DataFrame:
    """Expected and actual victims of every known locality in the latest month and `past_months` before it.

    The latest month may be partial: its actual value is null.  A locality is
    known once it had an incident in an earlier month; incidents without a
    locality code only help to find the latest month.  No incidents give no
    rows.  Only sums per month reach the driver.
    """
    series = reliable_checkpoint(timeseries.gap_filled_series(clean, ["locality_code"]))
    latest = series.agg(F.max("period")).scalar()
    first_needed = timeseries.add_months_to_period(latest, F.lit(-past_months - training_months))
    rates = reliable_checkpoint(locality_rates(series).where(F.col("period") >= first_needed))
    moments = monthly_moments(rates)
    weights = [(p, *fitted_weights(moments, p, training_months).tolist()) for p in sorted(moments)[-past_months - 1:]]
    names = [f"of_{r}" for r in RATES]
    model = clean.sparkSession.createDataFrame(weights, "period int, " + ", ".join(f"{n} double" for n in names))
    expected = sum(F.col(r) * F.col(n) for r, n in zip(RATES, names))
    return rates.join(F.broadcast(model), "period").select(
        "period",
        "locality_code",
        F.greatest(expected, F.lit(0.0)).alias("expected"),
        F.when(F.col("period") < latest, F.col("total")).alias("actual"),
    )
