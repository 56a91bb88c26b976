"""How many units of each product will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

# Days after which a sale counts half. The last one weighs all days alike.
HALF_LIVES = [14, 28, 91, 364, 1e9]


def _forecast(start: dt.date, today: dt.date, horizon: int, half_life: float) -> Column:
    """Units to expect in ``horizon`` days from ``today``: the mean of all days since ``start``, recent ones counting more."""
    keep = 0.5 ** (1 / half_life)
    known = (today - start).days
    if known <= 0:
        return F.lit(0.0)
    weights = sum(keep ** age for age in range(1, known + 1))
    age = F.datediff(F.lit(today), "day")
    sold = F.sum(F.when(age > 0, F.col("units") * F.pow(F.lit(keep), age)))
    return F.coalesce(sold, F.lit(0.0)) * (horizon / weights)


def _units(start: dt.date, horizon: int) -> Column:
    within = (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(start + dt.timedelta(horizon)))
    return F.coalesce(F.sum(F.when(within, F.col("units"))), F.lit(0))


def product_demand_forecast(df: DataFrame, horizon: int = 28, as_of: dt.datetime | None = None) -> DataFrame:
    """Units of each product sold in the ``horizon`` days from ``as_of`` (a midnight), and how many were expected.

    A product is expected to sell as it did, recent days counting more. How much
    more is learnt from the ``horizon`` days before ``as_of``: the half-life that
    would have forecast them best for all products together is taken. Nothing
    from ``as_of`` on enters a forecast. Without ``as_of`` the last ``horizon``
    days of the data are what is forecast. Codes that don't start with a digit
    are services and left out.
    """
    checkpoint_dir(df.sparkSession)
    days = df.groupBy("StockCode", F.to_date("InvoiceDate").alias("day")).agg(F.sum("Quantity").alias("units")).checkpoint(eager=True)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    today = as_of.date() if as_of else (last or dt.date(1970, 1, 1)) + dt.timedelta(1 - horizon)
    start, before = first or today, today - dt.timedelta(horizon)
    products = days.filter(F.col("StockCode").rlike("^[0-9]")).groupBy("StockCode").agg(
        F.min("day").alias("first"), _units(today, horizon).alias("ActualUnits"), _units(before, horizon).alias("recent"),
        *[_forecast(start, today, horizon, life).alias(f"next{i}") for i, life in enumerate(HALF_LIVES)],
        *[_forecast(start, before, horizon, life).alias(f"past{i}") for i, life in enumerate(HALF_LIVES)],
    ).filter(F.col("first") < F.lit(today)).checkpoint(eager=True)
    misses = products.agg(*[F.sum(F.abs(F.col(f"past{i}") - F.col("recent"))) for i in range(len(HALF_LIVES))]).first()
    # Where nothing tells them apart, all days count alike.
    best = min(reversed(range(len(HALF_LIVES))), key=lambda i: misses[i] or 0)
    return products.select("StockCode", "ActualUnits", F.col(f"next{best}").alias("ForecastUnits"))
