"""What customers will spend: how often they will still buy, and how much each time.

While they are customers, people buy at a rate of their own, and some day they
silently stop. How the rates of buying and stopping are spread over all
customers is learnt from their histories; one customer's history then says how
likely each pair of rates is, and with it how many purchases are to come. A
long pause after many purchases thus means a lost customer, after few ones
only an occasional buyer.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money
from tillroll.session import checkpoint_dir, ship_package

# Purchase days and stops per day that a customer's rates may have, from once in ten years up.
BUYING_RATES = np.geomspace(1 / 3650, 1, 20)
STOPPING_RATES = np.geomspace(1 / 3650, 1 / 7, 12)
_BUYING, _STOPPING = (grid.ravel() for grid in np.meshgrid(BUYING_RATES, STOPPING_RATES))


def _chances(bought: np.ndarray, last: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each history and pair of rates, its log chance and how likely the customer then still buys.

    A history is the number of purchase days, and the days from the start of the
    records to the last of them and to today.
    """
    both, purchases = _BUYING + _STOPPING, np.log(_BUYING) * bought[:, None]
    # Either they stopped at some time since the last purchase, or they have not stopped yet.
    either = purchases + np.logaddexp(np.log(_STOPPING / both) - both * last[:, None],
                                      np.log(_BUYING / both) - both * known[:, None])
    return either, np.exp(purchases - both * known[:, None] - either)


def fit_rates(histories: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """How common each pair of rates is, by expectation maximisation over ``customers`` with equal histories."""
    chance, _ = _chances(*(histories[name].to_numpy(float) for name in ("days", "last", "known")))
    chance = np.exp(chance - chance.max(1, keepdims=True))
    weight, share = histories["customers"].to_numpy(float), np.full(len(_BUYING), 1 / len(_BUYING))
    for _ in range(rounds):
        posterior = chance * share
        share = weight @ (posterior / posterior.sum(1, keepdims=True)) / weight.sum()
    return share


def expected_purchases(days: pd.Series, last: pd.Series, known: pd.Series, share: np.ndarray, horizon: int) -> np.ndarray:
    """Purchase days to expect of each history within ``horizon`` days from today."""
    chance, staying = _chances(*(column.to_numpy(float) for column in (days, last, known)))
    posterior = np.exp(chance - chance.max(1, keepdims=True)) * share
    coming = _BUYING * -np.expm1(-_STOPPING * horizon) / _STOPPING
    return (posterior * staying) @ coming / posterior.sum(1)


def mean_weight(days: DataFrame) -> float:
    """How many purchase days of one customer it takes to say as much about their next one as the mean of all does.

    The ratio of how much the sums differ from day to day to how much they
    differ between customers, on a logarithmic scale, where a few huge orders
    don't decide it.
    """
    amount = F.ln(F.greatest(F.col("value").cast("double"), F.lit(0.01)))
    own = days.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n"), F.avg(amount).alias("mean"), F.var_pop(amount).alias("own"))
    row = own.agg(F.sum(F.col("n") * F.col("own")), F.sum(F.col("n") - 1), F.var_pop("mean"), F.avg(1 / F.col("n"))).first()
    if not row[1]:
        return 1.0
    within = row[0] / row[1]
    return min(within / max(row[2] - within * row[3], 1e-9), 1000.0)


def customer_value_forecast(df: DataFrame, horizon: int = 90, as_of: dt.datetime | None = None) -> DataFrame:
    """What each customer has spent before ``as_of`` (a midnight), spends in the ``horizon`` days after, and was expected to.

    The forecast is the number of purchase days to expect times the mean spent
    on one, drawn towards the mean of all customers where few are known.
    Nothing after ``as_of`` enters it. Without ``as_of`` the last ``horizon``
    days of the data are what is forecast.
    """
    checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    days = df.groupBy("CustomerID", F.to_date("InvoiceDate").alias("day")).agg(
        F.sum("TotalLineValue").alias("value")).checkpoint(eager=True)
    if as_of is None:
        last_day = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
        as_of = dt.datetime.combine(last_day, dt.time()) + dt.timedelta(1 - horizon)
    today, end = as_of.date(), as_of.date() + dt.timedelta(horizon)
    past = F.col("day") < F.lit(today)
    nothing = F.lit(0).cast("decimal(28,2)")
    start = days.agg(F.min("day")).first()[0] or today
    customers = days.filter(F.col("day") < F.lit(end)).groupBy("CustomerID").agg(
        F.count_if(past).alias("days"), F.max(F.when(past, F.col("day"))).alias("latest"), F.sum(F.when(past, F.col("value"))).alias("spent"),
        F.coalesce(F.sum(F.when(~past, F.col("value"))), nothing).alias("actual"),
    ).filter("days > 0").select(
        "CustomerID", "spent", "actual", "days", F.datediff("latest", F.lit(start)).alias("last"),
        F.lit((today - start).days).alias("known"))

    # Times in whole weeks: the number of different histories then depends on the calendar, not on that of customers.
    weeks = [(F.floor(F.col(name) / 7) * 7).alias(name) for name in ("last", "known")]
    histories = customers.groupBy("days", *weeks).agg(F.count(F.lit(1)).alias("customers")).toPandas()
    mean = float(customers.agg(F.sum("spent") / F.sum("days")).first()[0] or 0)
    weight = mean_weight(days.filter(past))
    share = fit_rates(histories) if len(histories) else np.zeros(len(_BUYING))

    @F.pandas_udf("double")
    def purchases(bought: pd.Series, last: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series(expected_purchases(bought, last, known, share, horizon))

    each_time = (F.col("spent").cast("double") + weight * mean) / (F.col("days") + weight)
    return customers.select(
        "CustomerID", money(F.col("spent")).alias("PastRevenue"), money(F.col("actual")).alias("ActualRevenue"),
        (purchases("days", "last", "known") * each_time).alias("ForecastRevenue"))
