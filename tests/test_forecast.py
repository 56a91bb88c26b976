"""Forecasts of what customers will spend, against what they did spend."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll.operators.forecast import _BUYING, _STOPPING, customer_value_forecast, expected_purchases, fit_rates
from tillroll.sources.tables import read_clean_lines


def _ranking_quality(forecast, actual):
    """Share of customer pairs that spend differently in which the one who spends more also ranks higher; ties count half."""
    more = actual[:, None] > actual
    return np.sign(forecast[:, None] - forecast)[more].mean() / 2 + 0.5


def test_forecast_ranks_better_than_past_revenue(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.1")).select("CustomerID", "InvoiceDate", "TotalLineValue").cache()
    for as_of in (None, dt.datetime(2011, 7, 1)):
        rows = customer_value_forecast(clean, as_of=as_of).toPandas()
        actual = rows["ActualRevenue"].to_numpy()
        assert rows["CustomerID"].is_unique and (rows["ForecastRevenue"] >= 0).all()
        assert _ranking_quality(rows["ForecastRevenue"].to_numpy(), actual) >= _ranking_quality(rows["PastRevenue"].to_numpy(), actual)
        assert 1 / 3 < rows["ForecastRevenue"].sum() / actual.sum() < 3

    past = clean.filter(F.col("InvoiceDate") < F.lit(as_of).cast("timestamp_ntz"))
    cut = customer_value_forecast(past, as_of=as_of).toPandas().set_index("CustomerID")["ForecastRevenue"]
    assert np.allclose(cut, rows.set_index("CustomerID")["ForecastRevenue"][cut.index]) and len(cut) == len(rows)
    assert customer_value_forecast(clean.limit(0)).count() == 0


def test_rates_are_found_again():
    # Simulated customers: all buy every 20 days on average, and half of them stop after about 100 days.
    rng = np.random.default_rng(5)
    stop = np.where(np.arange(3000) % 2, rng.exponential(100, 3000), 1e9)
    times = rng.exponential(20, (3000, 90)).cumsum(1)
    seen = times < np.minimum(stop, 360)[:, None]
    histories = pd.DataFrame({"days": seen.sum(1), "last": (times * seen).max(1), "known": 360.0, "customers": 1})
    share = fit_rates(histories)
    assert 15 < 1 / np.exp(share @ np.log(_BUYING)) < 27
    coming = ((times >= 360) & (times < 450) & (times < stop[:, None])).sum()
    expected = expected_purchases(histories["days"], histories["last"], histories["known"], share, 90)
    assert 0.85 < expected.sum() / coming < 1.15 and len(share) == len(_STOPPING)
