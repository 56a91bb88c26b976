"""Forecasts of units sold, against what did sell."""

import datetime as dt
import os

import numpy as np
import pytest

from tillroll.operators.demand import product_demand_forecast
from tillroll.sources.tables import read_clean_lines

SCHEMA = "StockCode string, Quantity int, InvoiceDate timestamp_ntz"


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return read_clean_lines(spark, os.path.join(data_dir, "sf0.1")).select("StockCode", "Quantity", "InvoiceDate").cache()


@pytest.mark.parametrize("as_of", [None, dt.datetime(2011, 4, 1), dt.datetime(2011, 9, 1)])
def test_forecast_is_no_worse_than_the_mean(clean, as_of):
    found = product_demand_forecast(clean, as_of=as_of).toPandas().set_index("StockCode")
    lines = clean.toPandas()
    lines = lines[lines["StockCode"].str.match("[0-9]", na=False)]
    today = as_of or lines["InvoiceDate"].max().normalize() + dt.timedelta(1 - 28)
    past = lines[lines["InvoiceDate"] < today].groupby("StockCode")["Quantity"].sum()
    coming = lines[(lines["InvoiceDate"] >= today) & (lines["InvoiceDate"] < today + dt.timedelta(28))]
    actual = coming.groupby("StockCode")["Quantity"].sum().reindex(past.index, fill_value=0)
    assert found.index.is_unique and found["ActualUnits"].sort_index().equals(actual.astype("int64").rename("ActualUnits"))
    mean = past / (today - lines["InvoiceDate"].min().normalize()).days * 28
    assert (found["ForecastUnits"] >= 0).all()
    assert (found["ForecastUnits"] - actual).abs().sum() <= 1.02 * (mean - actual).abs().sum()
    assert 1 / 3 < found["ForecastUnits"].sum() / actual.sum() < 3


def test_recent_days_count_more_when_demand_moves(spark):
    # Made-up sales: 1 a day until June, 10 a day from then on.
    start = dt.datetime(2011, 1, 1, 9)
    rows = [("1", 1 if day < 150 else 10, start + dt.timedelta(day)) for day in range(300)] + [("POST", 5, start)]
    as_of = dt.datetime(2011, 9, 1)
    (row,) = product_demand_forecast(spark.createDataFrame(rows, SCHEMA), as_of=as_of).collect()
    assert row["ActualUnits"] == 280 and 260 < row["ForecastUnits"] <= 280
    (cut,) = product_demand_forecast(spark.createDataFrame([row for row in rows if row[2] < as_of], SCHEMA), as_of=as_of).collect()
    assert cut["ActualUnits"] == 0 and np.isclose(cut["ForecastUnits"], row["ForecastUnits"])
    assert product_demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
