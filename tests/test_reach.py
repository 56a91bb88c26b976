"""Customers of any period from daily summaries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.operators.reach import customers_between, daily_customers
from tillroll.plans import jobs
from tillroll.sources.tables import read_clean_lines


def test_estimates_are_close_for_months_and_other_periods(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clean = read_clean_lines(spark, folder).select("CustomerID", "InvoiceDate").toPandas()
    clean["month"] = clean["InvoiceDate"].dt.strftime("%Y-%m")
    rows = jobs.active_customers_any_period(spark, folder).collect()
    months = clean["month"].nunique()
    assert len(rows) == months * (months + 1) // 2
    for row in rows:
        exact = clean.loc[clean["month"].between(row.FirstMonth, row.LastMonth), "CustomerID"].nunique()
        assert abs(row.Customers - exact) <= max(2, 0.05 * exact)

    first, last = dt.date(2011, 3, 9), dt.date(2011, 7, 2)
    exact = clean.loc[clean["InvoiceDate"].dt.date.between(first, last), "CustomerID"].nunique()
    summaries = daily_customers(read_clean_lines(spark, folder))
    assert abs(customers_between(summaries, first, last).first()[0] - exact) <= max(2, 0.05 * exact)
    assert customers_between(summaries.filter(F.lit(False)), first, last).first()[0] == 0
