"""Jobs that write many results, and figures worked out by hand for a few invented lines."""

import datetime as dt
import os

import pytest

from tests.helpers import assert_same_rows
from tillroll.functions.schema import RAW_LINES_SCHEMA
from tillroll.operators import affinity, products, reports, retention, returns, rfm, trends
from tillroll.operators.cleaning import clean_sales_and_returns, clean_transactions
from tillroll.plans import analysis, jobs


def test_analysis_batch_writes_every_result(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    results = {row.Query: row for row in jobs.run_analysis_script(spark, folder).collect()}
    assert set(results) == set(jobs.ANALYSIS_QUERIES) and len(results) == 25
    for name in ("top_customers", "weekly_revenue", "country_basket_value"):
        stored = spark.read.parquet(results[name].Path).toPandas()
        assert len(stored) == results[name].Rows
        assert_same_rows(stored, getattr(analysis, name)(spark, folder).toPandas())


def test_chart_datasets_are_readable_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    results = {row.Query: row for row in jobs.build_report_datasets(spark, folder).collect()}
    assert set(results) == set(jobs.REPORT_DATASETS)
    for name, row in results.items():
        chart = spark.read.csv(row.Path, header=True, inferSchema=True, escape='"')
        expected = getattr(reports, name)(clean_transactions(jobs.read_invoice_lines(spark, folder)))
        assert chart.columns == expected.columns and chart.count() == expected.count() == row.Rows


# Invented: Ann buys in two months and returns a mug, Bob buys once.
LINES = [
    ("1", "MUG", "Mug", "4", "2011-01-05 10:00:00", "2.50", "ann", "France"),
    ("1", "TEA", "Tea", "1", "2011-01-05 10:00:00", "3.00", "ann", "France"),
    ("2", "MUG", "Mug", "2", "2011-02-01 09:00:00", "2.00", "ann", "France"),
    ("C3", "MUG", "Mug", "-1", "2011-02-02 09:00:00", "2.50", "ann", "France"),
    ("4", "MUG", "Mug", "1", "2011-01-20 12:00:00", "3.00", "bob", "Spain"),
    ("4", "TEA", "Tea", "2", "2011-01-20 12:00:00", "3.00", "bob", "Spain"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(*line, "feed", dt.datetime(2012, 1, 1)) for line in LINES], RAW_LINES_SCHEMA)


def _rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_figures_worked_out_by_hand(raw):
    clean = clean_transactions(raw)
    assert _rows(products.product_scorecard(clean), "StockCode", "Units", "Orders", "Customers", "Revenue", "RevenuePerOrder",
                 "AvgUnitPrice", "RevenueRank") == [("MUG", 7, 3, 2, 17.0, 5.67, 2.5, 1), ("TEA", 3, 2, 2, 9.0, 4.5, 3.0, 2)]
    assert _rows(trends.monthly_kpis(clean), "Month", "Revenue", "CumulativeRevenue", "Orders", "Customers", "Units",
                 "MeanBasketValue") == [(1, 22.0, 22.0, 2, 2, 8, 11.0), (2, 4.0, 26.0, 1, 1, 2, 4.0)]
    assert _rows(rfm.customer_profile(clean), "CustomerID", "Orders", "Revenue", "Units", "TenureDays", "AvgBasketValue",
                 "Recency") == [("00ann", 2, 17.0, 7, 27, 8.5, 1), ("00bob", 1, 9.0, 3, 0, 9.0, 13)]
    assert _rows(retention.cohort_retention(clean), "CohortMonth", "MonthsSince", "CohortSize", "ActiveCustomers", "RetentionPct",
                 "Revenue") == [("2011-01", 0, 2, 2, 100.0, 22.0), ("2011-01", 1, 2, 1, 50.0, 4.0)]
    assert _rows(affinity.products_bought_together(clean), "StockCode", "AlsoBought", "OrdersTogether", "Confidence", "Lift") == [
        ("MUG", "TEA", 2, 2 / 3, 1.0), ("TEA", "MUG", 2, 1.0, 1.0)]
    both = clean_sales_and_returns(raw)
    assert _rows(returns.net_product_revenue(both), "StockCode", "UnitsSold", "UnitsReturned", "NetRevenue", "ReturnedPct") == [
        ("MUG", 7, 1, 14.5, 14.29), ("TEA", 3, 0, 9.0, 0.0)]
    assert _rows(returns.match_returns_to_sales(both), "ReturnNo", "SaleNo", "Units") == [("C3", "1", 1)]
