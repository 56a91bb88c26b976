"""Semantics on a small invented fixture: every cleaning rule and the grains of the basket queries."""

import datetime as dt
import math

import pytest

from tillroll.functions.schema import RAW_LINES_SCHEMA
from tillroll.operators import baskets, customers, lines, quality, reports, trends, countries
from tillroll.operators.cleaning import clean_transactions, rejected_lines

RECEIVED = dt.datetime(2012, 1, 1)

# Invented rows; padding and case are deliberate.
ROWS = [
    ("1001", "a1", " t-light holder ", "2", "2011-01-02 10:00:00", "5.00", "42", "Germany"),
    ("1001", "A1", "T-LIGHT HOLDER", "2", "2011-01-02 10:00:00", "5.00", "00042", "Germany"),
    ("1001", "B2", "POPPY'S MUG", "4", "2011-01-02 10:00:00", "5.00", "42", "Germany"),
    ("1001", "C3", "3D CARD", "6", "2011-01-02 10:01:00", "5.00", "42", "Germany"),
    ("1002", "A1", "T-LIGHT HOLDER", "2", "2011-12-31 09:00:00", "5.00", "42", "Germany"),
    ("1003", "D4", None, "1", "2011-12-31 00:00:00", "0.125", "42", "France"),
    ("c1004", "A1", "T-LIGHT HOLDER", "1", "2011-11-04 12:00:00", "5.00", "123456", "France"),
    ("C1005", "A1", "T-LIGHT HOLDER", "-1", "2011-11-05 12:00:00", "5.00", "42", "Germany"),
    ("1006", "A1", "T-LIGHT HOLDER", "1", "2011-11-05 12:00:00", "5.00", None, "Germany"),
    ("1007", "A1", "T-LIGHT HOLDER", "0", "2011-11-05 12:00:00", "5.00", "42", "Germany"),
    ("1008", "A1", "T-LIGHT HOLDER", "1", "2011-11-05 12:00:00", "NaN", "42", "Germany"),
    ("1009", "A1", "T-LIGHT HOLDER", "1", "unknown", "5.00", "42", "Germany"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([r + ("feed-1", RECEIVED) for r in ROWS], RAW_LINES_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_transactions(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel(raw):
    got = [(r.Step, r.Rule, r.Removed, r.Remaining) for r in quality.cleaning_funnel(raw).orderBy("Step").collect()]
    assert [g[3] for g in got] == [12, 11, 10, 8, 7, 6]
    assert [g[1] for g in got] == ["raw", "cancellation", "no_customer", "not_positive", "bad_date", "duplicate"]


def test_rejected_reasons(raw):
    got = sorted((r.InvoiceNo, r.Reason) for r in rejected_lines(raw).collect())
    assert got == [("1006", "no_customer"), ("1007", "not_positive"), ("1008", "not_positive"),
                   ("1009", "bad_date"), ("C1005", "cancellation")]


def test_normalisation(clean):
    got = {(r.InvoiceNo, r.StockCode): r for r in clean.collect()}
    first = got[("1001", "A1")]
    assert (first.Description, first.CustomerID) == ("T-Light Holder", "00042")
    assert got[("1001", "B2")].Description == "Poppy'S Mug"
    assert got[("1001", "C3")].Description == "3D Card"
    assert got[("1003", "D4")].Description is None
    assert float(got[("1003", "D4")].TotalLineValue) == 0.12
    assert got[("c1004", "A1")].CustomerID == "123456"
    assert clean.count() == 6


def test_summary(clean):
    r = quality.summarize_dataset(clean).first()
    assert (r.Rows, r.Customers, r.Invoices, r.StockCodes, r.Countries, r.Revenue) == (6, 2, 4, 4, 2, 75.12)


def test_lines_between_excludes_last_day_after_midnight(clean):
    got = [r.InvoiceNo for r in lines.lines_between(clean).collect()]
    assert got == ["c1004", "1003"]
    whole = [r.InvoiceNo for r in lines.lines_between_whole_days(clean).collect()]
    assert whole == ["c1004", "1003", "1002"]


def test_weekday_customers(clean):
    assert rows(lines.weekday_customers(clean, "Friday")) == [("123456", "France")]


def test_country_basket_value_grains(clean):
    assert rows(baskets.country_basket_value(clean)) == [("Germany", 47.5, 1)]
    assert rows(baskets.country_basket_value(clean, per_invoice=True)) == [("Germany", 35.0, 1)]


def test_top_customers(clean):
    assert rows(customers.top_customers(clean)) == [
        ("00042", "Germany", 2, 70.0), ("123456", "France", 1, 5.0), ("00042", "France", 1, 0.12)]


def test_customer_basket_profile_averages_span_countries(clean):
    got = {(r.CustomerID, r.Country): (r.AvgBasketValue, r.AvgBasketQty) for r in
           customers.customer_basket_profile(clean).collect()}
    assert got[("00042", "Germany")] == got[("00042", "France")] == (23.37, 5.0)


def test_purchase_frequency_tenure(clean):
    got = {(r.CustomerID, r.Country): r.TenureDays for r in customers.purchase_frequency(clean).collect()}
    assert got[("00042", "Germany")] == 363


def test_largest_baskets_split_invoice_with_two_times(clean):
    got = [r.InvoiceNo for r in baskets.largest_baskets(clean).collect()]
    assert len(got) == 5 and got.count("1001") == 2


def test_basket_summary(clean):
    assert rows(baskets.basket_summary(clean)) == [(4, 18.78, 0.12, 60.0, 4.0)]


def test_weekly_revenue_calendar_year(clean):
    got = rows(trends.weekly_revenue(clean))
    assert (2011, 44, 1, 5.0) in got and (2011, 52, 3, 70.12) in got
    iso = rows(trends.weekly_revenue_iso(clean))
    assert (2010, 52, 1, 60.0) in iso


def test_revenue_share(clean):
    assert rows(countries.country_revenue_share(clean)) == [("Germany", 70.0, 93.18), ("France", 5.12, 6.82)]


def test_report_top_customers_ascending(clean):
    assert rows(reports.report_top_customers(clean)) == [("123456", 5.0), ("00042", 70.12)]


def test_cumulative_ends_at_total(clean):
    last = trends.cumulative_monthly_revenue(clean).collect()[-1]
    assert math.isclose(last.CumulativeRevenue, 75.12)


def test_empty_input(spark):
    empty = clean_transactions(spark.createDataFrame([], RAW_LINES_SCHEMA))
    assert rows(baskets.basket_summary(empty)) == [(0, None, None, None, None)]
    assert quality.profile_clean_columns(empty).filter("NullPct != 0").count() == 0


def test_odd_numbers_and_padding(spark):
    # Invented rows: tab padding, blank customer, fractional quantity, unreadable price.
    odd = [
        ("\t2001 ", " x9 ", "\tmug\t", "0.5", "2011-03-01", "2.00", " ", " France"),
        ("2002", "x9", "mug", "12.0", "2011-03-01T10:30", "1.5", "7", "France"),
        ("2003", "x9", "mug", "1", "2011-02-30 10:00:00", "1.5", "7", "France"),
        ("2004", "x9", "mug", "1", "2011-03-01 10:00:00", "1,95", "7", "France"),
        (None, "x9", "mug", "3", "2011-03-02 10:00:00", "1.00", "7", "France"),
    ]
    df = spark.createDataFrame([r + ("feed", RECEIVED) for r in odd], RAW_LINES_SCHEMA)
    got = {r.InvoiceNo: r for r in clean_transactions(df).collect()}
    assert set(got) == {"2001", "2002", None}
    assert (got["2001"].Quantity, got["2001"].CustomerID, got["2001"].StockCode) == (0, "00000", "X9")
    assert (got["2001"].Description, got["2001"].Country) == ("Mug", "France")
    assert got["2001"].InvoiceDate == dt.datetime(2011, 3, 1)
    assert (got["2002"].Quantity, float(got["2002"].TotalLineValue)) == (12, 18.0)
    assert got["2002"].InvoiceDate == dt.datetime(2011, 3, 1, 10, 30)


def test_tied_rank_leaves_gap(spark):
    # Invented customers with tied revenue in one country.
    data = [("1", "a", "A", "1", "2011-01-01", "10", c, "X") for c in ("11111", "22222")]
    data.append(("2", "a", "A", "1", "2011-01-01", "5", "33333", "X"))
    df = clean_transactions(spark.createDataFrame([r + ("f", RECEIVED) for r in data], RAW_LINES_SCHEMA))
    got = sorted(rows(customers.customer_rank_in_country(df)))
    assert [g[3] for g in got] == [1, 1, 3]


def test_label_cut_after_choosing(spark):
    # Invented descriptions sharing their first 40 characters.
    long_a = "A" * 40 + " first"
    long_b = "A" * 40 + " second"
    data = [("1", "a", long_a, "1", "2011-01-01", "10", "1", "X"), ("2", "b", long_b, "1", "2011-01-01", "20", "1", "X")]
    df = clean_transactions(spark.createDataFrame([r + ("f", RECEIVED) for r in data], RAW_LINES_SCHEMA))
    got = rows(reports.report_top_products(df))
    label = "A" + "a" * 39
    assert [g[0] for g in got] == [label, label] and [g[1] for g in got] == [10.0, 20.0]
