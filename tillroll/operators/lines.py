"""Line-level lookups over the clean lines: previews, filters and date ranges.

These read few columns; the column selection and the filters reach the Parquet
scan of a stored clean table (see ``tillroll.sources.files.read_fact_table``),
and date-range filters also prune its ``Year``/``Month`` folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.schema import CLEAN_COLUMNS
from tillroll.operators.cleaning import with_clean_lines


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` clean lines with all their columns."""
    return df.select(*CLEAN_COLUMNS).limit(n)


def country_lines(df: DataFrame, country: str = "Germany", n: int = 50) -> DataFrame:
    """The ``n`` newest lines of one country (exact, case-sensitive match)."""
    return (
        df.filter(F.col("Country") == country)
        .select(*_COUNTRY_LINE_COLUMNS)
        .orderBy(F.col("InvoiceDate").desc(), *[F.col(c).asc_nulls_first() for c in _COUNTRY_LINE_COLUMNS[2:]],
                 F.col("InvoiceNo").asc_nulls_first())
        .limit(n)
        .select(*_COUNTRY_LINE_COLUMNS)
    )


_COUNTRY_LINE_COLUMNS = ["InvoiceNo", "InvoiceDate", "CustomerID", "Description", "Quantity", "UnitPrice", "TotalLineValue"]

COUNTRY_LINES_SQL = with_clean_lines(
    """
SELECT InvoiceNo, InvoiceDate, CustomerID, Description, Quantity, UnitPrice, TotalLineValue
FROM clean WHERE Country = 'Germany'
ORDER BY InvoiceDate DESC, CustomerID ASC NULLS FIRST, Description ASC NULLS FIRST, Quantity ASC NULLS FIRST,
         UnitPrice ASC NULLS FIRST, TotalLineValue ASC NULLS FIRST, InvoiceNo ASC NULLS FIRST
LIMIT 50
"""
)


def high_value_lines(df: DataFrame, above: float = 500) -> DataFrame:
    """Every line worth strictly more than ``above``, largest first."""
    return (
        df.filter(F.col("TotalLineValue") > F.lit(above))
        .orderBy(F.col("TotalLineValue").desc())
        .select("InvoiceNo", "CustomerID", "Description", "Quantity", "UnitPrice", "TotalLineValue", "Country")
    )


HIGH_VALUE_LINES_SQL = with_clean_lines(
    """
SELECT InvoiceNo, CustomerID, Description, Quantity, UnitPrice, TotalLineValue, Country
FROM clean WHERE TotalLineValue > 500 ORDER BY TotalLineValue DESC
"""
)


def _as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def _ntz(value: dt.datetime):
    """A zone-free timestamp literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _month_bounds(start: dt.datetime, end: dt.datetime):
    """A filter on the stored ``Year``/``Month`` columns covering ``[start, end]``; it prunes folders."""
    first = start.year * 12 + start.month - 1
    last = end.year * 12 + end.month - 1
    key = F.col("Year").cast("int") * 12 + F.col("Month").cast("int") - 1
    return key.between(first, last)


def lines_between(df: DataFrame, start="2011-11-01 00:00:00", end="2011-12-31 00:00:00") -> DataFrame:
    """Lines whose ``InvoiceDate`` lies between two instants, both included; oldest first.

    With the default bounds, sales later on 31 December are outside the range;
    ``lines_between_whole_days`` counts whole days instead.
    """
    lo, hi = _as_timestamp(start), _as_timestamp(end)
    return (
        df.filter(_month_bounds(lo, hi))
        .filter(F.col("InvoiceDate").between(_ntz(lo), _ntz(hi)))
        .orderBy("InvoiceDate")
        .select("InvoiceNo", "InvoiceDate", "CustomerID", "TotalLineValue")
    )


LINES_BETWEEN_SQL = with_clean_lines(
    """
SELECT InvoiceNo, InvoiceDate, CustomerID, TotalLineValue FROM clean
WHERE InvoiceDate BETWEEN TIMESTAMP '2011-11-01 00:00:00' AND TIMESTAMP '2011-12-31 00:00:00'
ORDER BY InvoiceDate
"""
)


def lines_between_whole_days(df: DataFrame, start="2011-11-01", end="2011-12-31") -> DataFrame:
    """Lines from the first day through the whole last day; oldest first."""
    lo = _as_timestamp(start)
    last = _as_timestamp(end)
    hi = dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1)
    return (
        df.filter(_month_bounds(lo, last))
        .filter((F.col("InvoiceDate") >= _ntz(lo)) & (F.col("InvoiceDate") < _ntz(hi)))
        .orderBy("InvoiceDate")
        .select("InvoiceNo", "InvoiceDate", "CustomerID", "TotalLineValue")
    )


LINES_BETWEEN_WHOLE_DAYS_SQL = with_clean_lines(
    """
SELECT InvoiceNo, InvoiceDate, CustomerID, TotalLineValue FROM clean
WHERE InvoiceDate >= TIMESTAMP '2011-11-01 00:00:00' AND InvoiceDate < TIMESTAMP '2012-01-01 00:00:00'
ORDER BY InvoiceDate
"""
)


def weekday_customers(df: DataFrame, day: str = "Friday") -> DataFrame:
    """Distinct customer-country pairs with a line on the given weekday."""
    return df.filter(F.col("DayOfWeek") == day).select("CustomerID", "Country").distinct()


WEEKDAY_CUSTOMERS_SQL = with_clean_lines(
    "SELECT DISTINCT CustomerID, Country FROM clean WHERE DayOfWeek = 'Friday'"
)
