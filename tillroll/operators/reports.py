"""Chart datasets: the rows behind the five standard charts.

Each function returns the small, ordered dataset a chart draws; drawing is
left to the caller. ``tillroll.plans.jobs.build_report_datasets`` writes
all five in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import weekday_position
from tillroll.functions.money import money
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import with_clean_lines


def report_monthly_revenue(df: DataFrame) -> DataFrame:
    """One point per month: ``YearMonth`` (``2011-03``) and ``Revenue``, in calendar order."""
    return (
        df.groupBy("Year", "Month")
        .agg(F.sum("TotalLineValue").alias("Revenue"))
        .select(
            F.concat(F.col("Year").cast("string"), F.lit("-"), F.lpad(F.col("Month").cast("string"), 2, "0")).alias(
                "YearMonth"
            ),
            money(F.col("Revenue")).alias("Revenue"),
        )
        .orderBy("YearMonth")
    )


REPORT_MONTHLY_REVENUE_SQL = with_clean_lines(
    f"""
SELECT CAST(Year AS VARCHAR) || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') AS YearMonth,
       {q.money('sum(TotalLineValue)')} AS Revenue
FROM clean GROUP BY Year, Month ORDER BY YearMonth
"""
)


def report_top_customers(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers (all countries together) with most revenue, re-sorted ascending for drawing."""
    return (
        df.groupBy("CustomerID")
        .agg(F.sum("TotalLineValue").alias("Revenue"))
        .orderBy(F.col("Revenue").desc(), F.col("CustomerID").asc_nulls_first())
        .limit(n)
        .orderBy(F.col("Revenue").asc(), F.col("CustomerID").desc_nulls_last())
        .select("CustomerID", money(F.col("Revenue")).alias("TotalRevenue"))
    )


REPORT_TOP_CUSTOMERS_SQL = with_clean_lines(
    f"""
SELECT * FROM (
  SELECT CustomerID, {q.money('sum(TotalLineValue)')} AS TotalRevenue
  FROM clean GROUP BY CustomerID ORDER BY sum(TotalLineValue) DESC, CustomerID ASC NULLS FIRST LIMIT 10)
ORDER BY TotalRevenue ASC, CustomerID DESC NULLS LAST
"""
)


def report_top_products(df: DataFrame, n: int = 10, width: int = 40) -> DataFrame:
    """The ``n`` descriptions with most revenue (codes merged), labels cut to ``width`` characters after the cut."""
    return (
        df.groupBy("Description")
        .agg(F.sum("TotalLineValue").alias("Revenue"))
        .orderBy(F.col("Revenue").desc(), F.col("Description").asc_nulls_first())
        .limit(n)
        .orderBy(F.col("Revenue").asc(), F.col("Description").desc_nulls_last())
        .select(F.substring("Description", 1, width).alias("Description"), money(F.col("Revenue")).alias("TotalRevenue"))
    )


REPORT_TOP_PRODUCTS_SQL = with_clean_lines(
    f"""
SELECT substring(Description, 1, 40) AS Description, TotalRevenue FROM (
  SELECT Description, {q.money('sum(TotalLineValue)')} AS TotalRevenue
  FROM clean GROUP BY Description ORDER BY sum(TotalLineValue) DESC, Description ASC NULLS FIRST LIMIT 10)
ORDER BY TotalRevenue ASC
"""
)


def report_top_countries(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most revenue, re-sorted ascending for drawing."""
    return (
        df.groupBy("Country")
        .agg(F.sum("TotalLineValue").alias("Revenue"))
        .orderBy(F.col("Revenue").desc(), F.col("Country").asc_nulls_first())
        .limit(n)
        .orderBy(F.col("Revenue").asc(), F.col("Country").desc_nulls_last())
        .select("Country", money(F.col("Revenue")).alias("Revenue"))
    )


REPORT_TOP_COUNTRIES_SQL = with_clean_lines(
    f"""
SELECT * FROM (
  SELECT Country, {q.money('sum(TotalLineValue)')} AS Revenue
  FROM clean GROUP BY Country ORDER BY sum(TotalLineValue) DESC, Country ASC NULLS FIRST LIMIT 10)
ORDER BY Revenue ASC
"""
)


def report_weekday_orders(df: DataFrame) -> DataFrame:
    """Orders per day of the week, Monday first."""
    return (
        df.groupBy("DayOfWeek")
        .agg(F.countDistinct("InvoiceNo").alias("Transactions"))
        .orderBy(weekday_position(F.col("DayOfWeek")))
    )


REPORT_WEEKDAY_ORDERS_SQL = with_clean_lines(
    """
SELECT DayOfWeek, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Transactions
FROM clean GROUP BY DayOfWeek
ORDER BY list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], DayOfWeek)
"""
)
