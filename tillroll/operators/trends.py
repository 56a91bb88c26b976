"""Revenue over time: weekdays, weeks and months.

Time groups are few (seven weekdays, about 53 weeks and 12 months a year), so
windows over the per-month aggregate, such as the running total, run on a
handful of rows after the lines have been reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_year, weekday_position
from tillroll.functions.money import average_money, money
from tillroll.operators import sqltext as q
from tillroll.operators.baskets import invoice_parts
from tillroll.operators.cleaning import with_clean_lines

_WEEKDAY_ORDER_SQL = (
    "list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], DayOfWeek)"
)


def weekday_revenue(df: DataFrame) -> DataFrame:
    """Orders and revenue per day of the week, Monday first; days without sales are absent."""
    return (
        df.groupBy("DayOfWeek")
        .agg(F.countDistinct("InvoiceNo").alias("TotalTransactions"), F.sum("TotalLineValue").alias("Revenue"))
        .orderBy(weekday_position(F.col("DayOfWeek")))
        .select("DayOfWeek", "TotalTransactions", money(F.col("Revenue")).alias("TotalRevenue"))
    )


WEEKDAY_REVENUE_SQL = with_clean_lines(
    f"""
SELECT DayOfWeek, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalTransactions,
       {q.money('sum(TotalLineValue)')} AS TotalRevenue
FROM clean GROUP BY DayOfWeek ORDER BY {_WEEKDAY_ORDER_SQL}
"""
)


def monthly_revenue(df: DataFrame) -> DataFrame:
    """Per ``(Year, Month, MonthName)``: exact revenue as ``Revenue``."""
    return df.groupBy("Year", "Month", "MonthName").agg(F.sum("TotalLineValue").alias("Revenue"))


def _running_total(col: str):
    window = Window.orderBy("Year", "Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(window)


def cumulative_monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per month and the running total from the first month, in calendar order."""
    return (
        monthly_revenue(df)
        .withColumn("Running", _running_total("Revenue"))
        .orderBy("Year", "Month")
        .select(
            "Year",
            "Month",
            "MonthName",
            money(F.col("Revenue")).alias("MonthlyRevenue"),
            money(F.col("Running")).alias("CumulativeRevenue"),
        )
    )


CUMULATIVE_MONTHLY_REVENUE_SQL = with_clean_lines(
    f"""
, m AS (SELECT Year, Month, MonthName, sum(TotalLineValue) AS rev FROM clean GROUP BY Year, Month, MonthName)
SELECT Year, Month, MonthName, {q.money('rev')} AS MonthlyRevenue,
       {q.money('sum(rev) OVER (ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS CumulativeRevenue
FROM m ORDER BY Year, Month
"""
)


def weekly_revenue(df: DataFrame) -> DataFrame:
    """Orders and revenue per calendar ``Year`` and ISO ``WeekNo`` (so early January can share week 52)."""
    return (
        df.groupBy("Year", "WeekNo")
        .agg(F.countDistinct("InvoiceNo").alias("Transactions"), F.sum("TotalLineValue").alias("Revenue"))
        .orderBy("Year", "WeekNo")
        .select("Year", "WeekNo", "Transactions", money(F.col("Revenue")).alias("WeeklyRevenue"))
    )


WEEKLY_REVENUE_SQL = with_clean_lines(
    f"""
SELECT Year, WeekNo, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Transactions,
       {q.money('sum(TotalLineValue)')} AS WeeklyRevenue
FROM clean GROUP BY Year, WeekNo ORDER BY Year, WeekNo
"""
)


def weekly_revenue_iso(df: DataFrame) -> DataFrame:
    """Orders and revenue per ISO week, keyed by the ISO week-numbering year so each week is whole."""
    return (
        df.withColumn("IsoYear", iso_year(F.col("InvoiceDate")))
        .groupBy("IsoYear", "WeekNo")
        .agg(F.countDistinct("InvoiceNo").alias("Transactions"), F.sum("TotalLineValue").alias("Revenue"))
        .orderBy("IsoYear", "WeekNo")
        .select("IsoYear", "WeekNo", "Transactions", money(F.col("Revenue")).alias("WeeklyRevenue"))
    )


WEEKLY_REVENUE_ISO_SQL = with_clean_lines(
    f"""
SELECT CAST(isoyear(InvoiceDate) AS INTEGER) AS IsoYear, WeekNo,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Transactions, {q.money('sum(TotalLineValue)')} AS WeeklyRevenue
FROM clean GROUP BY isoyear(InvoiceDate), WeekNo ORDER BY IsoYear, WeekNo
"""
)


def top_months(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with the highest revenue: ``Year``, ``MonthName`` and ``Revenue``."""
    return (
        monthly_revenue(df)
        .orderBy(F.col("Revenue").desc(), "Year", "Month")
        .limit(n)
        .select("Year", "MonthName", money(F.col("Revenue")).alias("Revenue"))
    )


TOP_MONTHS_SQL = with_clean_lines(
    f"""
SELECT Year, MonthName, {q.money('sum(TotalLineValue)')} AS Revenue
FROM clean GROUP BY Year, Month, MonthName ORDER BY sum(TotalLineValue) DESC, Year, Month LIMIT 3
"""
)


def monthly_kpis(df: DataFrame) -> DataFrame:
    """One row per month: revenue, running revenue, orders, customers, units and mean basket value.

    A month's basket is an invoice's lines within that month (a null invoice
    number is one basket).
    """
    parts = invoice_parts(df, "Year", "Month")
    invoices = parts.groupBy("Year", "Month", "InvoiceNo").agg(
        F.sum("TotalLineValue").alias("Value"), F.sum("Quantity").alias("Units")
    )
    months = invoices.groupBy("Year", "Month").agg(
        F.sum("Value").alias("Revenue"),
        F.countDistinct("InvoiceNo").alias("Orders"),
        F.sum("Units").alias("Units"),
        F.count(F.lit(1)).alias("Baskets"),
    )
    customers = parts.groupBy("Year", "Month").agg(F.countDistinct("CustomerID").alias("Customers"))
    return (
        months.join(customers, ["Year", "Month"])
        .withColumn("Running", _running_total("Revenue"))
        .orderBy("Year", "Month")
        .select(
            "Year",
            "Month",
            money(F.col("Revenue")).alias("Revenue"),
            money(F.col("Running")).alias("CumulativeRevenue"),
            "Orders",
            "Customers",
            "Units",
            average_money(F.col("Revenue"), F.col("Baskets")).alias("MeanBasketValue"),
        )
    )


MONTHLY_KPIS_SQL = with_clean_lines(
    f"""
, i AS (SELECT Year, Month, InvoiceNo, sum(TotalLineValue) AS v FROM clean GROUP BY Year, Month, InvoiceNo),
b AS (SELECT Year, Month, count(*) AS nb, sum(v) AS sv FROM i GROUP BY Year, Month),
m AS (SELECT Year, Month, sum(TotalLineValue) AS rev, count(DISTINCT InvoiceNo) AS o,
             count(DISTINCT CustomerID) AS c, sum(Quantity) AS u FROM clean GROUP BY Year, Month)
SELECT m.Year, m.Month, {q.money('m.rev')} AS Revenue,
       {q.money('sum(m.rev) OVER (ORDER BY m.Year, m.Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS CumulativeRevenue,
       CAST(m.o AS BIGINT) AS Orders, CAST(m.c AS BIGINT) AS Customers, CAST(m.u AS BIGINT) AS Units,
       {q.avg_money('b.sv', 'b.nb')} AS MeanBasketValue
FROM m JOIN b ON m.Year = b.Year AND m.Month = b.Month ORDER BY m.Year, m.Month
"""
)
