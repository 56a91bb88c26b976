"""Revenue by country.

Countries are few, but one of them holds most lines: every aggregate here is
a hash aggregate with map-side partial sums, so the dominant country costs one
partial row per map task. Distinct customers and orders per country are
planned by Spark as an expand-and-aggregate, again partially aggregated
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import average_money, money, share_pct
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import with_clean_lines


def _country_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("Country").agg(
        F.countDistinct("CustomerID").alias("UniqueCustomers"),
        F.countDistinct("InvoiceNo").alias("TotalOrders"),
        F.sum("Quantity").alias("TotalUnits"),
        F.sum("TotalLineValue").alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
    )


def country_revenue(df: DataFrame) -> DataFrame:
    """Per country: customers, orders, revenue and mean line value; highest revenue first."""
    return (
        _country_totals(df)
        .orderBy(F.col("Revenue").desc(), F.col("Country").asc_nulls_first())
        .select(
            "Country",
            "UniqueCustomers",
            "TotalOrders",
            money(F.col("Revenue")).alias("TotalRevenue"),
            average_money(F.col("Revenue"), F.col("Lines")).alias("AvgOrderLineValue"),
        )
    )


COUNTRY_REVENUE_SQL = with_clean_lines(
    f"""
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders, {q.money('sum(TotalLineValue)')} AS TotalRevenue,
       {q.avg_money('sum(TotalLineValue)', 'count(*)')} AS AvgOrderLineValue
FROM clean GROUP BY Country ORDER BY sum(TotalLineValue) DESC, Country ASC NULLS FIRST
"""
)


def country_breakdown(df: DataFrame) -> DataFrame:
    """Per country: customers, orders, units, revenue and mean line value; highest revenue first."""
    return (
        _country_totals(df)
        .orderBy(F.col("Revenue").desc(), F.col("Country").asc_nulls_first())
        .select(
            "Country",
            "UniqueCustomers",
            "TotalOrders",
            "TotalUnits",
            money(F.col("Revenue")).alias("TotalRevenue"),
            average_money(F.col("Revenue"), F.col("Lines")).alias("AvgLineValue"),
        )
    )


COUNTRY_BREAKDOWN_SQL = with_clean_lines(
    f"""
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders, CAST(sum(Quantity) AS BIGINT) AS TotalUnits,
       {q.money('sum(TotalLineValue)')} AS TotalRevenue,
       {q.avg_money('sum(TotalLineValue)', 'count(*)')} AS AvgLineValue
FROM clean GROUP BY Country ORDER BY sum(TotalLineValue) DESC, Country ASC NULLS FIRST
"""
)


def country_revenue_share(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most revenue and each one's share of all revenue.

    The denominator covers every country, before the cut. It is one row per
    country summed in a window over the (small) per-country aggregate.
    """
    totals = df.groupBy("Country").agg(F.sum("TotalLineValue").alias("Revenue"))
    return (
        totals.withColumn("AllRevenue", F.sum("Revenue").over(Window.partitionBy()))
        .orderBy(F.col("Revenue").desc(), F.col("Country").asc_nulls_first())
        .limit(n)
        .select(
            "Country",
            money(F.col("Revenue")).alias("Revenue"),
            share_pct(F.col("Revenue"), F.col("AllRevenue")).alias("RevenueSharePct"),
        )
    )


COUNTRY_REVENUE_SHARE_SQL = with_clean_lines(
    f"""
, c AS (SELECT Country, sum(TotalLineValue) AS rev FROM clean GROUP BY Country),
t AS (SELECT sum(rev) AS allrev FROM c)
SELECT Country, {q.money('rev')} AS Revenue, {q.share_pct('rev', 'allrev')} AS RevenueSharePct
FROM c, t ORDER BY rev DESC, Country ASC NULLS FIRST LIMIT 10
"""
)


def approx_country_customers(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per country: exact revenue with HyperLogLog++ estimates of distinct customers and orders.

    ``approx_count_distinct`` keeps a fixed-size sketch per group instead of
    the distinct values, so no exchange carries the invoice or customer keys.
    """
    return df.groupBy("Country").agg(
        money(F.sum("TotalLineValue")).alias("Revenue"),
        F.approx_count_distinct("CustomerID", relative_sd).alias("Customers"),
        F.approx_count_distinct("InvoiceNo", relative_sd).alias("Orders"),
    )
