"""Product performance over the clean lines.

A product is a ``(StockCode, Description)`` pair: a code sold under two
wordings gives two rows and a null description is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import average_money, average_price, money
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import with_clean_lines
from tillroll.operators.ranking import with_global_rank
from tillroll.session import checkpoint_dir

PRODUCT_KEYS = ["StockCode", "Description"]


def _by_product(df: DataFrame, *aggs) -> DataFrame:
    return df.groupBy(*PRODUCT_KEYS).agg(*aggs)


def _key_order():
    return [F.col(k).asc_nulls_first() for k in PRODUCT_KEYS]


def top_products_by_units(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units sold, with order count and revenue."""
    return (
        _by_product(
            df,
            F.sum("Quantity").alias("TotalUnitsSold"),
            F.countDistinct("InvoiceNo").alias("TransactionCount"),
            F.sum("TotalLineValue").alias("Revenue"),
        )
        .orderBy(F.col("TotalUnitsSold").desc(), *_key_order())
        .limit(n)
        .select(*PRODUCT_KEYS, "TotalUnitsSold", "TransactionCount", money(F.col("Revenue")).alias("TotalRevenue"))
    )


TOP_PRODUCTS_BY_UNITS_SQL = with_clean_lines(
    f"""
SELECT StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TransactionCount, {q.money('sum(TotalLineValue)')} AS TotalRevenue
FROM clean GROUP BY StockCode, Description
ORDER BY TotalUnitsSold DESC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST
LIMIT 10
"""
)


def high_revenue_products(df: DataFrame, above: float = 10000) -> DataFrame:
    """Products whose revenue exceeds ``above``, highest first, with units sold."""
    return (
        _by_product(df, F.sum("TotalLineValue").alias("Revenue"), F.sum("Quantity").alias("TotalUnits"))
        .filter(F.col("Revenue") > F.lit(above))
        .orderBy(F.col("Revenue").desc(), *_key_order())
        .select(*PRODUCT_KEYS, money(F.col("Revenue")).alias("TotalRevenue"), "TotalUnits")
    )


HIGH_REVENUE_PRODUCTS_SQL = with_clean_lines(
    f"""
SELECT StockCode, Description, {q.money('sum(TotalLineValue)')} AS TotalRevenue, CAST(sum(Quantity) AS BIGINT) AS TotalUnits
FROM clean GROUP BY StockCode, Description
HAVING sum(TotalLineValue) > 10000
ORDER BY TotalRevenue DESC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST
"""
)


def bottom_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the lowest revenue, ascending."""
    return (
        _by_product(df, F.sum("TotalLineValue").alias("Revenue"))
        .orderBy(F.col("Revenue").asc(), *_key_order())
        .limit(n)
        .select(*PRODUCT_KEYS, money(F.col("Revenue")).alias("TotalRevenue"))
    )


BOTTOM_PRODUCTS_SQL = with_clean_lines(
    f"""
SELECT StockCode, Description, {q.money('sum(TotalLineValue)')} AS TotalRevenue
FROM clean GROUP BY StockCode, Description
ORDER BY sum(TotalLineValue) ASC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST
LIMIT 10
"""
)


def _price_sum():
    # Prices carry 2 or 3 decimals; summing them as decimals keeps the mean exact.
    return F.sum(F.col("UnitPrice").cast("decimal(24,6)")).alias("PriceSum")


def priciest_products(df: DataFrame, units_above: int = 100, n: int = 15) -> DataFrame:
    """Of products selling more than ``units_above`` units, the ``n`` with the highest mean line price."""
    return (
        _by_product(df, _price_sum(), F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").alias("TotalSold"))
        .filter(F.col("TotalSold") > units_above)
        .withColumn("AvgUnitPrice", average_price(F.col("PriceSum"), F.col("Lines")))
        .orderBy(F.col("AvgUnitPrice").desc(), *_key_order())
        .limit(n)
        .select(*PRODUCT_KEYS, "AvgUnitPrice", "TotalSold")
    )


def _sql_avg_price(sum_price: str, count: str) -> str:
    return (
        f"CAST({q.half_up(f'CAST(({sum_price}) * 1000000 AS HUGEINT)', f'CAST({count} AS HUGEINT) * 10000')} AS DOUBLE) / 100"
    )


PRICIEST_PRODUCTS_SQL = with_clean_lines(
    f"""
SELECT StockCode, Description,
       {_sql_avg_price('sum(CAST(UnitPrice AS DECIMAL(24,6)))', 'count(*)')} AS AvgUnitPrice,
       CAST(sum(Quantity) AS BIGINT) AS TotalSold
FROM clean GROUP BY StockCode, Description
HAVING sum(Quantity) > 100
ORDER BY AvgUnitPrice DESC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST
LIMIT 15
"""
)


def product_revenue_per_order(df: DataFrame) -> DataFrame:
    """Every product's revenue, distinct orders and revenue per order."""
    return _by_product(
        df, F.sum("TotalLineValue").alias("Revenue"), F.countDistinct("InvoiceNo").alias("Orders")
    ).select(
        *PRODUCT_KEYS,
        money(F.col("Revenue")).alias("TotalRevenue"),
        "Orders",
        average_money(F.col("Revenue"), F.col("Orders")).alias("RevenuePerOrder"),
    )


PRODUCT_REVENUE_PER_ORDER_SQL = with_clean_lines(
    f"""
SELECT StockCode, Description, {q.money('sum(TotalLineValue)')} AS TotalRevenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Orders,
       {q.avg_money('sum(TotalLineValue)', 'count(DISTINCT InvoiceNo)')} AS RevenuePerOrder
FROM clean GROUP BY StockCode, Description
"""
)


def product_scorecard(df: DataFrame) -> DataFrame:
    """One row per product: units, orders, customers, revenue, revenue per order, mean price and revenue rank.

    ``RevenueRank`` is 1 plus the number of products with strictly higher
    revenue, computed with a range-partitioned rank rather than a window over
    a single partition. The totals are stored once and ranked from there.
    """
    checkpoint_dir(df.sparkSession)
    totals = _by_product(
        df,
        F.sum("Quantity").alias("Units"),
        F.countDistinct("InvoiceNo").alias("Orders"),
        F.countDistinct("CustomerID").alias("Customers"),
        F.sum("TotalLineValue").alias("RevenueExact"),
        _price_sum(),
        F.count(F.lit(1)).alias("Lines"),
    ).checkpoint(eager=True)
    ranked = with_global_rank(totals, "RevenueExact", "RevenueRank", descending=True)
    return ranked.select(
        *PRODUCT_KEYS,
        "Units",
        "Orders",
        "Customers",
        money(F.col("RevenueExact")).alias("Revenue"),
        average_money(F.col("RevenueExact"), F.col("Orders")).alias("RevenuePerOrder"),
        average_price(F.col("PriceSum"), F.col("Lines")).alias("AvgUnitPrice"),
        "RevenueRank",
    )


PRODUCT_SCORECARD_SQL = with_clean_lines(
    f"""
SELECT StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Orders, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       {q.money('sum(TotalLineValue)')} AS Revenue,
       {q.avg_money('sum(TotalLineValue)', 'count(DISTINCT InvoiceNo)')} AS RevenuePerOrder,
       {_sql_avg_price('sum(CAST(UnitPrice AS DECIMAL(24,6)))', 'count(*)')} AS AvgUnitPrice,
       CAST(rank() OVER (ORDER BY sum(TotalLineValue) DESC) AS INTEGER) AS RevenueRank
FROM clean GROUP BY StockCode, Description
"""
)
