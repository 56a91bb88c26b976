"""Baskets: the lines of one invoice, at the grain each question needs.

Three grains are in use and are kept apart on purpose:

- per ``InvoiceNo`` (``basket_summary``, the country basket averages);
- per ``(CustomerID, InvoiceNo)`` (``customer_basket_stats``);
- per ``(InvoiceNo, CustomerID, InvoiceDate, Country)`` (``largest_baskets``),
  so an invoice with two timestamps is two baskets.

A null invoice number is one basket of its own. Baskets are built with hash
aggregates (map-side partial sums), never with windows over lines: a null or
hot key then costs one partial row per map task instead of one huge window
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import average_money, average_units, money, to_cents
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import with_clean_lines
from tillroll.session import checkpoint_dir


def invoice_parts(df: DataFrame, *keys: str) -> DataFrame:
    """Clean lines summed up per invoice, customer and ``keys``, stored once in the shared checkpoint folder.

    For figures of different grain that a query draws from the same lines:
    those are then cleaned once. ``TotalLineValue`` and ``Quantity`` keep their
    names, so whatever sums lines or counts distinct values also takes parts.
    """
    checkpoint_dir(df.sparkSession)
    return df.groupBy("InvoiceNo", "CustomerID", *keys).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("TotalLineValue").alias("TotalLineValue"),
        F.sum("Quantity").alias("Quantity"),
        F.min("InvoiceDate").alias("FirstPurchase"),
        F.max("InvoiceDate").alias("LastPurchase"),
    ).checkpoint(eager=True)


def invoice_country_baskets(parts: DataFrame) -> DataFrame:
    """Per ``(InvoiceNo, Country)``: line count and the whole invoice's value across countries."""
    parts = parts.groupBy("InvoiceNo", "Country").agg(
        F.sum("Lines").alias("Lines"), F.sum("TotalLineValue").alias("PartValue")
    )
    # An invoice spans at most a few countries, so this window sees a handful
    # of pre-aggregated rows per invoice.
    return parts.withColumn("BasketValue", F.sum("PartValue").over(Window.partitionBy("InvoiceNo")))


def _country_customers(parts: DataFrame) -> DataFrame:
    return parts.groupBy("Country").agg(F.countDistinct("CustomerID").alias("UniqueCustomers"))


def country_basket_value(df: DataFrame, above: float = 25, per_invoice: bool = False) -> DataFrame:
    """Countries whose average basket value is above ``above``, highest first.

    By default each line carries its invoice's value, so an invoice of three
    lines weighs three times in its country's mean. With ``per_invoice=True``
    every invoice having a line in the country counts once.
    """
    parts = invoice_parts(df, "Country")
    baskets = invoice_country_baskets(parts)
    if per_invoice:
        weighted = baskets.groupBy("Country").agg(
            F.sum("BasketValue").alias("ValueSum"), F.count(F.lit(1)).alias("Weight")
        )
    else:
        weighted = baskets.groupBy("Country").agg(
            F.sum(F.col("BasketValue") * F.col("Lines")).alias("ValueSum"), F.sum("Lines").alias("Weight")
        )
    averaged = weighted.select(
        "Country", average_money(F.col("ValueSum"), F.col("Weight")).alias("AvgBasketValue")
    )
    customers = _country_customers(parts)
    return (
        averaged.join(customers, averaged["Country"].eqNullSafe(customers["Country"]))
        .select(averaged["Country"], "AvgBasketValue", "UniqueCustomers")
        .filter(F.col("AvgBasketValue") > above)
        .orderBy(F.col("AvgBasketValue").desc(), F.col("Country").asc_nulls_first())
    )


def country_basket_value_per_invoice(df: DataFrame, above: float = 25) -> DataFrame:
    """Countries whose average basket value, each invoice counted once, is above ``above``."""
    return country_basket_value(df, above=above, per_invoice=True)


_INVOICE_COUNTRY_SQL = """
, ic AS (SELECT InvoiceNo, Country, count(*) AS n FROM clean GROUP BY InvoiceNo, Country),
iv AS (SELECT InvoiceNo, sum(TotalLineValue) AS v FROM clean GROUP BY InvoiceNo),
cu AS (SELECT Country, count(DISTINCT CustomerID) AS c FROM clean GROUP BY Country)
"""

COUNTRY_BASKET_VALUE_SQL = with_clean_lines(
    _INVOICE_COUNTRY_SQL
    + f"""
, a AS (
  SELECT ic.Country, {q.avg_money('sum(iv.v * ic.n)', 'sum(ic.n)')} AS AvgBasketValue
  FROM ic JOIN iv ON ic.InvoiceNo IS NOT DISTINCT FROM iv.InvoiceNo GROUP BY ic.Country)
SELECT a.Country, a.AvgBasketValue, CAST(cu.c AS BIGINT) AS UniqueCustomers
FROM a JOIN cu ON a.Country IS NOT DISTINCT FROM cu.Country
WHERE a.AvgBasketValue > 25
ORDER BY a.AvgBasketValue DESC, a.Country ASC NULLS FIRST
"""
)

COUNTRY_BASKET_VALUE_PER_INVOICE_SQL = with_clean_lines(
    _INVOICE_COUNTRY_SQL
    + f"""
, a AS (
  SELECT ic.Country, {q.avg_money('sum(iv.v)', 'count(*)')} AS AvgBasketValue
  FROM ic JOIN iv ON ic.InvoiceNo IS NOT DISTINCT FROM iv.InvoiceNo GROUP BY ic.Country)
SELECT a.Country, a.AvgBasketValue, CAST(cu.c AS BIGINT) AS UniqueCustomers
FROM a JOIN cu ON a.Country IS NOT DISTINCT FROM cu.Country
WHERE a.AvgBasketValue > 25
ORDER BY a.AvgBasketValue DESC, a.Country ASC NULLS FIRST
"""
)

BASKET_KEYS = ["InvoiceNo", "CustomerID", "InvoiceDate", "Country"]


def largest_baskets(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most valuable baskets keyed by invoice, customer, timestamp and country."""
    return (
        df.groupBy(*BASKET_KEYS)
        .agg(
            F.sum("Quantity").alias("BasketUnits"),
            F.countDistinct("StockCode").alias("UniqueProducts"),
            F.sum("TotalLineValue").alias("Value"),
        )
        .orderBy(F.col("Value").desc(), *[F.col(k).asc_nulls_first() for k in BASKET_KEYS])
        .limit(n)
        .select(*BASKET_KEYS, "BasketUnits", "UniqueProducts", money(F.col("Value")).alias("BasketValue"))
    )


LARGEST_BASKETS_SQL = with_clean_lines(
    f"""
SELECT InvoiceNo, CustomerID, InvoiceDate, Country, CAST(sum(Quantity) AS BIGINT) AS BasketUnits,
       CAST(count(DISTINCT StockCode) AS BIGINT) AS UniqueProducts, {q.money('sum(TotalLineValue)')} AS BasketValue
FROM clean GROUP BY InvoiceNo, CustomerID, InvoiceDate, Country
ORDER BY sum(TotalLineValue) DESC, InvoiceNo ASC NULLS FIRST, CustomerID ASC NULLS FIRST,
         InvoiceDate ASC NULLS FIRST, Country ASC NULLS FIRST
LIMIT 20
"""
)


def customer_basket_stats(df: DataFrame, n: int = 20) -> DataFrame:
    """Basket statistics per customer; the ``n`` with the highest average basket value."""
    baskets = df.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum("TotalLineValue").alias("BasketValue"), F.sum("Quantity").alias("BasketUnits")
    )
    per_customer = baskets.groupBy("CustomerID").agg(
        F.countDistinct("InvoiceNo").alias("TotalOrders"),
        F.count(F.lit(1)).alias("Baskets"),
        F.sum("BasketValue").alias("ValueSum"),
        F.sum("BasketUnits").alias("UnitsSum"),
        F.max("BasketValue").alias("MaxValue"),
        F.min("BasketValue").alias("MinValue"),
    )
    return (
        per_customer.select(
            "CustomerID",
            "TotalOrders",
            average_money(F.col("ValueSum"), F.col("Baskets")).alias("AvgBasketValue"),
            average_units(F.col("UnitsSum"), F.col("Baskets")).alias("AvgBasketUnits"),
            money(F.col("MaxValue")).alias("MaxBasketValue"),
            money(F.col("MinValue")).alias("MinBasketValue"),
        )
        .orderBy(F.col("AvgBasketValue").desc(), F.col("CustomerID").asc_nulls_first())
        .limit(n)
    )


CUSTOMER_BASKET_STATS_SQL = with_clean_lines(
    f"""
, b AS (SELECT CustomerID, InvoiceNo, sum(TotalLineValue) AS v, sum(Quantity) AS u FROM clean GROUP BY CustomerID, InvoiceNo)
SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       {q.avg_money('sum(v)', 'count(*)')} AS AvgBasketValue,
       {q.avg_units('sum(u)', 'count(*)')} AS AvgBasketUnits,
       {q.money('max(v)')} AS MaxBasketValue, {q.money('min(v)')} AS MinBasketValue
FROM b GROUP BY CustomerID
ORDER BY AvgBasketValue DESC, CustomerID ASC NULLS FIRST
LIMIT 20
"""
)


def basket_summary(df: DataFrame) -> DataFrame:
    """One row over all invoices: basket count, mean, smallest and largest value, mean units."""
    baskets = df.groupBy("InvoiceNo").agg(
        F.sum("TotalLineValue").alias("BasketValue"), F.sum("Quantity").alias("BasketUnits")
    )
    return baskets.agg(
        F.count(F.lit(1)).alias("TotalTransactions"),
        average_money(F.sum("BasketValue"), F.count(F.lit(1))).alias("MeanBasketValue"),
        money(F.min("BasketValue")).alias("MinBasketValue"),
        money(F.max("BasketValue")).alias("MaxBasketValue"),
        average_units(F.sum("BasketUnits"), F.count(F.lit(1))).alias("MeanBasketUnits"),
    )


BASKET_SUMMARY_SQL = with_clean_lines(
    f"""
, b AS (SELECT InvoiceNo, sum(TotalLineValue) AS v, sum(Quantity) AS u FROM clean GROUP BY InvoiceNo)
SELECT CAST(count(*) AS BIGINT) AS TotalTransactions, {q.avg_money('sum(v)', 'count(*)')} AS MeanBasketValue,
       {q.money('min(v)')} AS MinBasketValue, {q.money('max(v)')} AS MaxBasketValue,
       {q.avg_units('sum(u)', 'count(*)')} AS MeanBasketUnits
FROM b
"""
)
