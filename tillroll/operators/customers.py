"""Customer value, frequency and ranking over the clean lines.

Customers are keyed either by ``(CustomerID, Country)`` (a customer buying
under two countries has two rows) or by ``CustomerID`` alone; each operator
states which. Orders are distinct invoice numbers; money is summed exactly in
``decimal(18,2)``.

Skew: one customer may hold a large share of all lines. Every aggregate here
is a hash aggregate with a map-side partial step, so a hot customer is reduced
to one row per map task before the shuffle; distinct counts are planned as a
two-level aggregate keyed first by ``(customer, invoice)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import average_money, average_units, money
from tillroll.operators import sqltext as q
from tillroll.operators.baskets import invoice_parts
from tillroll.operators.cleaning import with_clean_lines

ORDERS = "orders"


def customer_country_totals(df: DataFrame) -> DataFrame:
    """Per ``(CustomerID, Country)``: ``TotalOrders`` (distinct invoices) and ``Revenue`` (exact decimal)."""
    return df.groupBy("CustomerID", "Country").agg(
        F.countDistinct("InvoiceNo").alias("TotalOrders"),
        F.sum("TotalLineValue").alias("Revenue"),
    )


def frequent_customers(df: DataFrame, above: int = 20) -> DataFrame:
    """Customers (all countries together) with more than ``above`` orders, most frequent first."""
    return (
        df.groupBy("CustomerID")
        .agg(F.countDistinct("InvoiceNo").alias("PurchaseFrequency"), F.sum("TotalLineValue").alias("Spend"))
        .filter(F.col("PurchaseFrequency") > above)
        .orderBy(F.col("PurchaseFrequency").desc(), F.col("CustomerID").asc_nulls_first())
        .select("CustomerID", "PurchaseFrequency", money(F.col("Spend")).alias("TotalSpend"))
    )


FREQUENT_CUSTOMERS_SQL = with_clean_lines(
    f"""
SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS PurchaseFrequency,
       {q.money('sum(TotalLineValue)')} AS TotalSpend
FROM clean GROUP BY CustomerID
HAVING count(DISTINCT InvoiceNo) > 20
ORDER BY PurchaseFrequency DESC, CustomerID ASC NULLS FIRST
"""
)


def _top_by_value(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` customer-country rows with the highest revenue; ties broken by the keys."""
    return totals.orderBy(
        F.col("Revenue").desc(), F.col("CustomerID").asc_nulls_first(), F.col("Country").asc_nulls_first()
    ).limit(n)


def top_customers(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer-country pairs with the highest lifetime value, with their order count."""
    return _top_by_value(customer_country_totals(df), n).select(
        "CustomerID", "Country", "TotalOrders", money(F.col("Revenue")).alias("LifetimeValue")
    )


TOP_CUSTOMERS_SQL = with_clean_lines(
    f"""
SELECT CustomerID, Country, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       {q.money('sum(TotalLineValue)')} AS LifetimeValue
FROM clean GROUP BY CustomerID, Country
ORDER BY sum(TotalLineValue) DESC, CustomerID ASC NULLS FIRST, Country ASC NULLS FIRST
LIMIT 10
"""
)


def customer_basket_totals(df: DataFrame) -> DataFrame:
    """Per customer over all countries: ``Baskets`` (groups of one customer and invoice), value and units."""
    baskets = df.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum("TotalLineValue").alias("BasketValue"), F.sum("Quantity").alias("BasketUnits")
    )
    return baskets.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Baskets"),
        F.sum("BasketValue").alias("BasketValueSum"),
        F.sum("BasketUnits").alias("BasketUnitsSum"),
        F.max("BasketValue").alias("MaxBasket"),
        F.min("BasketValue").alias("MinBasket"),
    )


def customer_basket_profile(df: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` customer-country pairs by value, with the customer's average basket value and size.

    Totals are per customer and country; the basket averages span all of the
    customer's countries. Only the ``n`` chosen customers' invoices are grouped
    into baskets: the top list (at most ``n`` rows) is broadcast as a semi-join
    filter before the basket aggregation.
    """
    parts = invoice_parts(df, "Country")
    top = _top_by_value(customer_country_totals(parts), n)
    chosen = F.broadcast(top.select("CustomerID").distinct())
    baskets = customer_basket_totals(parts.join(chosen, "CustomerID", "left_semi"))
    return (
        top.join(F.broadcast(baskets), "CustomerID", "left")
        .orderBy(F.col("Revenue").desc(), F.col("CustomerID").asc_nulls_first(), F.col("Country").asc_nulls_first())
        .select(
            "CustomerID",
            "Country",
            "TotalOrders",
            money(F.col("Revenue")).alias("LifetimeValue"),
            average_money(F.col("BasketValueSum"), F.col("Baskets")).alias("AvgBasketValue"),
            average_units(F.col("BasketUnitsSum"), F.col("Baskets")).alias("AvgBasketQty"),
        )
    )


CUSTOMER_BASKET_PROFILE_SQL = with_clean_lines(
    f"""
, cc AS (
  SELECT CustomerID, Country, count(DISTINCT InvoiceNo) AS TotalOrders, sum(TotalLineValue) AS rev
  FROM clean GROUP BY CustomerID, Country),
b AS (
  SELECT CustomerID, InvoiceNo, sum(TotalLineValue) AS v, sum(Quantity) AS u
  FROM clean GROUP BY CustomerID, InvoiceNo),
cb AS (
  SELECT CustomerID, count(*) AS nb, sum(v) AS sv, sum(u) AS su FROM b GROUP BY CustomerID)
SELECT cc.CustomerID, cc.Country, CAST(cc.TotalOrders AS BIGINT) AS TotalOrders,
       {q.money('cc.rev')} AS LifetimeValue,
       {q.avg_money('cb.sv', 'cb.nb')} AS AvgBasketValue,
       {q.avg_units('cb.su', 'cb.nb')} AS AvgBasketQty
FROM cc JOIN cb ON cc.CustomerID = cb.CustomerID
ORDER BY cc.rev DESC, cc.CustomerID ASC NULLS FIRST, cc.Country ASC NULLS FIRST
LIMIT 20
"""
)


def _rank_in_country(totals: DataFrame) -> DataFrame:
    window = Window.partitionBy("Country").orderBy(F.col("Revenue").desc())
    return totals.withColumn("RankInCountry", F.rank().over(window))


def customer_rank_in_country(df: DataFrame, n: int = 50) -> DataFrame:
    """Customers ranked by revenue within their country; the first ``n`` rows in country order.

    Ties share a rank and leave a gap. A row of rank ``r`` has ``r - 1`` rows
    before it, so only ranks up to ``n`` can reach the output: that filter lets
    Spark cut every country to its top ranks on the map side
    (``WindowGroupLimit``) before the window shuffle, so a dominant country
    does not land whole in one task.
    """
    ranked = _rank_in_country(customer_country_totals(df)).filter(F.col("RankInCountry") <= n)
    return (
        ranked.orderBy(
            F.col("Country").asc_nulls_first(), F.col("RankInCountry").asc(), F.col("CustomerID").asc_nulls_first()
        )
        .limit(n)
        .select("CustomerID", "Country", money(F.col("Revenue")).alias("TotalRevenue"), "RankInCountry")
    )


CUSTOMER_RANK_IN_COUNTRY_SQL = with_clean_lines(
    f"""
, cc AS (SELECT CustomerID, Country, sum(TotalLineValue) AS rev FROM clean GROUP BY CustomerID, Country)
SELECT CustomerID, Country, {q.money('rev')} AS TotalRevenue,
       CAST(rank() OVER (PARTITION BY Country ORDER BY rev DESC) AS INTEGER) AS RankInCountry
FROM cc
ORDER BY Country ASC NULLS FIRST, RankInCountry ASC, CustomerID ASC NULLS FIRST
LIMIT 50
"""
)


def top_customers_per_country(df: DataFrame, k: int = 3) -> DataFrame:
    """Every customer whose revenue rank within its country is at most ``k`` (tied customers all stay)."""
    return (
        _rank_in_country(customer_country_totals(df))
        .filter(F.col("RankInCountry") <= k)
        .select("CustomerID", "Country", money(F.col("Revenue")).alias("TotalRevenue"), "RankInCountry")
    )


TOP_CUSTOMERS_PER_COUNTRY_SQL = with_clean_lines(
    f"""
, cc AS (SELECT CustomerID, Country, sum(TotalLineValue) AS rev FROM clean GROUP BY CustomerID, Country),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Country ORDER BY rev DESC) AS INTEGER) AS rk FROM cc)
SELECT CustomerID, Country, {q.money('rev')} AS TotalRevenue, rk AS RankInCountry
FROM r WHERE rk <= 3
"""
)


def purchase_frequency(df: DataFrame) -> DataFrame:
    """Per customer and country: orders, first and last purchase and tenure in calendar days."""
    return (
        df.groupBy("CustomerID", "Country")
        .agg(
            F.countDistinct("InvoiceNo").alias("PurchaseFrequency"),
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.max("InvoiceDate").alias("LastPurchase"),
        )
        .withColumn("TenureDays", F.datediff(F.to_date("LastPurchase"), F.to_date("FirstPurchase")).cast("int"))
        .orderBy(
            F.col("PurchaseFrequency").desc(), F.col("CustomerID").asc_nulls_first(), F.col("Country").asc_nulls_first()
        )
    )


PURCHASE_FREQUENCY_SQL = with_clean_lines(
    """
SELECT CustomerID, Country, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS PurchaseFrequency,
       min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase,
       CAST(date_diff('day', CAST(min(InvoiceDate) AS DATE), CAST(max(InvoiceDate) AS DATE)) AS INTEGER) AS TenureDays
FROM clean GROUP BY CustomerID, Country
ORDER BY PurchaseFrequency DESC, CustomerID ASC NULLS FIRST, Country ASC NULLS FIRST
"""
)
