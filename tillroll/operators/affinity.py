"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import with_clean_lines
from tillroll.session import checkpoint_dir


def products_bought_together(df: DataFrame, min_support_pct: float = 1) -> DataFrame:
    """Ordered pairs of products found together in at least ``min_support_pct`` percent of all orders.

    ``Confidence`` is the share of the orders with ``StockCode`` that also hold
    ``AlsoBought``; ``Lift`` compares it with the share among all orders. Lines
    without an invoice or stock code don't take part.

    A pair is never more frequent than either product, so only products that
    reach the support themselves are paired. How many those can be depends on
    the mean order size and the support, not on the number of orders.
    """
    checkpoint_dir(df.sparkSession)
    lines = df.select("InvoiceNo", "StockCode").dropna().distinct()
    # Read three times below, and much smaller than the lines it comes from.
    items = lines.checkpoint(eager=True)
    orders = items.select("InvoiceNo").distinct().count()
    counts = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("Orders"))
    frequent = counts.filter(F.col("Orders") * 100 >= F.lit(min_support_pct * orders))

    baskets = items.join(frequent, "StockCode", "left_semi").groupBy("InvoiceNo").agg(
        F.collect_set("StockCode").alias("products"))
    first = baskets.select("products", F.explode("products").alias("a"))
    pairs = first.select("a", F.explode(F.filter("products", lambda other: other > F.col("a"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("OrdersTogether")).filter(
        F.col("OrdersTogether") * 100 >= F.lit(min_support_pct * orders))

    both_ways = F.explode(F.array(F.struct(F.col("a").alias("StockCode"), F.col("b").alias("AlsoBought")),
                                  F.struct(F.col("b").alias("StockCode"), F.col("a").alias("AlsoBought"))))
    others = frequent.select(F.col("StockCode").alias("AlsoBought"), F.col("Orders").alias("OtherOrders"))
    chance = F.col("Orders").cast("double") * F.col("OtherOrders")
    return (
        together.select(both_ways.alias("pair"), "OrdersTogether").select("pair.*", "OrdersTogether")
        .join(frequent, "StockCode").join(others, "AlsoBought")
        .select("StockCode", "AlsoBought", "OrdersTogether",
                (F.col("OrdersTogether") / F.col("Orders")).alias("Confidence"),
                (F.col("OrdersTogether") * F.lit(float(orders)) / chance).alias("Lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean_lines(
    """
, items AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
counts AS (SELECT StockCode, count(*) AS orders FROM items GROUP BY StockCode),
pairs AS (SELECT a.StockCode, b.StockCode AS AlsoBought, count(*) AS OrdersTogether
          FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL)
SELECT StockCode, AlsoBought, OrdersTogether, OrdersTogether / own.orders AS Confidence,
       (OrdersTogether / own.orders) / (other.orders / n) AS Lift
FROM pairs JOIN counts own USING (StockCode) JOIN counts other ON other.StockCode = AlsoBought, total
WHERE 100 * OrdersTogether >= n
"""
)
