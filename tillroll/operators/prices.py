"""Prices: unusual ones, and how demand answers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import with_clean_lines
from tillroll.session import checkpoint_dir

# Prices in this range are compared as decimals, others as doubles.
_DECIMAL_RANGE = (1e-6, 1e12)


def price_outliers(df: DataFrame, above_pct: int = 20) -> DataFrame:
    """Lines whose price is more than ``above_pct`` percent off what the product usually cost that month.

    The usual price is the smallest one that at least half of the product's
    lines of the month do not exceed. Prices are compared as written, so a
    price exactly ``above_pct`` percent off is not listed.
    """
    checkpoint_dir(df.sparkSession)
    product_month = ["StockCode", "Year", "Month"]
    returned = ["InvoiceNo", "StockCode", "Description", "InvoiceDate", "CustomerID", "UnitPrice"]
    lines = df.filter(F.col("StockCode").isNotNull()).select(*returned, "Year", "Month").checkpoint(eager=True)
    # Equal prices are counted, so a product sold a billion times takes no more memory than its few prices.
    usual = lines.groupBy(*product_month).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY UnitPrice)").alias("UsualPrice"))
    price, common = F.col("UnitPrice"), F.col("UsualPrice")

    def is_off(price, common):
        return (price * 100 > common * (100 + above_pct)) | (price * 100 < common * (100 - above_pct))

    exact = is_off(price.try_cast("decimal(30,12)"), common.try_cast("decimal(30,12)"))
    comparable = price.between(*_DECIMAL_RANGE) & common.between(*_DECIMAL_RANGE)
    return (
        lines.join(usual, product_month).filter(F.when(comparable, exact).otherwise(is_off(price, common)))
        .select(*returned, "UsualPrice", (100 * (price - common) / common).alias("DeviationPct"))
    )


PRICE_OUTLIERS_SQL = with_clean_lines(
    """
, usual AS (SELECT StockCode, Year, Month, quantile_disc(UnitPrice, 0.5) AS UsualPrice
            FROM clean WHERE StockCode IS NOT NULL GROUP BY ALL)
SELECT InvoiceNo, StockCode, Description, InvoiceDate, CustomerID, UnitPrice, UsualPrice,
       100 * (UnitPrice - UsualPrice) / UsualPrice AS DeviationPct
FROM clean JOIN usual USING (StockCode, Year, Month)
WHERE abs(CAST(UnitPrice AS DECIMAL(24,8)) - CAST(UsualPrice AS DECIMAL(24,8))) * 100
      > 20 * CAST(UsualPrice AS DECIMAL(24,8))
"""
)


def price_elasticity(df: DataFrame) -> DataFrame:
    """By how many percent customers order more of a product when its price changes by one percent.

    The slope of a least-squares line through the logarithms of quantity and
    price, each taken relative to the same customer's mean for that product. So
    a wholesaler who always buys much at a low price says nothing about demand.
    Only products that some customer bought at two prices or more have a slope.
    """
    price, quantity = F.ln("UnitPrice"), F.ln("Quantity")
    # Co-moments per customer merge from partial ones, which keeps a hot product or customer out of a single task.
    own = df.filter("StockCode IS NOT NULL AND Quantity > 0").groupBy("StockCode", "CustomerID").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(price, quantity).alias("together"), F.var_pop(price).alias("alone"),
        (F.min("UnitPrice") < F.max("UnitPrice")).alias("varied"))
    total = {name: F.sum(F.when(F.col("varied"), F.col("n") * F.col(name))) for name in ("together", "alone")}
    return (
        own.groupBy("StockCode").agg(F.sum("n").alias("Lines"), (total["together"] / total["alone"]).alias("slope"))
        # Adding zero turns a negative zero into a plain one.
        .filter("slope IS NOT NULL").select("StockCode", "Lines", (F.round("slope", 6) + 0.0).alias("Elasticity"))
    )


PRICE_ELASTICITY_SQL = with_clean_lines(
    """
, logs AS (SELECT StockCode, CustomerID, UnitPrice, ln(UnitPrice) AS x, ln(Quantity) AS y
           FROM clean WHERE StockCode IS NOT NULL AND Quantity > 0),
centred AS (SELECT StockCode, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y,
                   min(UnitPrice) OVER own < max(UnitPrice) OVER own AS varied
            FROM logs WINDOW own AS (PARTITION BY StockCode, CustomerID))
SELECT StockCode, count(*) AS Lines,
       round(sum(x * y) FILTER (varied) / sum(x * x) FILTER (varied), 6) + 0.0 AS Elasticity
FROM centred GROUP BY StockCode HAVING bool_or(varied)
"""
)
