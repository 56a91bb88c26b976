"""Returns set against sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import average_units, money
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import IS_RETURN_SQL, REJECT_REASON_SQL, normalized_lines_sql


def net_product_revenue(lines: DataFrame) -> DataFrame:
    """Units and revenue sold, returned and kept per stock code.

    ``lines`` holds sales and returns, told apart by the sign of their quantity
    (:func:`~tillroll.operators.cleaning.clean_sales_and_returns`). Returns
    count whether or not their sale is found, so net revenue may be negative.
    """

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    sold, returned = F.col("Quantity") > 0, F.col("Quantity") < 0
    return (
        lines.groupBy("StockCode")
        .agg(
            total("Quantity", sold).alias("UnitsSold"),
            (-total("Quantity", returned)).alias("UnitsReturned"),
            total("TotalLineValue", sold).alias("Gross"),
            (-total("TotalLineValue", returned)).alias("Back"),
        )
        .select(
            "StockCode", "UnitsSold", "UnitsReturned",
            money(F.col("Gross")).alias("GrossRevenue"),
            money(F.col("Back")).alias("ReturnedRevenue"),
            money(F.col("Gross") - F.col("Back")).alias("NetRevenue"),
            average_units(F.col("UnitsReturned") * 100, F.col("UnitsSold")).alias("ReturnedPct"),
        )
    )


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Which sale each returned unit came from: the customer's earliest sale of that product with units left.

    ``lines`` holds sales and returns as for :func:`net_product_revenue`. Lines
    of one invoice, time, customer and stock code are one sale or one return.
    Returns are served in the order of their time and number, from sales no
    later than themselves; what finds no sale forms a row without one.

    Lay a customer's units of a product side by side in the order of their
    sales. Served units are then always the first ones, so every return takes
    the stretch after the one before it, and ends where either its own units or
    the sales up to its time run out. Running totals give those stretches, and
    cutting the line at every border pairs them with the sales they lie in.
    """
    keys = ["CustomerID", "StockCode"]
    events = lines.filter("Quantity <> 0").groupBy(
        *keys, "InvoiceNo", "InvoiceDate", (F.col("Quantity") < 0).alias("back")
    ).agg(F.abs(F.sum("Quantity")).alias("units"))

    in_time = Window.partitionBy(*keys).orderBy("InvoiceDate", "back", F.col("InvoiceNo").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    back = F.col("back")
    # A missing stock code names no product that could have been sold.
    sold = F.when(~back & F.col("StockCode").isNotNull(), F.col("units")).otherwise(0)
    placed = (
        events.withColumn("sold", F.sum(sold).over(so_far))
        .withColumn("asked", F.sum(F.when(back, F.col("units")).otherwise(0)).over(so_far))
        .withColumn("spare", F.when(back, F.col("sold") - F.col("asked")))
        # Units asked for when nothing was left stay unserved and shift all later returns.
        .withColumn("lost", F.least(F.lit(0), F.min("spare").over(so_far)))
        .withColumn("lost_before", F.least(F.lit(0), F.min("spare").over(earlier)))
        .withColumn("number", F.row_number().over(in_time))
        .withColumn("begin", F.when(back, F.col("asked") - F.col("units") + F.col("lost_before"))
                    .otherwise(F.col("sold") - F.col("units")))
        .withColumn("end", F.when(back, F.col("asked") + F.col("lost")).otherwise(F.col("sold")))
        .withColumn("event", F.struct("InvoiceNo", "InvoiceDate", "end"))
    )

    along = Window.partitionBy(*keys).orderBy("begin", "number")
    until_here = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        placed.withColumn("given", F.last(F.when(back, F.col("event")), ignorenulls=True).over(until_here))
        .withColumn("sale", F.last(F.when(~back, F.col("event")), ignorenulls=True).over(until_here))
        .withColumn("next", F.lead("begin").over(along))
    )
    length = F.least("next", "given.end", "sale.end") - F.col("begin")
    served = F.struct(F.col("given.InvoiceNo").alias("ReturnNo"), F.col("given.InvoiceDate").alias("ReturnDate"),
                      F.col("sale.InvoiceNo").alias("SaleNo"), F.col("sale.InvoiceDate").alias("SaleDate"),
                      F.when(F.col("given").isNotNull() & F.col("sale").isNotNull(), length).alias("Units"))
    unserved = F.struct(F.col("InvoiceNo").alias("ReturnNo"), F.col("InvoiceDate").alias("ReturnDate"),
                        F.lit(None).cast("string").alias("SaleNo"), F.lit(None).cast("timestamp_ntz").alias("SaleDate"),
                        F.when(back, F.col("units") - (F.col("end") - F.col("begin"))).alias("Units"))
    return cut.select(*keys, F.inline(F.array(served, unserved))).filter("Units > 0")


NET_PRODUCT_REVENUE_SQL = f"""
WITH sales AS (SELECT DISTINCT * FROM ({normalized_lines_sql(f'({REJECT_REASON_SQL}) IS NULL')}) s),
     returned AS (SELECT DISTINCT * FROM ({normalized_lines_sql(IS_RETURN_SQL)}) r),
     sides AS (
       SELECT StockCode, Quantity AS sold, 0 AS back, TotalLineValue AS gross, 0 AS refund FROM sales
       UNION ALL SELECT StockCode, 0, -Quantity, 0, -TotalLineValue FROM returned)
SELECT StockCode, CAST(sum(sold) AS BIGINT) AS UnitsSold, CAST(sum(back) AS BIGINT) AS UnitsReturned,
       {q.money('sum(gross)')} AS GrossRevenue, {q.money('sum(refund)')} AS ReturnedRevenue,
       {q.money('sum(gross) - sum(refund)')} AS NetRevenue,
       {q.avg_units('sum(back) * 100', 'sum(sold)')} AS ReturnedPct
FROM sides GROUP BY StockCode
"""
