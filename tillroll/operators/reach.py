"""How many customers a period reached, from small daily summaries instead of the lines.

A summary is a HyperLogLog sketch of the day's customers. Sketches of several
days merge into that of the whole period, in which a customer who came back
counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketches of 2 ** 14 cells have a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_customers(df: DataFrame) -> DataFrame:
    """One row per day with clean lines: ``Day`` and the sketch ``Customers``."""
    return df.groupBy(F.to_date("InvoiceDate").alias("Day")).agg(
        F.hll_sketch_agg("CustomerID", F.lit(SKETCH_BITS)).alias("Customers"))


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the estimated number of ``Customers`` from day ``first`` to day ``last``."""
    chosen = summaries.filter(F.col("Day").between(first, last))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("Customers")), F.lit(0)).alias("Customers"))


def customers_per_month_span(summaries: DataFrame) -> DataFrame:
    """Estimated customers from the start of every month to the end of the same and of every later month."""
    months = summaries.groupBy(F.date_format("Day", "yyyy-MM").alias("LastMonth")).agg(
        F.hll_union_agg("Customers").alias("Customers"))
    # There are only as many rows as months, so one task can put them in order.
    in_order = Window.orderBy("LastMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = months.withColumn("first", F.collect_list("LastMonth").over(in_order)).withColumn("FirstMonth", F.explode("first"))
    growing = Window.partitionBy("FirstMonth").orderBy("LastMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(
        "FirstMonth", "LastMonth", F.hll_sketch_estimate(F.hll_union_agg("Customers").over(growing)).alias("Customers"))
