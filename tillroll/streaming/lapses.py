"""Customers who stopped buying, known as soon as they have been quiet for long enough.

One stream keeps what every customer spent on each day, another the latest
arrival of any row, which tells how far the feed has come. A customer is
reported once the feed is ``quiet_days`` past their last purchase; they need
not buy again first. If a late row shows that they did buy in time, the report
is gone at the next look.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money
from tillroll.streaming.feed import raw_line_stream, run_batches, run_partials_stream

QUIET_DAYS = 90


def daily_spending(lines: DataFrame) -> DataFrame:
    """Revenue per customer and day."""
    return lines.groupBy("CustomerID", F.to_date("InvoiceDate").alias("Day")).agg(F.sum("TotalLineValue").alias("Revenue"))


def run_lapse_stream(spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                     until_caught_up: bool = True):
    """Keep daily spending and the feed's progress; both resume from their checkpoints after a stop."""
    arrivals = run_batches(raw_line_stream(spark, feed_dir, max_files_per_trigger),
                           lambda batch: batch.agg(F.max("received_at").alias("Latest")), out_dir, "arrivals", until_caught_up)
    spending = run_partials_stream(spark, feed_dir, out_dir, daily_spending, "spending", max_files_per_trigger,
                                   until_caught_up=until_caught_up, columns=["CustomerID", "InvoiceDate", "TotalLineValue"])
    return arrivals, spending


def lapses_of(spending: DataFrame, today, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Days after which a customer bought nothing for more than ``quiet_days``, with what they had spent by then.

    ``today``, a date column, stands for the next purchase of those without one.
    """
    # A customer has at most one row per day.
    days = spending.groupBy("CustomerID", "Day").agg(F.sum("Revenue").alias("Revenue"))
    in_order = Window.partitionBy("CustomerID").orderBy("Day")
    return (
        days.withColumn("next", F.coalesce(F.lead("Day").over(in_order), today))
        .withColumn("so_far", F.sum("Revenue").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .filter(F.datediff("next", "Day") > quiet_days)
        .select("CustomerID", F.col("Day").alias("LastPurchase"), money(F.col("so_far")).alias("Revenue"))
    )


def lapsed_customers(spark: SparkSession, out_dir: str, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Every lapse in what the streams have seen so far."""
    spending = spark.read.schema("CustomerID string, Day date, Revenue decimal(28,2), batch_id int").parquet(
        os.path.join(out_dir, "partials"))
    arrivals = spark.read.schema("Latest timestamp_ntz, batch_id int").parquet(os.path.join(out_dir, "arrivals"))
    return lapses_of(spending, arrivals.agg(F.to_date(F.max("Latest"))).scalar(), quiet_days)
