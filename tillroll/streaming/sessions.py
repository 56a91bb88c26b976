"""Shopping sessions: purchases that a customer splits over several invoices within a short time.

The stream keeps each invoice's units and revenue per minute of sale, which is
all that sessions are made of. A line that arrives late may extend a session or
join two, so sessions are drawn from what has arrived, not stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money
from tillroll.streaming.feed import run_partials_stream


def purchases(lines: DataFrame) -> DataFrame:
    """Units and revenue per customer, time and invoice."""
    return lines.groupBy("CustomerID", "InvoiceDate", "InvoiceNo").agg(
        F.sum("Quantity").alias("Units"), F.sum("TotalLineValue").alias("Revenue"))


def run_session_stream(spark: SparkSession, feed_dir: str, out_dir: str, **options):
    """Keep the purchases of newly arrived clean lines; resumes from its checkpoint after a stop."""
    return run_partials_stream(spark, feed_dir, out_dir, purchases, "sessions", **options,
                               columns=["CustomerID", "InvoiceDate", "InvoiceNo", "Quantity", "TotalLineValue"])


def sessions_of(bought: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """One row per session of ``bought``: purchases less than ``gap_minutes`` after the one before belong together.

    Purchases are put in order day by day, and the days of a customer are then
    joined by their first and last purchase. So one task never holds more than
    a day of a customer, or one row for each of their days.
    """
    by_day = bought.withColumn("day", F.to_date("InvoiceDate"))
    in_day = Window.partitionBy("CustomerID", "day").orderBy("InvoiceDate")
    over_days = Window.partitionBy("CustomerID").orderBy("day")
    earlier_days = over_days.rowsBetween(Window.unboundedPreceding, -1)

    def is_start(before):
        seconds = F.timestamp_diff("SECOND", before, F.col("InvoiceDate"))
        return before.isNull() | (seconds >= gap_minutes * 60)

    times = by_day.select("CustomerID", "day", "InvoiceDate").distinct().withColumn("before", F.lag("InvoiceDate").over(in_day))
    # Sessions that begin after another purchase on the same day.
    later_start = F.when(F.col("before").isNotNull() & is_start(F.col("before")), F.col("InvoiceDate"))
    days = times.groupBy("CustomerID", "day").agg(
        F.min("InvoiceDate").alias("InvoiceDate"), F.max("InvoiceDate").alias("last"), F.max(later_start).alias("later"))
    days = days.withColumn("opens", F.when(is_start(F.lag("last").over(over_days)), F.col("InvoiceDate")))
    # A day that opens no session of its own goes on with the latest one of the days before.
    latest = F.last(F.coalesce("later", "opens"), ignorenulls=True).over(earlier_days)
    days = days.select("CustomerID", "day", F.coalesce("opens", latest).alias("carried"))
    started = F.last(later_start, ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = times.withColumn("started", started).join(days, ["CustomerID", "day"]).select(
        "CustomerID", "InvoiceDate", F.coalesce("started", "carried").alias("SessionStart"))
    return by_day.join(starts, ["CustomerID", "InvoiceDate"]).groupBy("CustomerID", "SessionStart").agg(
        F.max("InvoiceDate").alias("SessionEnd"), F.countDistinct("InvoiceNo").alias("Invoices"),
        F.sum("Units").alias("Units"), money(F.sum("Revenue")).alias("Revenue"))


def shopping_sessions(spark: SparkSession, out_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Sessions of all lines that the stream has seen so far."""
    partials = spark.read.schema(
        "CustomerID string, InvoiceDate timestamp_ntz, InvoiceNo string, Units long, Revenue decimal(28,2), batch_id int"
    ).parquet(os.path.join(out_dir, "partials"))
    return sessions_of(partials, gap_minutes)
