"""The stored clean fact table: a date-ordered Parquet layout partitioned by ``Year`` and ``Month``.

Rows are range-partitioned on the sale time before writing, so each task
writes one contiguous stretch of time into one or two month folders, and every
file is sorted by ``InvoiceDate``. Month folders prune date-range queries,
sorted files give tight min/max statistics for ``InvoiceDate`` filters, and
Parquet bloom filters on the customer, invoice and stock-code columns let
point lookups skip row groups. Range partitioning on time, not on a hash of
the customer, keeps a dominant customer or country from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.schema import CLEAN_COLUMNS, CLEAN_LINES_SCHEMA

BLOOM_FILTER_COLUMNS = ["CustomerID", "InvoiceNo", "StockCode"]


def layout_for_dates(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition on (Year, Month, InvoiceDate) and sort each partition by time."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, "Year", "Month", "InvoiceDate").sortWithinPartitions("InvoiceDate")


def write_fact_table(df: DataFrame, path: str, mode: str = "overwrite", num_partitions: int | None = None,
                     written: Observation | None = None) -> None:
    """Write clean lines laid out for date access; ``overwrite`` replaces the whole table.

    With ``written``, the rows handed to the writer are counted as ``rows``.
    The count is taken after the range exchange: below it, the sampling pass
    that picks the range bounds would be counted too.
    """
    laid_out = layout_for_dates(df.select(*CLEAN_COLUMNS), num_partitions)
    if written is not None:
        laid_out = laid_out.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = laid_out.write.mode(mode).partitionBy("Year", "Month")
    for column in BLOOM_FILTER_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact table back with the clean schema and column order."""
    return spark.read.schema(CLEAN_LINES_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write any result as Parquet."""
    df.write.mode(mode).parquet(path)


def count_rows(spark: SparkSession, path: str) -> DataFrame:
    """Row count of a stored Parquet table (answered largely from file footers)."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("Rows"))
