"""Relational databases over JDBC: write the clean lines, run SQL against a loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.schema import CLEAN_COLUMNS


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 5000, properties: dict | None = None,
               num_partitions: int | None = None) -> None:
    """Drop and recreate ``table`` and insert the clean lines in batches of ``batch_size`` rows.

    Each Spark partition is one connection inserting in batches; ``num_partitions``
    bounds the number of concurrent connections the database sees.
    """
    out = df.select(*CLEAN_COLUMNS)
    if num_partitions:
        out = out.coalesce(num_partitions)
    (
        out.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_query(spark: SparkSession, sql: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Run SQL: on Spark's own views when ``url`` is None, else in the database behind ``url``."""
    if url is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
