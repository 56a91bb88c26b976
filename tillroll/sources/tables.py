"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so filters and column selections of later operators reach the
Parquet scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.schema import RAW_LINES_SCHEMA
from tillroll.operators.cleaning import clean_transactions


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the data folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines: eight text business columns, ``source_file`` and ``received_at``."""
    df = read_table(spark, tables_dir, "invoice_lines")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_LINES_SCHEMA.fields])


def read_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean fact table derived from the folder's raw invoice lines."""
    return clean_transactions(read_invoice_lines(spark, tables_dir))
