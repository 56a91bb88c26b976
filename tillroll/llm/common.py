"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, ship_package
from tillroll.sources.tables import read_table


class Memo(dict):
    """A dictionary that computes absent values with ``compute`` and starts afresh beyond ``limit`` entries.

    The limit bounds a worker's memory; what was forgotten is computed again.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table, with this package made importable on the executors."""
    ship_package(spark)
    return read_table(spark, tables_dir, "documents")


def whole_text(column: str = "text") -> Column:
    """A document's text, null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def training_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, the same ones every time: those whose ``doc_id`` has the smallest hashes.

    Every task would send its own ``max_rows`` smallest to Spark's driver. So a
    threshold on the hash first leaves about twice as many rows as are wanted in
    all tasks together, and what the driver receives doesn't grow with the corpus.
    """
    place = F.xxhash64("doc_id")
    threshold = min(-(1 << 63) + (max_rows << 65) // max(rows.count(), 1), (1 << 63) - 1)
    return rows.filter(place <= F.lit(threshold)).orderBy(place, "doc_id").limit(max_rows)


def store(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder below the shared checkpoint folder and return its path."""
    path = f"{checkpoint_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps then read files that every executor sees, so a lost executor
    costs no earlier work, and nothing upstream runs twice.
    """
    return df.sparkSession.read.schema(df.schema).parquet(store(df, name))


def located(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``_file`` and ``_row``, the place where it is stored.

    Only rows read straight from Parquet have a place; others are stored
    first. It tells apart rows that agree in every column, and the struct keeps
    the columns of ``docs`` from clashing with an operator's own.
    """
    columns = [F.struct("*").alias("row"), F.col("_metadata.file_path").alias("_file"),
               F.col("_metadata.row_index").alias("_row")]
    try:
        return docs.select(*columns)
    except AnalysisException:
        return stored(docs, "documents").select(*columns)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
