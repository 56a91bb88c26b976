"""Loading clean-line CSV exports whose whole text sits in a table column.

Each input row is one CSV file (``path``, ``body``): a header naming the 15
clean columns, comma separated, double-quoted fields with inner quotes
doubled, line breaks allowed inside quotes. A quoted line break can only be
told from a record end by reading the file from its start, so a file is the
unit of work: files are spread over tasks and each is split into records by
Arrow's CSV reader inside ``mapInPandas``. Typing happens afterwards in Spark
expressions.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.schema import CLEAN_COLUMNS, CLEAN_LINES_SCHEMA
from tillroll.session import ship_package

# Field texts read as null, besides the empty field.
NULL_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"]

_TEXT_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType(), True)] + [T.StructField(c, T.StringType(), True) for c in CLEAN_COLUMNS]
)


def _split_file(path: str, body: str) -> pd.DataFrame:
    table = pacsv.read_csv(
        io.BytesIO(body.encode("utf-8")),
        read_options=pacsv.ReadOptions(use_threads=False, block_size=1 << 26),
        parse_options=pacsv.ParseOptions(delimiter=",", quote_char='"', double_quote=True, newlines_in_values=True),
        convert_options=pacsv.ConvertOptions(
            column_types={c: pa.string() for c in CLEAN_COLUMNS},
            strings_can_be_null=False,
            null_values=[],
            quoted_strings_can_be_null=False,
        ),
    )
    missing = [c for c in CLEAN_COLUMNS if c not in table.column_names]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    frame = table.select(CLEAN_COLUMNS).to_pandas()
    frame.insert(0, "path", path)
    return frame


def _split_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, body in zip(batch["path"], batch["body"]):
            if body:
                yield _split_file(path, body)


def _typed(text: DataFrame) -> DataFrame:
    """Null tokens to null, then each column to its clean type."""
    cols = []
    for field in CLEAN_LINES_SCHEMA.fields:
        raw = F.col(field.name)
        value = F.when((raw == "") | raw.isin(NULL_TOKENS), F.lit(None)).otherwise(raw)
        if isinstance(field.dataType, T.TimestampNTZType):
            typed = value.try_cast("timestamp_ntz")
        elif isinstance(field.dataType, T.StringType):
            typed = value
        else:
            typed = value.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return text.select(*cols)


def parse_csv_exports(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every record of every CSV body, typed as the clean line table; repeated records stay."""
    spark = files.sparkSession
    ship_package(spark)
    parts = num_partitions or max(spark.sparkContext.defaultParallelism, 1)
    text = files.select("path", "body").repartition(parts, "path").mapInPandas(_split_partition, _TEXT_SCHEMA)
    return _typed(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header row, quotes doubled inside quoted fields, overwriting ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv(spark, path: str) -> DataFrame:
    """Read CSV files written by ``write_csv`` with the clean schema (leading zeros kept)."""
    return (
        spark.read.schema(CLEAN_LINES_SCHEMA)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
