"""Schemas of the raw and clean invoice-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of an invoice line, in their usual order.
BUSINESS_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Raw lines as a sheet reader delivers them: every business cell is text,
# plus the feed file and arrival time of the row.
RAW_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# The clean fact table every analysis reads.
CLEAN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), True),
        T.StructField("StockCode", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.IntegerType(), True),
        T.StructField("InvoiceDate", T.TimestampNTZType(), True),
        T.StructField("UnitPrice", T.DoubleType(), True),
        T.StructField("CustomerID", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("TotalLineValue", T.DecimalType(18, 2), True),
        T.StructField("Year", T.ShortType(), True),
        T.StructField("Month", T.ByteType(), True),
        T.StructField("MonthName", T.StringType(), True),
        T.StructField("DayOfWeek", T.StringType(), True),
        T.StructField("Hour", T.ByteType(), True),
        T.StructField("WeekNo", T.ByteType(), True),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_LINES_SCHEMA.fields]
