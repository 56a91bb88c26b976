"""tillroll: invoice-line sales analytics on Apache Spark.

Raw invoice lines (from Parquet, spreadsheets, archives or CSV exports) are
cleaned into one typed fact table of 15 columns, and a set of composable
``DataFrame -> DataFrame`` operators answers customer, basket, product,
country and trend questions over it.

Modules:

- ``tillroll.functions``: column expressions (text normalisation, exact money
  arithmetic, calendar helpers).
- ``tillroll.sources``: readers and writers (Parquet tables, workbooks and
  archives, CSV exports, JDBC).
- ``tillroll.operators``: cleaning, data quality and the analytical queries.
- ``tillroll.plans``: end-to-end jobs that read tables from a folder and run
  the operators (the entry points a scheduler calls).
- ``tillroll.streaming``: incremental and Structured Streaming variants.
"""

__version__ = "0.1.0"
