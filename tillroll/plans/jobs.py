"""End-to-end jobs: cleaning, loading, verification, the analysis batch and the chart datasets.

Jobs write their tables below an output folder. Entry points that take only
``(spark, tables_dir)`` use the shared folder named by
``spark.checkpoint.dir`` (see ``tillroll.session.checkpoint_dir``), one
sub-folder per job and input folder, so reruns replace their own output.
Counts that a job reports about what it wrote are taken while writing
(``Observation``) and compared with the table read back from storage.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.schema import BUSINESS_COLUMNS
from tillroll.operators import baskets, countries, customers, lines, products, quality, reach, reports, trends
from tillroll.operators.cleaning import (REJECT_REASONS, annotate_rejects, clean_transactions, distinct_lines, normalize_lines,
                                         rejected_lines)
from tillroll.session import checkpoint_dir
from tillroll.sources.csv_exports import parse_csv_exports, write_csv
from tillroll.sources.files import read_fact_table, write_fact_table, write_table
from tillroll.sources.jdbc import read_query, write_jdbc
from tillroll.sources.tables import read_invoice_lines, read_table
from tillroll.sources.workbooks import parse_workbook_files, unreadable_files, workbook_rows


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """``<checkpoint dir>/tillroll/<job>/<key of the input folder>``."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "tillroll", job, key)


@dataclass
class CleaningRun:
    """What a cleaning run wrote and reported."""

    clean_path: str
    rejected_path: str
    csv_path: str | None
    raw_profile: DataFrame
    funnel: DataFrame
    clean_profile: DataFrame
    summary: DataFrame
    clean: DataFrame


def _funnel_rows(raw_rows: int, removed: dict[str, int], clean_rows: int) -> list[tuple]:
    rows, remaining = [(0, "raw", 0, raw_rows)], raw_rows
    for step, rule in enumerate(REJECT_REASONS, start=1):
        remaining -= removed[rule]
        rows.append((step, rule, removed[rule], remaining))
    rows.append((len(REJECT_REASONS) + 1, "duplicate", remaining - clean_rows, clean_rows))
    return rows


def _null_pct(nulls: int, rows: int) -> float:
    if rows == 0:
        return 0.0
    return float((Decimal(100 * nulls) / Decimal(rows)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str, csv_dir: str | None = None) -> CleaningRun:
    """Clean raw text lines and store everything the cleaning job reports.

    Steps: the clean table written, replacing the previous one, laid out by
    Year and Month; rejected rows kept aside with their reason; the baseline
    profile of the raw columns and the rows removed per rule in rule order;
    the post-clean profile and summary, taken from the stored table; an
    optional CSV export with a header row.

    The raw lines are scanned twice: once for the clean table (its row count
    observed while writing) and once for the rejected rows, while the same
    pass observes the per-rule tallies and per-column counts that the funnel
    and the raw profile are made of.
    """
    clean_path = os.path.join(out_dir, "clean")
    written = Observation("clean_rows")
    write_fact_table(clean_transactions(raw), clean_path, written=written)
    clean_rows = written.get["rows"]

    seen = Observation("raw_figures")
    metrics = [F.count(F.lit(1)).alias("raw")]
    metrics += [F.count_if(F.col("Reason") == rule).alias(rule) for rule in REJECT_REASONS]
    metrics += [F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(raw.columns)]
    rejected_path = os.path.join(out_dir, "rejected")
    (
        annotate_rejects(raw)
        .observe(seen, *metrics)
        .filter(F.col("Reason").isNotNull())
        .write.mode("overwrite")
        .parquet(rejected_path)
    )
    figures = seen.get
    raw_rows = figures["raw"]
    funnel = spark.createDataFrame(
        _funnel_rows(raw_rows, {r: figures[r] for r in REJECT_REASONS}, clean_rows),
        "Step int, Rule string, Removed bigint, Remaining bigint",
    )
    profile = spark.createDataFrame(
        [
            (f.name, f.dataType.simpleString(), figures[f"nn{i}"], raw_rows - figures[f"nn{i}"],
             _null_pct(raw_rows - figures[f"nn{i}"], raw_rows))
            for i, f in enumerate(raw.schema.fields)
        ],
        "ColumnName string, DataType string, NonNull bigint, Nulls bigint, NullPct double",
    )
    write_table(profile, os.path.join(out_dir, "raw_profile"))
    write_table(funnel, os.path.join(out_dir, "funnel"))
    stored = read_fact_table(spark, clean_path)
    write_table(quality.profile_clean_columns(stored), os.path.join(out_dir, "clean_profile"))
    write_table(quality.summarize_dataset(stored), os.path.join(out_dir, "summary"))
    if csv_dir:
        write_csv(stored, csv_dir)
    return CleaningRun(
        clean_path=clean_path,
        rejected_path=rejected_path,
        csv_path=csv_dir,
        raw_profile=spark.read.parquet(os.path.join(out_dir, "raw_profile")),
        funnel=spark.read.parquet(os.path.join(out_dir, "funnel")),
        clean_profile=spark.read.parquet(os.path.join(out_dir, "clean_profile")),
        summary=spark.read.parquet(os.path.join(out_dir, "summary")),
        clean=stored,
    )


def clean_invoice_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on the folder's raw invoice lines; return the stored clean table."""
    out = job_folder(spark, "clean_invoice_lines", tables_dir)
    run = run_cleaning(spark, read_invoice_lines(spark, tables_dir), out, csv_dir=os.path.join(out, "csv"))
    return run.clean


def verify_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, store, read back and check the stored table: rows, first and last time, customers, stock codes.

    Raises when the stored row count differs from the rows written.
    """
    out = job_folder(spark, "verify_load", tables_dir)
    written = Observation("written")
    clean = clean_transactions(read_invoice_lines(spark, tables_dir))
    write_fact_table(clean, os.path.join(out, "clean"), written=written)
    stored = read_fact_table(spark, os.path.join(out, "clean"))
    figures = quality.verify_load(stored)
    row = figures.first()
    if row["Rows"] != written.get["rows"]:
        raise RuntimeError(f"stored {row['Rows']} rows but wrote {written.get['rows']}")
    return figures


def load_clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's CSV exports into a fact table (replacing it), verify it, return the stored rows.

    The verification compares the stored row count with the records parsed
    during the write and records the stored table's first and last
    ``InvoiceDate`` and distinct customers and stock codes beside it.
    """
    out = job_folder(spark, "load_clean_exports", tables_dir)
    # Laying out the fact table reads its rows twice, the first time to find the borders of its files.
    parsed = os.path.join(out, "records")
    write_table(parse_csv_exports(read_table(spark, tables_dir, "csv_exports")), parsed)
    read = Observation("records")
    fact_path = os.path.join(out, "fact")
    write_fact_table(spark.read.parquet(parsed), fact_path, written=read)
    stored = read_fact_table(spark, fact_path)
    figures = quality.verify_load(stored)
    check = figures.withColumn("RecordsRead", F.lit(read.get["rows"]).cast("long"))
    write_table(check, os.path.join(out, "verification"))
    row = spark.read.parquet(os.path.join(out, "verification")).first()
    if row["Rows"] != row["RecordsRead"]:
        raise RuntimeError(f"stored {row['Rows']} rows but read {row['RecordsRead']} records")
    return stored


def active_customers_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of customers per day, and estimate from those the customers of every span of months."""
    summaries = os.path.join(job_folder(spark, "active_customers", tables_dir), "daily")
    write_table(reach.daily_customers(clean_transactions(read_invoice_lines(spark, tables_dir))), summaries)
    return reach.customers_per_month_span(spark.read.parquet(summaries))


def load_fact_table_jdbc(spark: SparkSession, tables_dir: str, url: str, table: str,
                         properties: dict | None = None) -> None:
    """Clean the folder's raw lines and write them to a database table, replaced, in batches of 5,000."""
    write_jdbc(clean_transactions(read_invoice_lines(spark, tables_dir)), url, table, 5000, properties)


# The analysis batch over a stored clean table, one result set per query.
ANALYSIS_QUERIES = {
    "preview": lines.preview,
    "country_lines": lines.country_lines,
    "high_value_lines": lines.high_value_lines,
    "lines_between": lines.lines_between,
    "weekday_customers": lines.weekday_customers,
    "country_revenue": countries.country_revenue,
    "top_products_by_units": products.top_products_by_units,
    "weekday_revenue": trends.weekday_revenue,
    "frequent_customers": customers.frequent_customers,
    "high_revenue_products": products.high_revenue_products,
    "country_basket_value": baskets.country_basket_value,
    "top_customers": customers.top_customers,
    "bottom_products": products.bottom_products,
    "customer_basket_profile": customers.customer_basket_profile,
    "cumulative_monthly_revenue": trends.cumulative_monthly_revenue,
    "customer_rank_in_country": customers.customer_rank_in_country,
    "purchase_frequency": customers.purchase_frequency,
    "largest_baskets": baskets.largest_baskets,
    "customer_basket_stats": baskets.customer_basket_stats,
    "basket_summary": baskets.basket_summary,
    "weekly_revenue": trends.weekly_revenue,
    "top_months": trends.top_months,
    "priciest_products": products.priciest_products,
    "country_breakdown": countries.country_breakdown,
    "country_revenue_share": countries.country_revenue_share,
}

REPORT_DATASETS = {
    "report_monthly_revenue": reports.report_monthly_revenue,
    "report_top_customers": reports.report_top_customers,
    "report_top_products": reports.report_top_products,
    "report_top_countries": reports.report_top_countries,
    "report_weekday_orders": reports.report_weekday_orders,
}


def _run_batch(spark: SparkSession, stored: DataFrame, batch: dict, out_dir: str, as_csv: bool) -> DataFrame:
    """Write each query's result under ``out_dir/<name>``; return name, row count and path per result."""
    counts = []
    for name, operator in batch.items():
        path = os.path.join(out_dir, name)
        result = operator(stored)
        if as_csv:
            result.coalesce(1).write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
            back = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
        else:
            write_table(result, path)
            back = spark.read.parquet(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(name).alias("Query"), "Rows", F.lit(path).alias("Path")))
    summary = counts[0]
    for more in counts[1:]:
        summary = summary.unionByName(more)
    return summary


def run_analysis_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and store the lines once, then run the 25 analysis queries over the stored table.

    Each result set is written to its own folder; the returned DataFrame lists
    query name, row count and location.
    """
    out = job_folder(spark, "run_analysis_script", tables_dir)
    fact_path = os.path.join(out, "fact")
    write_fact_table(clean_transactions(read_invoice_lines(spark, tables_dir)), fact_path)
    stored = read_fact_table(spark, fact_path)
    return _run_batch(spark, stored, ANALYSIS_QUERIES, os.path.join(out, "results"), as_csv=False)


def build_report_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the five chart datasets in one run, each written as a CSV file with a header for drawing."""
    out = job_folder(spark, "build_report_datasets", tables_dir)
    fact_path = os.path.join(out, "fact")
    write_fact_table(clean_transactions(read_invoice_lines(spark, tables_dir)), fact_path)
    stored = read_fact_table(spark, fact_path)
    return _run_batch(spark, stored, REPORT_DATASETS, os.path.join(out, "charts"), as_csv=True)


def _parse_and_stage(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Parse the folder's workbook files once and keep the result (rows and errors) as a table."""
    staged = os.path.join(out, "parsed")
    write_table(parse_workbook_files(read_table(spark, tables_dir, "workbook_files")), staged)
    parsed = spark.read.parquet(staged)
    write_table(unreadable_files(parsed), os.path.join(out, "unreadable"))
    return parsed


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every uploaded workbook and archive into raw text lines with their origin.

    Unreadable files are listed with the reason under the job folder
    (``unreadable``); the inputs are only read.
    """
    out = job_folder(spark, "ingest_workbooks", tables_dir)
    return workbook_rows(_parse_and_stage(spark, tables_dir, out))


def unreadable_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the folder's workbook listing that could not be read, with the reason."""
    found = unreadable_files(parse_workbook_files(read_table(spark, tables_dir, "workbook_files")))
    return found.withColumnRenamed("reason", "Reason")


def _uploaded_lines(parsed: DataFrame) -> DataFrame:
    """Parsed workbook rows with the columns of the raw feed lines."""
    return workbook_rows(parsed).select(
        *[F.col(c) for c in BUSINESS_COLUMNS],
        F.col("path").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def clean_workbook_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning job from uploaded workbooks and archives to the stored clean line table."""
    out = job_folder(spark, "clean_workbook_uploads", tables_dir)
    parsed = _parse_and_stage(spark, tables_dir, out)
    return run_cleaning(spark, _uploaded_lines(parsed), out).clean


def consolidate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored fact table from feed lines, uploaded workbooks and CSV exports; lines equal in all columns become one.

    Unreadable workbooks and rejected rows are kept beside it with their
    reasons. Raises when the stored row count differs from the rows written.
    """
    out = job_folder(spark, "consolidate_sales", tables_dir)
    uploads = _uploaded_lines(_parse_and_stage(spark, tables_dir, out))
    raw = read_invoice_lines(spark, tables_dir).unionByName(uploads)
    write_table(rejected_lines(raw), os.path.join(out, "rejected"))
    exports = parse_csv_exports(read_table(spark, tables_dir, "csv_exports"))
    lines_of_all = distinct_lines(normalize_lines(raw).unionByName(exports))
    written = Observation("consolidated")
    fact_path = os.path.join(out, "fact")
    write_fact_table(lines_of_all, fact_path, written=written)
    stored = read_fact_table(spark, fact_path)
    if stored.count() != written.get["rows"]:
        raise RuntimeError(f"stored {stored.count()} rows but wrote {written.get['rows']}")
    return stored


def incremental_load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's feed files not loaded before into the incremental fact table; return the table."""
    from tillroll.streaming.incremental import load_new_feed_files, loaded_lines

    state = job_folder(spark, "incremental_load_lines", tables_dir)
    load_new_feed_files(spark, read_invoice_lines(spark, tables_dir), state)
    return loaded_lines(spark, state)


def rejected_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new feed files and return all raw lines that the loads rejected, with the reason, for correction."""
    from tillroll.streaming.incremental import load_new_feed_files, rejected_feed_lines

    state = job_folder(spark, "rejected_feed_lines", tables_dir)
    load_new_feed_files(spark, read_invoice_lines(spark, tables_dir), state)
    return rejected_feed_lines(spark, state)


# When customers buy: orders and revenue per weekday and hour.
BUYING_HOURS_SQL = """
SELECT DayOfWeek, Hour, COUNT(DISTINCT InvoiceNo) AS Orders, SUM(TotalLineValue) AS Revenue
FROM fact_lines GROUP BY DayOfWeek, Hour
"""


def query_fact_table(spark: SparkSession, tables_dir: str, sql: str = BUYING_HOURS_SQL) -> DataFrame:
    """Store the clean lines and answer an analyst's ``SELECT`` over them, under the name ``fact_lines``."""
    fact_path = os.path.join(job_folder(spark, "query_fact_table", tables_dir), "fact")
    write_fact_table(clean_transactions(read_invoice_lines(spark, tables_dir)), fact_path)
    read_fact_table(spark, fact_path).createOrReplaceTempView("fact_lines")
    return read_query(spark, sql)


def incremental_ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the folder's new or changed workbook files; return the rows of all current files."""
    from tillroll.streaming.incremental import ingest_new_workbooks, ingested_workbook_rows

    state = job_folder(spark, "incremental_ingest_workbooks", tables_dir)
    listing = read_table(spark, tables_dir, "workbook_files")
    ingest_new_workbooks(spark, listing, state)
    return ingested_workbook_rows(spark, listing, state)
