"""Odd input and stopped runs: nothing is lost, doubled or half read, and no single value stops a job."""

import io
import os
import zipfile
from datetime import datetime
from tillroll.functions.schema import RAW_LINES_SCHEMA
from tillroll.operators.cleaning import clean_transactions, rejected_lines
from tillroll.plans import analysis, jobs
from tillroll.sources.tables import read_table
from tillroll.sources.workbooks import parse_workbook_files, unreadable_files, workbook_rows


def _lines(spark, *changes, source="feed-1", received="2011-02-01 10:00:00"):
    # Made up for the test.
    line = {"InvoiceNo": "536365", "StockCode": "85123A", "Description": "HEART", "Quantity": "6",
            "InvoiceDate": "2011-01-05 08:26:00", "UnitPrice": "2.55", "CustomerID": "17850", "Country": "France",
            "source_file": source, "received_at": datetime.fromisoformat(received)}
    return spark.createDataFrame([tuple((line | change).values()) for change in changes], RAW_LINES_SCHEMA)


def test_values_that_do_not_fit_are_rejected(spark):
    raw = _lines(spark, {}, {"Quantity": "3000000000"}, {"Quantity": "2000000000", "UnitPrice": "99999999999"},
                 {"InvoiceDate": "2011-01-05\n"})
    assert clean_transactions(raw).count() == 1
    assert sorted(r.Reason for r in rejected_lines(raw).collect()) == ["bad_date", "not_positive", "not_positive"]


def _cut_sheet(content):
    """The same workbook with the second half of its first sheet missing."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[:len(data) // 2] if name.startswith("xl/worksheets/") else data)
    return out.getvalue()


def test_half_damaged_workbooks_give_no_rows(spark, data_dir):
    files = read_table(spark, os.path.join(data_dir, "sf0.001"), "workbook_files").toPandas()
    good = workbook_rows(parse_workbook_files(spark.createDataFrame(files))).filter("member IS NULL").first()["path"]
    cut = _cut_sheet(files.set_index("path").loc[good, "content"])
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("inner.xlsx", cut)
    listing = spark.createDataFrame([("a.xlsx", cut), ("b.zip", packed.getvalue())], "path string, content binary")
    parsed = parse_workbook_files(listing)
    assert workbook_rows(parsed).count() == 0
    assert sorted((r.path, r.member) for r in unreadable_files(parsed).collect()) == [("a.xlsx", None),
                                                                                     ("b.zip", "inner.xlsx")]


def test_chart_is_written_in_order(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    chart = analysis.report_top_countries(spark, tables)
    path = os.path.join(jobs.job_folder(spark, "report_top_countries", tables), "chart")
    revenue = [row[1] for row in spark.read.parquet(path).collect()]
    assert revenue == sorted(revenue) == [row[1] for row in chart.collect()]


def test_sql_over_the_stored_lines(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    hours = jobs.query_fact_table(spark, tables).agg({"Revenue": "sum"}).first()[0]
    assert hours == jobs.query_fact_table(spark, tables, "SELECT SUM(TotalLineValue) FROM fact_lines").first()[0]
