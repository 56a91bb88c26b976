"""Chances of another purchase, and the consolidated fact table."""

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll.operators.retention import repeat_purchase_scores
from tillroll.plans import jobs
from tillroll.sources.tables import read_clean_lines


def _ranking_quality(rows, column):
    """Share of pairs of a buyer and another in which the buyer has the higher value; ties count half."""
    ranks = rows[column].rank()
    buyers = rows["Bought"].sum()
    return (ranks[rows["Bought"]].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(rows) - buyers))


def test_scores_rank_buyers_and_ignore_the_future(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.01")).cache()
    # Jobs that count what they write leave an observation behind in the session.
    counted = Observation("lines")
    clean.observe(counted, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert counted.get["rows"] > 0
    rows = repeat_purchase_scores(clean).toPandas()
    assert rows["Score"].between(0, 1).all() and rows["CustomerID"].is_unique
    assert _ranking_quality(rows, "Score") >= _ranking_quality(rows, "Orders") - 0.05

    as_of = dt.datetime(2011, 10, 1)
    past = clean.filter(F.col("InvoiceDate") < F.lit(as_of).cast("timestamp_ntz"))
    whole, cut = (repeat_purchase_scores(lines, as_of=as_of).toPandas().set_index("CustomerID") for lines in (clean, past))
    assert (whole["Score"] - cut["Score"]).abs().max() < 1e-9 and len(whole) == len(cut)
    assert not cut["Bought"].any()


def test_no_lines_no_scores(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.001")).limit(0)
    assert repeat_purchase_scores(clean).count() == 0


def test_consolidated_lines_are_those_of_all_sources(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    parts = [job(spark, folder) for job in (jobs.clean_invoice_lines_job, jobs.clean_workbook_uploads, jobs.load_clean_exports)]
    expected = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    stored = jobs.consolidate_sales(spark, folder)
    assert stored.count() == expected.count() > parts[0].count()
    assert stored.exceptAll(expected).count() == 0
