"""Merging equal lines on large tables."""

import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.operators.cleaning import clean_transactions, distinct_lines, normalize_lines
from tillroll.sources.tables import read_invoice_lines


def _plan_below(df, exchange):
    """What runs before the lines are dealt out by ``exchange``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert exchange in plan
    return plan.split(exchange, 1)[1]


def test_tasks_that_read_lines_hold_none(spark, data_dir):
    raw = read_invoice_lines(spark, os.path.join(data_dir, "sf0.001"))
    assert "Aggregate" not in _plan_below(clean_transactions(raw), "Exchange hashpartitioning")


def test_lines_that_differ_in_a_derived_column_stay(spark, data_dir):
    raw = read_invoice_lines(spark, os.path.join(data_dir, "sf0.001"))

    def with_other_weeks(lines):
        return lines.unionByName(lines.withColumn("WeekNo", (F.col("WeekNo") + 1).cast("tinyint")))

    merged = distinct_lines(with_other_weeks(normalize_lines(raw)))
    assert "Aggregate" not in _plan_below(merged, "Exchange hashpartitioning")
    assert_same_rows(merged.toPandas(), with_other_weeks(clean_transactions(raw)).toPandas())
