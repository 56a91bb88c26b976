"""Approximate and open-ended queries checked against exact figures."""

import os

import pandas as pd

from tillroll.operators import countries, lines, quality, rfm
from tillroll.sources.tables import read_clean_lines, read_invoice_lines


def test_approx_describe_within_rank_error(spark, data_dir):
    raw = read_invoice_lines(spark, os.path.join(data_dir, "sf0.01"))
    values = quality.line_values_before_merge(raw)
    approx = quality.approx_describe_line_value(values).first()
    exact = quality.describe_line_value(values).first()
    assert (approx.Count, approx.Min, approx.Max, approx.Mean, approx.Std) == (
        exact.Count, exact.Min, exact.Max, exact.Mean, exact.Std)
    ordered = sorted(float(r[0]) for r in values.select("TotalLineValue").collect())
    n = len(ordered)
    for p, got in ((0.25, approx.Q25), (0.5, approx.Q50), (0.75, approx.Q75)):
        target = p * (n - 1)
        ranks = [i for i, v in enumerate(ordered) if v == got]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_approx_country_customers_within_five_percent(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.01"))
    approx = {r.Country: r for r in countries.approx_country_customers(clean).collect()}
    exact = {r.Country: r for r in countries.country_revenue(clean).collect()}
    assert set(approx) == set(exact)
    close = 0
    for country, e in exact.items():
        a = approx[country]
        assert a.Revenue == e.TotalRevenue and a.Customers >= 0 and a.Orders >= 0
        ok = abs(a.Customers - e.UniqueCustomers) <= max(0.05 * e.UniqueCustomers, 1)
        ok = ok and abs(a.Orders - e.TotalOrders) <= max(0.05 * e.TotalOrders, 1)
        close += ok
    assert close >= 0.95 * len(exact)


def test_approx_rfm_cut_points_keep_order(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.01"))
    approx = rfm.approx_rfm_scores(clean).toPandas()
    exact = rfm.rfm_scores(clean).toPandas()
    merged = approx.merge(exact, on="CustomerID", suffixes=("_a", "_e"))
    assert len(merged) == len(exact) == len(approx)
    for measure in ("Recency", "Frequency", "Monetary"):
        assert (merged[f"{measure}_a"] == merged[f"{measure}_e"]).all()
    for score, measure, rising in (("F", "Frequency", True), ("M", "Monetary", True), ("R", "Recency", False)):
        ordered = approx.sort_values(measure)
        diffs = ordered[score].diff().dropna()
        assert (diffs >= 0).all() if rising else (diffs <= 0).all()
        assert approx.groupby(measure)[score].nunique().max() == 1


def test_preview_rows_are_clean_lines(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.01"))
    got = lines.preview(clean)
    assert got.count() == 10
    assert got.exceptAll(clean).count() == 0
    assert got.distinct().count() == 10


def test_segments_cover_every_customer(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.01"))
    segments = rfm.rfm_segments(clean).toPandas()
    assert segments["CustomerID"].is_unique
    assert set(segments["Segment"]) <= set(rfm.SEGMENTS)
    summary = rfm.rfm_segment_summary(clean).toPandas()
    assert list(summary["Segment"]) == rfm.SEGMENT_REPORT_ORDER
    assert summary["Customers"].sum() == len(segments)
    assert abs(summary["Revenue"].sum() - float(pd.Series(rfm.rfm_scores(clean).toPandas()["Monetary"]).sum())) < 0.01
