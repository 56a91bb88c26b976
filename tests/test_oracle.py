"""Every query with a SQL statement beside it must return the same rows as that SQL on DuckDB."""

import os

import pytest

from tests.helpers import assert_same_rows, duckdb_result
from tillroll.operators import (affinity, baskets, cleaning, countries, customers, lines, prices, products, quality, reports,
                                retention, returns, rfm, trends, wordings)
from tillroll.plans import analysis

CASES = [
    ("clean_invoice_lines", analysis.clean_invoice_lines, cleaning.CLEAN_LINES_SQL),
    ("country_lines", analysis.country_lines, lines.COUNTRY_LINES_SQL),
    ("high_value_lines", analysis.high_value_lines, lines.HIGH_VALUE_LINES_SQL),
    ("lines_between", analysis.lines_between, lines.LINES_BETWEEN_SQL),
    ("lines_between_whole_days", analysis.lines_between_whole_days, lines.LINES_BETWEEN_WHOLE_DAYS_SQL),
    ("weekday_customers", analysis.weekday_customers, lines.WEEKDAY_CUSTOMERS_SQL),
    ("frequent_customers", analysis.frequent_customers, customers.FREQUENT_CUSTOMERS_SQL),
    ("top_customers", analysis.top_customers, customers.TOP_CUSTOMERS_SQL),
    ("customer_basket_profile", analysis.customer_basket_profile, customers.CUSTOMER_BASKET_PROFILE_SQL),
    ("customer_rank_in_country", analysis.customer_rank_in_country, customers.CUSTOMER_RANK_IN_COUNTRY_SQL),
    ("top_customers_per_country", analysis.top_customers_per_country, customers.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    ("purchase_frequency", analysis.purchase_frequency, customers.PURCHASE_FREQUENCY_SQL),
    ("customer_profile", analysis.customer_profile, rfm.CUSTOMER_PROFILE_SQL),
    ("rfm_scores", analysis.rfm_scores, rfm.RFM_SCORES_SQL),
    ("rfm_segments", analysis.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    ("rfm_segment_summary", analysis.rfm_segment_summary, rfm.RFM_SEGMENT_SUMMARY_SQL),
    ("country_basket_value", analysis.country_basket_value, baskets.COUNTRY_BASKET_VALUE_SQL),
    ("country_basket_value_per_invoice", analysis.country_basket_value_per_invoice,
     baskets.COUNTRY_BASKET_VALUE_PER_INVOICE_SQL),
    ("largest_baskets", analysis.largest_baskets, baskets.LARGEST_BASKETS_SQL),
    ("customer_basket_stats", analysis.customer_basket_stats, baskets.CUSTOMER_BASKET_STATS_SQL),
    ("basket_summary", analysis.basket_summary, baskets.BASKET_SUMMARY_SQL),
    ("top_products_by_units", analysis.top_products_by_units, products.TOP_PRODUCTS_BY_UNITS_SQL),
    ("high_revenue_products", analysis.high_revenue_products, products.HIGH_REVENUE_PRODUCTS_SQL),
    ("bottom_products", analysis.bottom_products, products.BOTTOM_PRODUCTS_SQL),
    ("priciest_products", analysis.priciest_products, products.PRICIEST_PRODUCTS_SQL),
    ("product_revenue_per_order", analysis.product_revenue_per_order, products.PRODUCT_REVENUE_PER_ORDER_SQL),
    ("product_scorecard", analysis.product_scorecard, products.PRODUCT_SCORECARD_SQL),
    ("country_revenue", analysis.country_revenue, countries.COUNTRY_REVENUE_SQL),
    ("country_breakdown", analysis.country_breakdown, countries.COUNTRY_BREAKDOWN_SQL),
    ("country_revenue_share", analysis.country_revenue_share, countries.COUNTRY_REVENUE_SHARE_SQL),
    ("weekday_revenue", analysis.weekday_revenue, trends.WEEKDAY_REVENUE_SQL),
    ("cumulative_monthly_revenue", analysis.cumulative_monthly_revenue, trends.CUMULATIVE_MONTHLY_REVENUE_SQL),
    ("weekly_revenue", analysis.weekly_revenue, trends.WEEKLY_REVENUE_SQL),
    ("weekly_revenue_iso", analysis.weekly_revenue_iso, trends.WEEKLY_REVENUE_ISO_SQL),
    ("top_months", analysis.top_months, trends.TOP_MONTHS_SQL),
    ("monthly_kpis", analysis.monthly_kpis, trends.MONTHLY_KPIS_SQL),
    ("report_monthly_revenue", analysis.report_monthly_revenue, reports.REPORT_MONTHLY_REVENUE_SQL),
    ("report_top_customers", analysis.report_top_customers, reports.REPORT_TOP_CUSTOMERS_SQL),
    ("report_top_products", analysis.report_top_products, reports.REPORT_TOP_PRODUCTS_SQL),
    ("report_top_countries", analysis.report_top_countries, reports.REPORT_TOP_COUNTRIES_SQL),
    ("report_weekday_orders", analysis.report_weekday_orders, reports.REPORT_WEEKDAY_ORDERS_SQL),
    ("profile_columns", analysis.profile_columns, quality.PROFILE_COLUMNS_SQL),
    ("profile_clean_columns", analysis.profile_clean_columns, quality.PROFILE_CLEAN_COLUMNS_SQL),
    ("cleaning_funnel", analysis.cleaning_funnel, quality.CLEANING_FUNNEL_SQL),
    ("rejected_lines", analysis.rejected_lines, quality.REJECTED_LINES_SQL),
    ("describe_line_value", analysis.describe_line_value, quality.DESCRIBE_LINE_VALUE_SQL),
    ("summarize_dataset", analysis.summarize_dataset, quality.SUMMARIZE_DATASET_SQL),
    ("cohort_retention", analysis.cohort_retention, retention.COHORT_RETENTION_SQL),
    ("net_product_revenue", analysis.net_product_revenue, returns.NET_PRODUCT_REVENUE_SQL),
    ("products_bought_together", analysis.products_bought_together, affinity.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("merge_product_wordings", analysis.merge_product_wordings, wordings.MERGE_PRODUCT_WORDINGS_SQL),
    ("price_outliers", analysis.price_outliers, prices.PRICE_OUTLIERS_SQL),
    ("price_elasticity", analysis.price_elasticity, prices.PRICE_ELASTICITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, query, sql):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    actual = query(spark, tables_dir).toPandas()
    expected = duckdb_result(sql, {"invoice_lines": os.path.join(tables_dir, "invoice_lines.parquet")})
    assert_same_rows(actual, expected)
