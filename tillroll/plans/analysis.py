"""Queries over a data folder: each reads the raw tables, cleans them and runs one operator.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``invoice_lines.parquet`` and so on), and returns a
lazy ``DataFrame``. The clean lines are part of each plan, so a query always
reflects the raw table it was given; jobs that run many queries over one
stored clean table are in ``tillroll.plans.jobs``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (affinity, baskets, countries, customers, demand, forecast, lines, prices, products, quality,
                                recommendations, reports, retention, returns, rfm, sequences, trends, wordings)
from tillroll.operators.cleaning import clean_sales_and_returns
from tillroll.operators.cleaning import rejected_lines as _rejected_lines
from tillroll.plans.jobs import job_folder
from tillroll.sources.files import write_table
from tillroll.sources.tables import read_clean_lines, read_invoice_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clean_lines(spark, tables_dir)


# Lines
def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 10 clean lines with all their columns."""
    return lines.preview(_clean(spark, tables_dir))


def country_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest clean lines of Germany."""
    return lines.country_lines(_clean(spark, tables_dir))


def high_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines worth more than 500, largest first."""
    return lines.high_value_lines(_clean(spark, tables_dir))


def lines_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines from 2011-11-01 00:00 to 2011-12-31 00:00 inclusive, oldest first."""
    return lines.lines_between(_clean(spark, tables_dir))


def lines_between_whole_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines from 1 November through the whole of 31 December 2011."""
    return lines.lines_between_whole_days(_clean(spark, tables_dir))


def weekday_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-country pairs that bought on a Friday."""
    return lines.weekday_customers(_clean(spark, tables_dir))


# Customers
def frequent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than 20 orders and their spend."""
    return customers.frequent_customers(_clean(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 customer-country pairs with the highest lifetime value."""
    return customers.top_customers(_clean(spark, tables_dir))


def customer_basket_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most valuable customer-country pairs with basket averages."""
    return customers.customer_basket_profile(_clean(spark, tables_dir))


def customer_rank_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rank of customers within their country; first 50 rows in country order."""
    return customers.customer_rank_in_country(_clean(spark, tables_dir))


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked in the top 3 of their country."""
    return customers.top_customers_per_country(_clean(spark, tables_dir))


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, first and last purchase and tenure per customer-country pair."""
    return customers.purchase_frequency(_clean(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with value, orders, tenure, basket and RFM measures."""
    return rfm.customer_profile(_clean(spark, tables_dir))


# RFM
def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-quintile RFM scores of every customer."""
    return rfm.rfm_scores(_clean(spark, tables_dir))


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores with approximate quintile cut points."""
    return rfm.approx_rfm_scores(_clean(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention segment of every customer."""
    return rfm.rfm_segments(_clean(spark, tables_dir))


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per retention segment."""
    return rfm.rfm_segment_summary(_clean(spark, tables_dir))


# Baskets
def country_basket_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose line-weighted average basket value exceeds 25."""
    return baskets.country_basket_value(_clean(spark, tables_dir))


def country_basket_value_per_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose per-invoice average basket value exceeds 25."""
    return baskets.country_basket_value_per_invoice(_clean(spark, tables_dir))


def largest_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most valuable baskets."""
    return baskets.largest_baskets(_clean(spark, tables_dir))


def customer_basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket statistics of the 20 customers with the highest average basket."""
    return baskets.customer_basket_stats(_clean(spark, tables_dir))


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of all baskets."""
    return baskets.basket_summary(_clean(spark, tables_dir))


# Products
def top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 products with the most units sold."""
    return products.top_products_by_units(_clean(spark, tables_dir))


def high_revenue_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with revenue above 10,000."""
    return products.high_revenue_products(_clean(spark, tables_dir))


def bottom_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 products with the lowest revenue."""
    return products.bottom_products(_clean(spark, tables_dir))


def priciest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 products with the highest mean price among those selling more than 100 units."""
    return products.priciest_products(_clean(spark, tables_dir))


def product_revenue_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order of every product."""
    return products.product_revenue_per_order(_clean(spark, tables_dir))


def product_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product with its measures and revenue rank."""
    return products.product_scorecard(_clean(spark, tables_dir))


# Countries
def country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, customers, orders and mean line value per country."""
    return countries.country_revenue(_clean(spark, tables_dir))


def country_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, orders, units, revenue and mean line value per country."""
    return countries.country_breakdown(_clean(spark, tables_dir))


def country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 countries with most revenue and their revenue share."""
    return countries.country_revenue_share(_clean(spark, tables_dir))


def approx_country_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: exact revenue, estimated distinct customers and orders."""
    return countries.approx_country_customers(_clean(spark, tables_dir))


# Trends
def weekday_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per weekday, Monday first."""
    return trends.weekday_revenue(_clean(spark, tables_dir))


def cumulative_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and its running total."""
    return trends.cumulative_monthly_revenue(_clean(spark, tables_dir))


def weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per calendar year and ISO week."""
    return trends.weekly_revenue(_clean(spark, tables_dir))


def weekly_revenue_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per ISO year and week."""
    return trends.weekly_revenue_iso(_clean(spark, tables_dir))


def top_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 months with the highest revenue."""
    return trends.top_months(_clean(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, running revenue, orders, customers, units and mean basket."""
    return trends.monthly_kpis(_clean(spark, tables_dir))


# Chart datasets
def _charted(spark: SparkSession, tables_dir: str, name: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write a chart's few rows as one file, which keeps their order, and read it back."""
    path = os.path.join(job_folder(spark, name, tables_dir), "chart")
    write_table(report(_clean(spark, tables_dir)).coalesce(1), path)
    return spark.read.parquet(path)


def report_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue chart dataset, written for the chart and returned."""
    return _charted(spark, tables_dir, "report_monthly_revenue", reports.report_monthly_revenue)


def report_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-customers chart dataset, written for the chart and returned."""
    return _charted(spark, tables_dir, "report_top_customers", reports.report_top_customers)


def report_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-products chart dataset, written for the chart and returned."""
    return _charted(spark, tables_dir, "report_top_products", reports.report_top_products)


def report_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-countries chart dataset, written for the chart and returned."""
    return _charted(spark, tables_dir, "report_top_countries", reports.report_top_countries)


def report_weekday_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday orders chart dataset, written for the chart and returned."""
    return _charted(spark, tables_dir, "report_weekday_orders", reports.report_weekday_orders)


# Data quality
def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, normalised, deduplicated clean line table."""
    return _clean(spark, tables_dir)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null profile of the raw invoice lines."""
    return quality.profile_columns(read_invoice_lines(spark, tables_dir))


def profile_clean_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null profile of the clean lines."""
    return quality.profile_clean_columns(_clean(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed and remaining per cleaning step."""
    return quality.cleaning_funnel(read_invoice_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines rejected by cleaning, with their reason."""
    return _rejected_lines(read_invoice_lines(spark, tables_dir))


def describe_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of line values before duplicate merging, exact quartiles."""
    return quality.describe_line_value(quality.line_values_before_merge(read_invoice_lines(spark, tables_dir)))


def approx_describe_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of line values with approximate quartiles."""
    return quality.approx_describe_line_value(
        quality.line_values_before_merge(read_invoice_lines(spark, tables_dir))
    )


def summarize_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the clean lines."""
    return quality.summarize_dataset(_clean(spark, tables_dir))


# Retention, returns and affinity
def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and revenue of each month's new customers in that and later months."""
    return retention.cohort_retention(_clean(spark, tables_dir))


def repeat_purchase_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each customer is to buy again within 30 days, and whether they did."""
    return retention.repeat_purchase_scores(_clean(spark, tables_dir))


def net_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, returns and what is left of each stock code's revenue."""
    return returns.net_product_revenue(clean_sales_and_returns(read_invoice_lines(spark, tables_dir)))


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.customer_value_forecast(read_clean_lines(spark, tables_dir))


def match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.match_returns_to_sales(clean_sales_and_returns(read_invoice_lines(spark, tables_dir)))


def merge_product_wordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordings.merge_product_wordings(read_clean_lines(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_outliers(read_clean_lines(spark, tables_dir))


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_elasticity(read_clean_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs found together in at least 1 % of all orders."""
    return affinity.products_bought_together(_clean(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least 15 % of all customers bought one after another on different days."""
    return sequences.purchase_sequences(_clean(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they had not bought 90 days before the end of the data."""
    return recommendations.recommend_products(_clean(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product sold in the last four weeks of the data, and how many were expected."""
    return demand.product_demand_forecast(_clean(spark, tables_dir))
