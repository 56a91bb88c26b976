"""Which customers come back: monthly cohorts and the chance of another purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import average_units, money
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import with_clean_lines
from tillroll.session import checkpoint_dir

FEATURES = ["LogOrders", "LogRecency", "LogDays", "Pace"]


def cohort_retention(df: DataFrame) -> DataFrame:
    """Active customers and revenue per cohort (month of the first purchase) and month since.

    Months in which nobody of a cohort bought are absent.
    """
    month = F.col("Year").cast("int") * 12 + F.col("Month") - 1
    monthly = df.groupBy("CustomerID", month.alias("month")).agg(F.sum("TotalLineValue").alias("value"))
    won = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    cells = won.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("MonthsSince")).agg(
        F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("value").alias("value"))
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("CohortSize", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("CohortMonth"),
        "MonthsSince", "CohortSize", "ActiveCustomers",
        average_units(F.col("ActiveCustomers") * 100, F.col("CohortSize")).alias("RetentionPct"),
        money(F.col("value")).alias("Revenue"),
    )


COHORT_RETENTION_SQL = with_clean_lines(
    f"""
, won AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate)) AS cohort FROM clean GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS CohortSize FROM won GROUP BY cohort),
cells AS (SELECT cohort, CAST(date_diff('month', cohort, InvoiceDate) AS INTEGER) AS MonthsSince,
                 count(DISTINCT CustomerID) AS ActiveCustomers, sum(TotalLineValue) AS value
          FROM clean JOIN won USING (CustomerID) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS CohortMonth, MonthsSince, CohortSize, ActiveCustomers,
       {q.avg_units('ActiveCustomers * 100', 'CohortSize')} AS RetentionPct, {q.money('value')} AS Revenue
FROM cells JOIN sizes USING (cohort)
"""
)


def _behaviour(purchases: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Each customer's purchases before ``as_of`` as features, and whether they bought in the ``days`` after it."""
    moment, end = F.lit(as_of).cast("timestamp_ntz"), F.lit(as_of + dt.timedelta(days)).cast("timestamp_ntz")
    past = F.col("InvoiceDate") < moment

    def days_since(time: Column) -> Column:
        return F.datediff(moment, time)

    seen = purchases.filter(F.col("InvoiceDate") < end).groupBy("CustomerID").agg(
        F.countDistinct(F.when(past, F.col("InvoiceNo"))).alias("Orders"),
        F.countDistinct(F.when(past, F.to_date("InvoiceDate"))).alias("active"),
        days_since(F.max(F.when(past, F.col("InvoiceDate")))).alias("recency"),
        days_since(F.min(F.when(past, F.col("InvoiceDate")))).alias("tenure"),
        F.max(~past).alias("Bought"),
    ).filter("active > 0")
    return seen.select(
        "CustomerID", "Orders", "Bought", F.log1p("Orders").alias("LogOrders"), F.log1p("recency").alias("LogRecency"),
        F.log1p("active").alias("LogDays"), (F.col("active") / (F.col("tenure") + days)).alias("Pace"))


def repeat_purchase_scores(df: DataFrame, days: int = 30, as_of: dt.datetime | None = None) -> DataFrame:
    """Score from 0 to 1 how likely each customer is to buy within ``days`` from ``as_of``, a midnight.

    A logistic regression learns from the ``days`` before ``as_of``: who bought
    then, given what they had done until then. Nothing after ``as_of`` enters a
    score. If everybody or nobody bought in that time, there is nothing to learn
    and more orders score higher. Without ``as_of`` the last ``days`` of the
    data are what is predicted.
    """
    checkpoint_dir(df.sparkSession)
    purchases = df.select("CustomerID", "InvoiceNo", "InvoiceDate").distinct().checkpoint(eager=True)
    if as_of is None:
        last = purchases.agg(F.max("InvoiceDate")).first()[0] or dt.datetime(1970, 1, 1)
        as_of = dt.datetime.combine(last.date(), dt.time()) + dt.timedelta(1 - days)
    learnt = _behaviour(purchases, as_of - dt.timedelta(days), days).withColumn("label", F.col("Bought").cast("double"))
    current = _behaviour(purchases, as_of, days)
    score = F.col("Orders") / (F.col("Orders") + 1)
    if learnt.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learnt))
        terms = [F.lit(float(weight)) * F.col(name) for name, weight in zip(FEATURES, model.coefficients)]
        score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return current.select("CustomerID", "Orders", "Bought", score.alias("Score"))
