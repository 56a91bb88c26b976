"""RFM scoring and retention segments.

Each customer (all countries together) gets three measures:

- Recency: days from the date of the last purchase to ``as_of``, which is the
  day after the latest clean invoice date;
- Frequency: distinct invoices;
- Monetary: exact revenue.

For each measure the cut points are the 20th, 40th, 60th and 80th discrete
percentiles over all customers (the smallest value with at least that share of
customers at or below it). With ``b`` the number of cut points strictly below
the customer's value, F and M score ``1 + b`` and R scores ``5 - b``, so tied
customers always score alike.

The cut points are computed without gathering the measure into one task:
exact ones from a range-partitioned position (``tillroll.operators.ranking``),
approximate ones from ``percentile_approx`` sketches. Either way they end as a
one-row result used as a scalar subquery, not joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import average_money, money, share_pct
from tillroll.operators.baskets import invoice_parts
from tillroll.operators.cleaning import with_clean_lines
from tillroll.operators.ranking import discrete_percentiles
from tillroll.session import checkpoint_dir

QUINTILE_CUTS = [(1, 5), (2, 5), (3, 5), (4, 5)]

# Retention segments, in the order their rules are tried.
SEGMENTS = ["Champions", "New Customers", "Loyal Customers", "Potential Loyalists", "At-Risk", "Lost / Lapsed"]

# The order segments are reported in.
SEGMENT_REPORT_ORDER = [
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "New Customers",
    "At-Risk",
    "Lost / Lapsed",
]


def as_of_date(measures: DataFrame) -> Column:
    """The day after the latest purchase, as a scalar subquery over per-customer ``LastPurchase``.

    Every line belongs to some customer group (a null customer is a group
    too), so this equals the day after the latest invoice date of the lines.
    """
    return measures.agg(F.date_add(F.to_date(F.max("LastPurchase")), 1).alias("as_of")).scalar()


def customer_measures(df: DataFrame) -> DataFrame:
    """Per customer: ``LastPurchase``, ``Frequency`` (distinct invoices) and ``MonetaryExact`` (decimal)."""
    return df.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalLineValue").alias("MonetaryExact"),
    )


def _with_recency(measures: DataFrame, as_of: Column) -> DataFrame:
    return measures.withColumn("Recency", F.datediff(as_of, F.to_date("LastPurchase")).cast("int"))


def _exact_cuts(measures: DataFrame, column: str) -> Column:
    cuts = discrete_percentiles(measures, column, QUINTILE_CUTS)
    return cuts.select(F.array(*[f"p{i}" for i in range(len(QUINTILE_CUTS))])).scalar()


def _approx_cuts(measures: DataFrame, column: str, accuracy: int) -> Column:
    fractions = [num / den for num, den in QUINTILE_CUTS]
    return measures.agg(F.percentile_approx(column, fractions, accuracy)).scalar()


def _below(cuts: Column, value: Column) -> Column:
    """How many of the four cut points lie strictly below ``value``.

    Spelled out per element: a scalar subquery may not sit inside a
    higher-order function such as ``filter``.
    """
    hits = [F.coalesce((F.element_at(cuts, i + 1) < value).cast("int"), F.lit(0)) for i in range(len(QUINTILE_CUTS))]
    return hits[0] + hits[1] + hits[2] + hits[3]


def score_measures(measures: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Add ``Recency``, ``R``, ``F`` and ``M`` to per-customer measures (``LastPurchase``, ``Frequency``, ``MonetaryExact``).

    The measures feed five plans (the as-of date, three sets of cut points
    and the scoring), so they are checkpointed once to the shared checkpoint
    folder; they are one row per customer, far smaller than the lines.
    """
    checkpoint_dir(measures.sparkSession)
    stored = measures.checkpoint(eager=True)
    with_recency = _with_recency(stored, as_of_date(stored))
    if approximate:
        cuts = {c: _approx_cuts(with_recency, c, accuracy) for c in ("Recency", "Frequency", "MonetaryExact")}
    else:
        cuts = {c: _exact_cuts(with_recency, c) for c in ("Recency", "Frequency", "MonetaryExact")}
    return with_recency.withColumns(
        {
            "R": (F.lit(5) - _below(cuts["Recency"], F.col("Recency"))).cast("int"),
            "F": (F.lit(1) + _below(cuts["Frequency"], F.col("Frequency"))).cast("int"),
            "M": (F.lit(1) + _below(cuts["MonetaryExact"], F.col("MonetaryExact"))).cast("int"),
        }
    )


def rfm_scores(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Recency, Frequency, Monetary and their 1-to-5 scores for every customer."""
    scored = score_measures(customer_measures(df), approximate, accuracy)
    return scored.select(
        "CustomerID", "Recency", "Frequency", money(F.col("MonetaryExact")).alias("Monetary"), "R", "F", "M"
    )


def approx_rfm_scores(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``rfm_scores`` with approximate quintile cut points (rank error at most ``1 / accuracy`` of customers)."""
    return rfm_scores(df, approximate=True, accuracy=accuracy)


def segment(r: Column, f: Column, m: Column, frequency: Column) -> Column:
    """The first retention segment whose rule matches."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
        .when((r >= 4) & (frequency == 1), F.lit("New Customers"))
        .when((r >= 3) & (f >= 4) & (m >= 3), F.lit("Loyal Customers"))
        .when(r >= 3, F.lit("Potential Loyalists"))
        .when(f >= 3, F.lit("At-Risk"))
        .otherwise(F.lit("Lost / Lapsed"))
    )


def _segmented(df: DataFrame) -> DataFrame:
    scored = score_measures(customer_measures(df))
    return scored.withColumn("Segment", segment(F.col("R"), F.col("F"), F.col("M"), F.col("Frequency")))


def rfm_segments(df: DataFrame) -> DataFrame:
    """Every customer's R, F, M scores and retention segment."""
    return _segmented(df).select("CustomerID", "R", "F", "M", "Segment")


def rfm_segment_summary(df: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share of each of the six segments, empty ones included.

    One global aggregate with a conditional count and sum per segment, then
    unpivoted into six rows: no join against a list of names.
    """
    seg = _segmented(df)
    aggs = [F.sum("MonetaryExact").alias("all_rev")]
    for i, name in enumerate(SEGMENT_REPORT_ORDER):
        hit = F.col("Segment") == name
        aggs.append(F.count_if(hit).alias(f"c{i}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("MonetaryExact"))), F.lit(0).cast("decimal(28,2)")).alias(f"r{i}"))
    totals = seg.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("Segment"),
                F.col(f"c{i}").cast("long").alias("Customers"),
                F.col(f"r{i}").alias("RevenueExact"),
            )
            for i, name in enumerate(SEGMENT_REPORT_ORDER)
        ]
    )
    return totals.select(F.inline(rows), "all_rev").select(
        "Segment",
        "Customers",
        money(F.col("RevenueExact")).alias("Revenue"),
        share_pct(F.col("RevenueExact"), F.col("all_rev")).alias("RevenueSharePct"),
    )


def customer_profile(df: DataFrame) -> DataFrame:
    """One row per customer joining value, orders, tenure, basket and RFM measures."""
    parts = invoice_parts(df, "Country")
    totals = parts.groupBy("CustomerID").agg(
        F.countDistinct("Country").alias("Countries"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalLineValue").alias("MonetaryExact"),
        F.sum("Quantity").alias("Units"),
        F.min("FirstPurchase").alias("FirstPurchase"),
        F.max("LastPurchase").alias("LastPurchase"),
    )
    baskets = (
        parts.groupBy("CustomerID", "InvoiceNo")
        .agg(F.sum("TotalLineValue").alias("BasketValue"))
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("Baskets"), F.sum("BasketValue").alias("BasketValueSum"))
    )
    scored = score_measures(totals)
    return scored.join(baskets, "CustomerID").select(
        "CustomerID",
        "Countries",
        F.col("Frequency").alias("Orders"),
        money(F.col("MonetaryExact")).alias("Revenue"),
        "Units",
        "FirstPurchase",
        "LastPurchase",
        F.datediff(F.to_date("LastPurchase"), F.to_date("FirstPurchase")).cast("int").alias("TenureDays"),
        average_money(F.col("BasketValueSum"), F.col("Baskets")).alias("AvgBasketValue"),
        "Recency",
        "R",
        "F",
        "M",
        segment(F.col("R"), F.col("F"), F.col("M"), F.col("Frequency")).alias("Segment"),
    )


# DuckDB statements restating the scoring; cut points come from quantile_disc.
_RFM_BASE_SQL = """
, cm AS (
  SELECT CustomerID, max(InvoiceDate) AS last, count(DISTINCT InvoiceNo) AS Frequency, sum(TotalLineValue) AS mon
  FROM clean GROUP BY CustomerID),
as_of AS (SELECT CAST(max(InvoiceDate) AS DATE) + 1 AS d FROM clean),
m AS (SELECT cm.*, CAST(date_diff('day', CAST(last AS DATE), as_of.d) AS INTEGER) AS Recency FROM cm, as_of),
cuts AS (
  SELECT quantile_disc(Recency, [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_disc(Frequency, [0.2, 0.4, 0.6, 0.8]) AS fc,
         quantile_disc(mon, [0.2, 0.4, 0.6, 0.8]) AS mc FROM m),
s AS (
  SELECT m.*,
    CAST(5 - len(list_filter(rc, lambda x: x < Recency)) AS INTEGER) AS R,
    CAST(1 + len(list_filter(fc, lambda x: x < Frequency)) AS INTEGER) AS F,
    CAST(1 + len(list_filter(mc, lambda x: x < mon)) AS INTEGER) AS M
  FROM m, cuts),
g AS (
  SELECT s.*, CASE
    WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'Champions'
    WHEN R >= 4 AND Frequency = 1 THEN 'New Customers'
    WHEN R >= 3 AND F >= 4 AND M >= 3 THEN 'Loyal Customers'
    WHEN R >= 3 THEN 'Potential Loyalists'
    WHEN F >= 3 THEN 'At-Risk'
    ELSE 'Lost / Lapsed' END AS Segment
  FROM s)
"""


def _rfm_sql(select: str) -> str:
    return with_clean_lines(_RFM_BASE_SQL + select)


RFM_SCORES_SQL = _rfm_sql(
    """
SELECT CustomerID, Recency, CAST(Frequency AS BIGINT) AS Frequency, CAST(mon AS DOUBLE) AS Monetary, R, F, M FROM g
"""
)

RFM_SEGMENTS_SQL = _rfm_sql("SELECT CustomerID, R, F, M, Segment FROM g")

RFM_SEGMENT_SUMMARY_SQL = _rfm_sql(
    """
, names AS (SELECT unnest(['Champions', 'Loyal Customers', 'Potential Loyalists', 'New Customers',
                           'At-Risk', 'Lost / Lapsed']) AS Segment),
agg AS (SELECT Segment, count(*) AS c, sum(mon) AS rev FROM g GROUP BY Segment),
tot AS (SELECT sum(mon) AS allrev FROM g)
SELECT names.Segment, CAST(coalesce(agg.c, 0) AS BIGINT) AS Customers,
       CAST(coalesce(agg.rev, 0) AS DOUBLE) AS Revenue,
       CAST((CASE WHEN CAST(tot.allrev * 100 AS HUGEINT) > 0 THEN
         (2 * CAST(coalesce(agg.rev, 0) * 100 AS HUGEINT) * 10000 + CAST(tot.allrev * 100 AS HUGEINT))
         // (2 * CAST(tot.allrev * 100 AS HUGEINT)) END) AS DOUBLE) / 100 AS RevenueSharePct
FROM names LEFT JOIN agg ON names.Segment = agg.Segment, tot
"""
)

CUSTOMER_PROFILE_SQL = _rfm_sql(
    """
, t AS (
  SELECT CustomerID, count(DISTINCT Country) AS Countries, sum(Quantity) AS Units,
         min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase FROM clean GROUP BY CustomerID),
b AS (SELECT CustomerID, InvoiceNo, sum(TotalLineValue) AS v FROM clean GROUP BY CustomerID, InvoiceNo),
bb AS (SELECT CustomerID, count(*) AS nb, sum(v) AS sv FROM b GROUP BY CustomerID)
SELECT g.CustomerID, CAST(t.Countries AS BIGINT) AS Countries, CAST(g.Frequency AS BIGINT) AS Orders,
       CAST(g.mon AS DOUBLE) AS Revenue, CAST(t.Units AS BIGINT) AS Units, t.FirstPurchase, t.LastPurchase,
       CAST(date_diff('day', CAST(t.FirstPurchase AS DATE), CAST(t.LastPurchase AS DATE)) AS INTEGER) AS TenureDays,
       CAST((2 * CAST(bb.sv * 100 AS HUGEINT) + bb.nb) // (2 * bb.nb) AS DOUBLE) / 100 AS AvgBasketValue,
       g.Recency, g.R, g.F, g.M, g.Segment
FROM g JOIN t ON g.CustomerID = t.CustomerID JOIN bb ON g.CustomerID = bb.CustomerID
"""
)
