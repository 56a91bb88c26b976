"""Ranks and positions over a whole DataFrame without a single-partition window.

``rank().over(Window.orderBy(...))`` with no partition key moves every row to
one task. Here rows are first counted per distinct value, so a value that many
rows share is one row from then on. The distinct values are stored once and cut
into buckets at fixed boundaries, which are plain numbers in the plan: every
step that needs a value's bucket gets the same one, whatever Spark reuses or
computes again. The rows ahead of a value are those of lower buckets, of which
there are a bounded number, and those ahead of it within its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

BUCKETS = 200


def value_runs(df: DataFrame, value_col: str, descending: bool = False, buckets: int = BUCKETS) -> DataFrame:
    """One row per distinct value: ``value``, its number of rows, and how many rows come ``before`` it.

    Nulls come last in either order.
    """
    checkpoint_dir(df.sparkSession)
    runs = df.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    # At most `buckets` numbers, whatever the size of the data.
    cuts = runs.agg(F.percentile_approx("value", [i / buckets for i in range(1, buckets)])).first()[0] or []
    below = F.lit(0)
    if cuts:
        kind = runs.schema["value"].dataType
        edges = F.array(*[F.lit(cut).cast(kind) for cut in sorted(set(cuts))])
        below = F.size(F.filter(edges, lambda edge: edge < F.col("value")))
    bucket = F.when(F.col("value").isNull(), buckets).otherwise(-below if descending else below)
    placed = runs.withColumn("_bucket", bucket)
    totals = placed.groupBy("_bucket").agg(F.sum("rows").alias("_rows"))
    lower = F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")
    starts = totals.select("_bucket", lower.alias("_lower"))
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    inside = F.sum("rows").over(Window.partitionBy("_bucket").orderBy(order)) - F.col("rows")
    return placed.withColumn("_inside", inside).join(F.broadcast(starts), "_bucket").select(
        "value", "rows", (F.col("_lower") + F.col("_inside")).alias("before"))


def with_global_rank(df: DataFrame, value_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """Add ``rank_col``: SQL ``RANK()`` over the whole DataFrame ordered by ``value_col`` (nulls last)."""
    ranks = value_runs(df, value_col, descending).select("value", (F.col("before") + 1).cast("int").alias(rank_col))
    return df.join(ranks, df[value_col].eqNullSafe(ranks["value"])).drop("value")


def value_at(position: Column) -> Column:
    """Aggregate over :func:`value_runs`: the value of the row at a 1-based position."""
    return F.max(F.when((F.col("before") < position) & (position <= F.col("before") + F.col("rows")), F.col("value")))


def discrete_percentiles(df: DataFrame, value_col: str, fractions: list[tuple[int, int]]) -> DataFrame:
    """One row with the exact discrete percentiles of ``value_col`` (nulls ignored).

    ``fractions`` are ``(numerator, denominator)`` pairs; the percentile for
    ``p = num / den`` is the value at ascending position ``ceil(p * N)``, the
    smallest value with at least that share of rows at or below it. Columns
    are named ``p0, p1, ...``.
    """
    runs = with_total(value_runs(df.filter(F.col(value_col).isNotNull()), value_col))
    return runs.agg(*[
        value_at(F.call_function("div", F.col("total") * num + (den - 1), F.lit(den))).alias(f"p{i}")
        for i, (num, den) in enumerate(fractions)
    ])


def with_total(runs: DataFrame) -> DataFrame:
    """Add ``total``, the number of rows behind all of ``runs``."""
    return runs.crossJoin(F.broadcast(runs.agg(F.sum("rows").alias("total"))))
