"""Products that customers buy one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def purchase_sequences(df: DataFrame, min_support_pct: float = 15) -> DataFrame:
    """Sequences of two or more products that at least ``min_support_pct`` percent of all customers bought in that order.

    Each product of a sequence was bought on a later day than the one before;
    other purchases may lie between, and a product may recur. Codes that don't
    start with a digit are services and take no part.

    Sequences grow by one product at a time. A customer can only follow
    A > B > C if they follow A > B and B > C, so two frequent sequences that
    overlap are joined within each customer. The earliest day on which a customer
    completes a sequence decides how it can go on.
    """
    checkpoint_dir(df.sparkSession)
    bought = df.select("CustomerID", "StockCode", F.to_date("InvoiceDate").alias("day")).distinct().checkpoint(eager=True)
    least = F.lit(min_support_pct * bought.select("CustomerID").distinct().count())

    def frequent(followed: DataFrame) -> DataFrame:
        return followed.groupBy("codes").agg(F.count(F.lit(1)).alias("Customers")).filter(F.col("Customers") * 100 >= least)

    # One row per customer and sequence, with the days of its last product from the earliest completion on.
    followed = bought.filter(F.col("StockCode").rlike("^[0-9]")).groupBy("CustomerID", F.array("StockCode").alias("codes")).agg(
        F.sort_array(F.collect_set("day")).alias("days"))
    followed = followed.join(frequent(followed), "codes", "left_semi").checkpoint(eager=True)
    length, found = 1, followed.select("codes", F.lit(0).cast("long").alias("Customers")).limit(0)
    while not followed.isEmpty():
        start = followed.select("CustomerID", F.col("codes").alias("start"), F.col("days")[0].alias("end"),
                                F.slice("codes", 2, length - 1).alias("shared"))
        follow_up = followed.select("CustomerID", F.slice("codes", length, 1).alias("last"), "days",
                                    F.slice("codes", 1, length - 1).alias("shared"))
        longer = start.join(follow_up, ["CustomerID", "shared"]).select(
            "CustomerID", F.concat("start", "last").alias("codes"), F.filter("days", lambda day: day > F.col("end")).alias("days"),
        ).filter(F.size("days") > 0).checkpoint(eager=True)
        kept = frequent(longer).checkpoint(eager=True)
        found = found.unionByName(kept)
        followed = longer.join(kept, "codes", "left_semi").checkpoint(eager=True)
        length += 1
    return found.select(F.array_join("codes", " > ").alias("Sequence"), F.size("codes").alias("Length"), "Customers")
