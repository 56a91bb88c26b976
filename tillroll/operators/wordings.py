"""Descriptions that differ a little and probably name one product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import with_clean_lines
from tillroll.session import checkpoint_dir


def _trigrams(text: Column) -> Column:
    """The different three-character strings in ``text``, which has at least three characters."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda at: F.substring(text, at, F.lit(3))))


def merge_product_wordings(df: DataFrame, min_likeness: float = 0.7) -> DataFrame:
    """Pairs of descriptions that share at least ``min_likeness`` of their trigrams, and which of the two to keep.

    ``Likeness`` is the number of trigrams in both divided by the number in
    either. The wording with more lines is kept, on a tie the first in code
    point order. ``SameCode`` tells whether a stock code is sold under both.

    Two wordings that are alike enough share one of their rarest trigrams, so
    only those are looked up: of ``n`` trigrams all but the share that must
    agree, and one. Common ones, such as those of "set of", bring nothing together.
    """
    checkpoint_dir(df.sparkSession)
    wordings = (
        df.filter(F.length("Description") >= 3).groupBy("Description", "StockCode").agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("Description").agg(F.sum("lines").alias("lines"), F.collect_set("StockCode").alias("codes"))
        .withColumn("trigrams", _trigrams(F.col("Description")))
        # One row per wording, read several times below.
        .checkpoint(eager=True)
    )
    size = F.size("trigrams")
    listed = wordings.select("Description", size.alias("size"), F.explode("trigrams").alias("trigram"))
    spread = listed.groupBy("trigram").agg(F.count(F.lit(1)).alias("spread"))
    rarest_first = Window.partitionBy("Description").orderBy("spread", "trigram")
    # The small amount keeps a product such as 0.7 * 10 from being rounded up past a whole number.
    looked_up = F.col("size") - F.ceil(F.col("size") * F.lit(min_likeness) - F.lit(1e-9)) + 1
    index = listed.join(spread, "trigram").withColumn("place", F.row_number().over(rarest_first)).filter(
        F.col("place") <= looked_up).select("trigram", "Description", "size")

    a, b = index.alias("a"), index.alias("b")
    near_size = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * F.lit(min_likeness) - F.lit(1e-9)
    pairs = a.join(b, (F.col("a.trigram") == F.col("b.trigram")) & (F.col("a.Description") < F.col("b.Description"))
                   & near_size).select(F.col("a.Description").alias("first"), F.col("b.Description").alias("second")).distinct()

    one = wordings.select(F.col("Description").alias("first"), F.struct("lines", "codes", "trigrams").alias("one"))
    other = wordings.select(F.col("Description").alias("second"), F.struct("lines", "codes", "trigrams").alias("other"))
    shared = F.size(F.array_intersect("one.trigrams", "other.trigrams"))
    either = F.size("one.trigrams") + F.size("other.trigrams") - shared
    keep_first = F.col("one.lines") >= F.col("other.lines")
    return (
        pairs.join(one, "first").join(other, "second").withColumn("Likeness", shared / either)
        .filter(F.col("Likeness") >= min_likeness)
        .select(
            F.when(keep_first, F.col("second")).otherwise(F.col("first")).alias("Description"),
            F.when(keep_first, F.col("first")).otherwise(F.col("second")).alias("MergeInto"),
            "Likeness",
            F.arrays_overlap("one.codes", "other.codes").alias("SameCode"),
        )
    )


MERGE_PRODUCT_WORDINGS_SQL = with_clean_lines(
    """
, wordings AS (SELECT Description, count(*) AS lines, list(DISTINCT StockCode) FILTER (StockCode IS NOT NULL) AS codes,
                      list_distinct([substring(Description, i, 3) for i in range(1, length(Description) - 1)]) AS trigrams
               FROM clean WHERE length(Description) >= 3 GROUP BY Description),
pairs AS (SELECT a.Description, b.Description AS MergeInto, len(list_intersect(a.trigrams, b.trigrams)) AS shared,
                 len(a.trigrams) + len(b.trigrams) AS both_sizes, coalesce(list_has_any(a.codes, b.codes), false) AS SameCode
          FROM wordings a JOIN wordings b
            ON b.lines > a.lines OR (b.lines = a.lines AND b.Description < a.Description))
SELECT Description, MergeInto, shared / (both_sizes - shared) AS Likeness, SameCode
FROM pairs WHERE shared / (both_sizes - shared) >= 0.7
"""
)
