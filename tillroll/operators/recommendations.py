"""Products to recommend to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_BUCKETS = 4096


def _numbered(df: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key`` with a number of their own, which the factorisation needs, given out bucket by bucket."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(key)) - 1
    return df.select(key).distinct().withColumn("bucket", bucket).select(
        key, (place * _BUCKETS + F.col("bucket")).cast("int").alias(number))


def recommend_products(df: DataFrame, k: int = 10, as_of: dt.datetime | None = None, rank: int = 4,
                       weight: float = 1.0, smoothing: float = 0.1) -> DataFrame:
    """The ``k`` products that suit each customer best among those they had not bought before ``as_of``, a midnight.

    Customers and products get ``rank`` factors each, fitted so that their
    products tell who bought what; ``weight`` says how much more a purchase
    counts than its absence, and ``smoothing`` keeps factors of rare customers
    and products small. Customers who only paid for services get the products
    that most others bought. Codes that don't start with a digit are services.

    Nothing from ``as_of`` on enters a recommendation. Without ``as_of`` the last
    90 days of the data are left out, to compare with.
    """
    checkpoint_dir(df.sparkSession)
    days = df.select("CustomerID", "StockCode", F.to_date("InvoiceDate").alias("day")).distinct().checkpoint(eager=True)
    if as_of is None:
        last = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
        as_of = dt.datetime.combine(last, dt.time()) + dt.timedelta(1 - 90)
    past = days.filter(F.col("day") < F.lit(as_of.date())).groupBy("CustomerID", "StockCode").agg(
        F.count(F.lit(1)).alias("days")).checkpoint(eager=True)
    bought = past.filter(F.col("StockCode").rlike("^[0-9]"))
    popular = [row[0] for row in bought.groupBy("StockCode").count().orderBy(F.desc("count"), "StockCode").limit(k).collect()]
    others = past.join(bought, "CustomerID", "left_anti").select("CustomerID").distinct().select(
        "CustomerID", F.posexplode(F.array(*map(F.lit, popular)).cast("array<string>")).alias("place", "StockCode"),
    ).select("CustomerID", (F.col("place") + 1).alias("Rank"), "StockCode")
    if not popular:
        return others

    customers, products = _numbered(bought, "CustomerID", "customer"), _numbered(bought, "StockCode", "product")
    # In a fixed order, since the fitted factors depend on it a little.
    known = bought.join(customers, "CustomerID").join(products, "StockCode").select(
        "customer", "product", F.log1p("days").alias("interest")).repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer").sortWithinPartitions(
        "customer", "product").checkpoint(eager=True)
    model = ALS(rank=rank, implicitPrefs=True, alpha=weight, regParam=smoothing, seed=1, checkpointInterval=5,
                userCol="customer", itemCol="product", ratingCol="interest").fit(known)

    # The model also ranks what a customer has already. So ask for that many more, for customers with about as many at once.
    amounts = known.groupBy("customer").agg(F.ceil(F.log(4.0, F.count(F.lit(1)))).cast("int").alias("size")).checkpoint(eager=True)
    ranked = None
    for (size,) in sorted(amounts.select("size").distinct().collect()):
        part = model.recommendForUserSubset(amounts.filter(F.col("size") == size), k + 4 ** size)
        ranked = part if ranked is None else ranked.unionByName(part)
    new = ranked.select("customer", F.inline("recommendations")).join(known, ["customer", "product"], "left_anti")
    best = Window.partitionBy("customer").orderBy(F.desc("rating"), "product")
    return new.withColumn("Rank", F.row_number().over(best)).filter(F.col("Rank") <= k).join(customers, "customer").join(
        products, "product").select("CustomerID", "Rank", "StockCode").unionByName(others)
