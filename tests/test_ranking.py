"""Global rank and discrete percentiles against pandas and a brute-force count."""

import math
import random

import pandas as pd

from tillroll.operators.ranking import discrete_percentiles, with_global_rank


def test_global_rank_matches_pandas(spark):
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(40))) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rk for r in with_global_rank(df, "v", "rk", descending=True).collect()}
    frame = pd.DataFrame({"v": values})
    expected = frame["v"].rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert all(got[i] == expected[i] for i in range(len(values)))


def test_discrete_percentiles_brute_force(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 30) for _ in range(333)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    row = discrete_percentiles(df, "v", [(1, 5), (2, 5), (3, 5), (4, 5)]).first()
    ordered = sorted(values)
    for i, p in enumerate([0.2, 0.4, 0.6, 0.8]):
        smallest = min(x for x in ordered if sum(1 for y in ordered if y <= x) >= p * len(ordered))
        assert row[f"p{i}"] == smallest == ordered[math.ceil(p * len(ordered)) - 1]


def test_global_rank_over_many_values_and_columns(spark):
    df = spark.range(120_000).selectExpr("id", "pmod(hash(id), 90000) AS v", "cast(id AS string) AS a", "id * 2 AS b")
    ranked = with_global_rank(df, "v", "rk", descending=True).select("id", "v", "rk").toPandas()
    assert len(ranked) == 120_000
    assert (ranked["v"].rank(method="min", ascending=False).astype(int) == ranked["rk"]).all()
