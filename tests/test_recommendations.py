"""Recommendations for made-up customers with plain tastes, and for those of the sales tables."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.recommendations import recommend_products
from tillroll.sources.tables import read_clean_lines

SCHEMA = "CustomerID string, StockCode string, InvoiceDate timestamp_ntz"
PAST, TODAY, LATER = dt.datetime(2011, 1, 5, 12), dt.datetime(2011, 2, 1), dt.datetime(2011, 2, 3)


def _by_customer(rows):
    found = {}
    for customer, rank, code in sorted(map(tuple, rows)):
        found.setdefault(customer, []).append(code)
        assert rank == len(found[customer])
    return found


def test_taste_counts_more_than_popularity(spark):
    # Ten gardeners buy tools 10 to 15 but for one each, thirty cooks pans 20 to 25 but for one each.
    rows = [(f"gardener {n}", f"1{tool}", PAST) for n in range(10) for tool in range(6) if tool != n % 6]
    rows += [(f"cook {n}", f"2{pan}", PAST) for n in range(30) for pan in range(6) if pan != n % 6]
    rows += [("only postage", "POST", PAST), ("all", "POST", PAST)] + [("all", f"{kind}{n}", PAST) for kind in (1, 2) for n in range(6)]
    new = [("later", "10", LATER), ("gardener 0", "99", TODAY)]
    found = _by_customer(recommend_products(spark.createDataFrame(rows + new, SCHEMA), k=3, as_of=TODAY).collect())
    assert all(found[f"gardener {n}"][0] == f"1{n % 6}" for n in range(10))
    assert all(found[f"cook {n}"][0] == f"2{n % 6}" for n in range(30))
    assert found.keys() == {row[0] for row in rows} - {"all"}
    assert all(len(set(codes)) == 3 for codes in found.values())
    assert found["only postage"] == ["20", "21", "22"]
    assert found == _by_customer(recommend_products(spark.createDataFrame(rows, SCHEMA), k=3, as_of=TODAY).collect())


def test_few_or_no_products(spark):
    df = spark.createDataFrame([("a", "1", PAST), ("b", "2", PAST), ("b", "1", PAST), ("c", "POST", PAST)], SCHEMA)
    assert _by_customer(recommend_products(df, as_of=TODAY).collect()) == {"a": ["2"], "c": ["1", "2"]}
    assert recommend_products(df.filter("StockCode = 'POST'"), as_of=TODAY).count() == 0
    assert recommend_products(df.limit(0)).count() == 0


def test_hits_on_held_out_purchases(spark, data_dir):
    clean = read_clean_lines(spark, os.path.join(data_dir, "sf0.01")).select(*SCHEMA.split()[::2]).cache()
    as_of = dt.datetime(2011, 10, 3)
    recommended = [(row["CustomerID"], row["StockCode"]) for row in recommend_products(clean, as_of=as_of).collect()]
    cut = F.col("InvoiceDate") < F.lit(as_of).cast("timestamp_ntz")
    past = {tuple(row) for row in clean.filter(cut).select("CustomerID", "StockCode").distinct().collect()}
    bought = {tuple(row) for row in clean.filter(~cut).select("CustomerID", "StockCode").distinct().collect()}
    sellers = [code for code, _ in Counter(code for _, code in past if code and code[0].isdigit()).most_common()]
    popular = []
    for customer in {customer for customer, _ in past}:
        popular += [(customer, code) for code in sellers if (customer, code) not in past][:10]
    assert len(recommended) == len(set(recommended)) == len(popular) and not past & set(recommended)
    assert len(bought & set(recommended)) >= 0.85 * len(bought & set(popular))
