"""Sequences of purchases against a plain search, on made-up customers."""

import datetime as dt
import random

import pytest

from tillroll.operators.sequences import purchase_sequences

SCHEMA = "CustomerID string, StockCode string, InvoiceDate timestamp_ntz"


def _follows(purchases, codes):
    day = 0
    for code in codes:
        day = min((d for c, d in purchases if c == code and d > day), default=None)
        if day is None:
            return False
    return True


def _search(rows, percent):
    customers = {}
    for customer, code, time in rows:
        customers.setdefault(customer, set()).add((code, time.toordinal()))
    products, found, open_ = {code for _, code, _ in rows if code[0].isdigit()}, {}, [()]
    while open_:
        start = open_.pop()
        for code in products:
            codes = (*start, code)
            number = sum(_follows(purchases, codes) for purchases in customers.values())
            if number and number * 100 >= percent * len(customers):
                found[codes] = number
                open_.append(codes)
    return {(" > ".join(codes), len(codes), number) for codes, number in found.items() if len(codes) > 1}


@pytest.mark.parametrize("percent", [20, 35])
def test_all_frequent_sequences_are_found(spark, percent):
    rng = random.Random(percent)
    rows = [(f"C{rng.randrange(19)}", rng.choice(["1", "2A", "2", "30", "POST"]),
             dt.datetime(2011, 1, rng.randint(1, 9), rng.randrange(24))) for _ in range(230)]
    rows += rows[:20] + [("only services", "POST", dt.datetime(2011, 1, 1))]
    got = [tuple(row) for row in purchase_sequences(spark.createDataFrame(rows, SCHEMA), percent).collect()]
    assert len(got) == len(set(got)) and set(got) == _search(rows, percent)
    assert max(length for _, length, _ in got) > 2


def test_same_day_and_threshold(spark):
    morning, evening, later = dt.datetime(2011, 1, 1, 8), dt.datetime(2011, 1, 1, 20), dt.datetime(2011, 1, 2)
    rows = [("a", "1", morning), ("a", "2", evening), ("b", "1", morning), ("b", "2", later), ("b", "1", later)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, purchase_sequences(df, 50).collect())) == [("1 > 1", 2, 1), ("1 > 2", 2, 1)]
    assert purchase_sequences(df, 51).count() == 0
    assert purchase_sequences(df.limit(0)).count() == 0
