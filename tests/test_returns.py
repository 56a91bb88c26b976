"""Returned units traced to sales, against a plain loop over a queue of sales."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from tillroll.operators.returns import match_returns_to_sales, net_product_revenue
from tillroll.operators.cleaning import clean_sales_and_returns
from tillroll.sources.tables import read_invoice_lines

SCHEMA = "CustomerID string, StockCode string, InvoiceNo string, InvoiceDate timestamp_ntz, Quantity int"


def _by_hand(lines):
    units_of = Counter()
    for customer, code, number, date, quantity in lines:
        units_of[customer, code, number, date, quantity > 0] += abs(quantity)
    in_time = sorted(units_of.items(), key=lambda item: (item[0][3], item[0][2] is not None, item[0][2] or ""))
    left, found = defaultdict(list), Counter()
    for (customer, code, number, date, sold), units in in_time:
        if sold and code is not None:
            left[customer, code].append([date, number, units])
    for (customer, code, number, date, sold), units in in_time:
        if sold:
            continue
        for sale in left[customer, code]:
            taken = min(units, sale[2]) if sale[0] <= date else 0
            sale[2] -= taken
            units -= taken
            if taken:
                found[customer, code, number, date, sale[1], sale[0]] += taken
        if units:
            found[customer, code, number, date, None, None] += units
    return found


def test_matches_equal_a_queue_of_sales(spark):
    rng = random.Random(5)
    lines = []
    for _ in range(3000):
        quantity = rng.choice([1, 2, 3, 7, 0, -1, -2, -4])
        lines.append((f"C{rng.randrange(40)}", rng.choice(["A", "B", None]), rng.choice(["1", "2", "10", None]),
                      dt.datetime(2011, 1, 1 + rng.randrange(25)), quantity))
    rows = match_returns_to_sales(spark.createDataFrame(lines, SCHEMA)).collect()
    got = {(r.CustomerID, r.StockCode, r.ReturnNo, r.ReturnDate, r.SaleNo, r.SaleDate): r.Units for r in rows}
    assert len(got) == len(rows) and got == _by_hand(lines)


def test_every_returned_unit_is_listed_once(spark, data_dir):
    lines = clean_sales_and_returns(read_invoice_lines(spark, os.path.join(data_dir, "sf0.01"))).cache()
    listed = match_returns_to_sales(lines).groupBy("StockCode").sum("Units").collect()
    returned = {r.StockCode: r.UnitsReturned for r in net_product_revenue(lines).collect() if r.UnitsReturned}
    assert dict(map(tuple, listed)) == returned
    assert match_returns_to_sales(lines.limit(0)).count() == 0
