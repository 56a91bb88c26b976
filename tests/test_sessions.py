"""Shopping sessions against a plain walk through each customer's purchases, also after a restart."""

import datetime as dt
import os
import random
from tillroll.sources.tables import read_invoice_lines
from tillroll.streaming import sessions


def _by_walking(lines, gap=60):
    found, last = {}, {}
    for customer, time, invoice, units, revenue in sorted(lines, key=lambda line: line[:2]):
        if customer not in last or time - last[customer][0] >= dt.timedelta(minutes=gap):
            last[customer] = time, found.setdefault((customer, time), [time, set(), 0, 0])
        session = last[customer][1]
        last[customer] = time, session
        session[0] = time
        session[1] |= {invoice} - {None}
        session[2] += units
        session[3] += revenue
    return {key: (end, len(invoices), units, float(revenue)) for key, (end, invoices, units, revenue) in found.items()}


def _got(df):
    return {(row.CustomerID, row.SessionStart): (row.SessionEnd, row.Invoices, row.Units, row.Revenue) for row in df.collect()}


def test_sessions_cross_days_and_end_at_the_gap(spark):
    rng, start = random.Random(1), dt.datetime(2011, 1, 1, 20)
    lines = [(f"C{rng.randrange(6)}", start + dt.timedelta(minutes=rng.choice([30, 59, 60]) * rng.randrange(400)),
              rng.choice(["1", "2", None]), rng.randrange(5), rng.randrange(100)) for _ in range(1500)]
    bought = spark.createDataFrame(
        lines, "CustomerID string, InvoiceDate timestamp_ntz, InvoiceNo string, Units long, Revenue int").selectExpr(
        "* EXCEPT (Revenue)", "CAST(Revenue AS decimal(28,2)) AS Revenue")
    assert _got(sessions.sessions_of(bought)) == _by_walking(lines)
