"""Column helpers against plain Python and NumPy."""

import time
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import half_up_div, round_half_even_cents
from tillroll.functions.text import _title_by_pieces, strip_whitespace, title_case, title_key, title_of_key, zero_pad

TEXT = st.text(alphabet=list("abcXYZ éÉïÜß-'3 9\t.,/"), max_size=20)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_title_case_and_strip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case(strip_whitespace(F.col("s")))).collect()]
    expected = []
    for v in values:
        stripped = v.strip()
        # Python's title() also title-cases letters such as ß differently; compare on the rule itself.
        out, prev_letter = [], False
        for ch in stripped.lower():
            out.append(ch.upper() if ch.isalpha() and not prev_letter else ch)
            prev_letter = ch.isalpha()
        expected.append("".join(out))
    assert got == expected


def test_strip_looks_at_whole_signs_at_both_ends(spark):
    ends = ["!", "~", "\x7f", "\x80", "\x85", "\xa0", "é", "\u2003", "\u3000", "\ud7ff", "😀", "\x1f", "\t", " ", ""]
    texts = [a + "b c" + b for a in ends for b in ends] + ends
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "s string")
    assert [row[0] for row in df.select(strip_whitespace(F.col("s"))).collect()] == [*[text.strip() for text in texts], None]


def test_title_case_examples(spark):
    df = spark.createDataFrame([("t-light holder",), ("poppy's mug",), ("50cm",), (None,)], "s string")
    assert [r[0] for r in df.select(title_case(F.col("s"))).collect()] == ["T-Light Holder", "Poppy'S Mug", "50Cm", None]


def _seconds(lines, title):
    runs = []
    for _ in range(3):
        start = time.perf_counter()
        lines.select(title(F.col("s"))).write.format("noop").mode("overwrite").save()
        runs.append(time.perf_counter() - start)
    return min(runs)


def test_ascii_titles_take_less_time_than_others(spark):
    lines = spark.range(0, 400_000, 1, 4).select(F.concat(F.lit("SET OF 6 RED T-LIGHT HOLDERS, POPPY'S "), F.col("id")).alias("s"))
    assert _seconds(lines, title_case) < 0.7 * _seconds(lines, _title_by_pieces)


def test_title_keys_are_equal_for_equal_titles_only(spark):
    # Signs whose capitals are shared with other letters, or are several signs.
    signs = [chr(code) for code in range(1, 256)] + list("ıſKÅẞμŸŉςΣİ")
    texts = spark.createDataFrame([(a + b,) for a in signs for b in signs], "s string")
    keyed = texts.select("s", _title_by_pieces(F.col("s")).alias("title"), title_key(F.col("s")).alias("key"))
    assert keyed.filter((title_of_key(F.col("key")) != F.col("title")) | (title_case(F.col("s")) != F.col("title"))).count() == 0
    assert keyed.select("key").distinct().count() == keyed.select("title").distinct().count()


def test_zero_pad_keeps_long_values(spark):
    df = spark.createDataFrame([("42",), ("123456",), ("",), ("00042",)], "s string")
    assert [r[0] for r in df.select(zero_pad(F.col("s"))).collect()] == ["00042", "123456", "00000", "00042"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5000), st.integers(1, 200000)), min_size=1, max_size=50))
def test_line_rounding_matches_numpy(spark, pairs):
    rows = [(q, p / 1000.0) for q, p in pairs]
    df = spark.createDataFrame(rows, "q int, p double")
    got = [float(r[0]) for r in df.select(round_half_even_cents(F.col("q").cast("double") * F.col("p"))).collect()]
    expected = [float(np.round(np.int32(q) * p, 2)) for q, p in rows]
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=50))
def test_half_up_division(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_div(F.col("n"), F.col("d"))).collect()]
    expected = [int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == expected
