"""Cleaning raw invoice lines into the typed 15-column fact table.

The rules run in a fixed order and a raw row is charged to the first rule it
fails:

1. ``cancellation``: ``InvoiceNo`` starts with an upper-case ``C`` (tested
   before trimming; a null invoice passes).
2. ``no_customer``: ``CustomerID`` is null (a blank one passes and pads to
   ``00000``).
3. ``not_positive``: ``Quantity`` or ``UnitPrice``, read as a decimal number,
   is null, NaN, unreadable, not above 0 or too large to store.
4. ``bad_date``: ``InvoiceDate`` is not a real date-time written
   ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
   ``HH:mm[:ss]``.

Survivors are normalised (numbers typed, text stripped, customer numbers
zero-padded, stock codes upper-cased, descriptions title-cased), get their line
value and calendar columns, and rows equal in all 15 columns become one. The
derived columns follow from the other eight, so those decide what is equal.

Everything is a native Spark expression, so the whole job is one scan, one
projection pipeline inside whole-stage codegen and a single shuffle for the
duplicate removal. Nearly all lines differ, so the tasks that read them don't
look for copies: each would hold all its lines in memory, and large ones would
spill them. Copies meet after the shuffle, where one of them is held.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_half_even_cents
from tillroll.functions.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS
from tillroll.functions.text import WHITESPACE_CLASS, strip_whitespace, title_case, title_key, title_of_key, zero_pad

# Reject reasons in rule order.
REJECT_REASONS = ["cancellation", "no_customer", "not_positive", "bad_date"]

# A decimal number, optionally signed, with optional exponent and padding.
NUMBER_PATTERN = (
    rf"^{WHITESPACE_CLASS}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*$"
)

# yyyy-MM-dd, optionally followed by a space or T and HH:mm[:ss].
DATE_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?)?\z"

# First values beyond an int and beyond decimal(18,2).
MAX_QUANTITY = 2.0**31
MAX_LINE_VALUE = 1e16

TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "CustomerID", "Country"]


def parse_decimal_number(col: Column) -> Column:
    """A number written in decimal notation as a double; null when unreadable (``NaN``, ``1,95``, ``six``)."""
    text = col.cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), strip_whitespace(text).try_cast("double"))


def parse_invoice_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd[( |T)HH:mm[:ss]]`` as ``timestamp_ntz``; null for other text or impossible dates."""
    text = col.cast("string")
    return F.when(text.rlike(DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_cells(raw: DataFrame) -> DataFrame:
    """``raw`` with the numbers and the date read: ``_quantity``, ``_price`` and ``_time``, null when unreadable.

    ``inline`` makes them columns of their own, which the rules and the clean
    line share. Spark would copy a plain expression into every place that uses
    it and read the same cell several times.
    """
    return raw.select("*", F.inline(F.array(F.struct(
        parse_decimal_number(F.col("Quantity")).alias("_quantity"),
        parse_decimal_number(F.col("UnitPrice")).alias("_price"),
        parse_invoice_timestamp(F.col("InvoiceDate")).alias("_time"),
    ))))


def is_cancellation(invoice_no: Column, prefix: str = "C") -> Column:
    """True when the raw invoice number starts with the (case-sensitive) prefix; false for null."""
    return F.coalesce(invoice_no.cast("string").startswith(prefix), F.lit(False))


def _is_positive(quantity: Column, price: Column) -> Column:
    """True when both numbers are above 0 and the clean types can hold them; never null."""
    fits = (quantity < MAX_QUANTITY) & (F.floor(quantity) * price < MAX_LINE_VALUE)
    return F.coalesce((quantity > 0) & (price > 0) & fits, F.lit(False))


def failed_rules(prefix: str = "C") -> list[Column]:
    """For each of :data:`REJECT_REASONS`, whether a row with parsed cells fails that rule; never null."""
    return [
        is_cancellation(F.col("InvoiceNo"), prefix),
        F.col("CustomerID").isNull(),
        ~_is_positive(F.col("_quantity"), F.col("_price")),
        F.col("_time").isNull(),
    ]


def reject_reason(prefix: str = "C") -> Column:
    """The first cleaning rule that a row with parsed cells fails, or null when it passes all four."""
    return F.coalesce(*[F.when(failed, F.lit(r)) for failed, r in zip(failed_rules(prefix), REJECT_REASONS)])


def passes_rules(prefix: str = "C") -> Column:
    """True for a row with parsed cells that passes all four rules."""
    return reduce(Column.__and__, [~failed for failed in failed_rules(prefix)])


def is_return(prefix: str = "C") -> Column:
    """True for a cancellation with parsed cells and a negative quantity that passes all other rules."""
    return (
        is_cancellation(F.col("InvoiceNo"), prefix)
        & F.col("CustomerID").isNotNull()
        & _is_positive(-F.col("_quantity"), F.col("_price"))
        & F.col("_time").isNotNull()
    )


def normalize_text(df: DataFrame, id_width: int = 5, titles: Callable[[Column], Column] = title_case) -> DataFrame:
    """Strip the five text columns; zero-pad customers, upper-case stock codes, title-case descriptions with ``titles``."""
    stripped = {c: strip_whitespace(F.col(c).cast("string")) for c in TEXT_COLUMNS}
    stripped["CustomerID"] = zero_pad(stripped["CustomerID"], id_width)
    stripped["StockCode"] = F.upper(stripped["StockCode"])
    stripped["Description"] = titles(stripped["Description"])
    return df.withColumns(stripped)


def add_line_value(df: DataFrame) -> DataFrame:
    """``TotalLineValue``: quantity times price in double, rounded half-even to cents."""
    return df.withColumn(
        "TotalLineValue", round_half_even_cents(F.col("Quantity").cast("double") * F.col("UnitPrice"))
    )


def add_calendar(df: DataFrame) -> DataFrame:
    """Year, Month, MonthName (``Jan``), DayOfWeek (``Monday``), Hour and ISO WeekNo of ``InvoiceDate``."""
    ts = F.col("InvoiceDate")
    return df.withColumns(
        {
            "Year": F.year(ts).cast("smallint"),
            "Month": F.month(ts).cast("tinyint"),
            "MonthName": F.date_format(ts, "MMM"),
            "DayOfWeek": F.date_format(ts, "EEEE"),
            "Hour": F.hour(ts).cast("tinyint"),
            "WeekNo": F.weekofyear(ts).cast("tinyint"),
        }
    )


def annotate_rejects(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Raw rows with a ``Reason`` column: the first failed rule, or null for rows that pass."""
    return parse_cells(raw).select(*raw.columns, reject_reason(prefix).alias("Reason"))


def normalize_business_columns(parsed: DataFrame, id_width: int = 5,
                               titles: Callable[[Column], Column] = title_case) -> DataFrame:
    """Type and normalise the eight business columns of rows with parsed cells."""
    typed = parsed.withColumns(
        {"Quantity": F.col("_quantity").try_cast("int"), "UnitPrice": F.col("_price"), "InvoiceDate": F.col("_time")}
    )
    return typed.drop("_quantity", "_price", "_time").transform(normalize_text, id_width=id_width, titles=titles)


def add_derived_columns(lines: DataFrame) -> DataFrame:
    """Line value and calendar beside the eight business columns."""
    return lines.transform(add_line_value).transform(add_calendar)


def normalize_lines(raw: DataFrame, prefix: str = "C", id_width: int = 5) -> DataFrame:
    """The 15 clean columns of the raw rows that pass the four rules, copies included."""
    passed = parse_cells(raw).filter(passes_rules(prefix))
    return normalize_business_columns(passed, id_width).transform(add_derived_columns).select(*CLEAN_COLUMNS)


def clean_transactions(raw: DataFrame, prefix: str = "C", id_width: int = 5) -> DataFrame:
    """The clean fact table: the four rules, normalisation, duplicate removal and derived columns.

    Copies are merged before anything is derived, so only eight columns are shuffled.
    """
    return _merge_lines(parse_cells(raw).filter(passes_rules(prefix)), id_width)


def clean_sales_and_returns(raw: DataFrame, prefix: str = "C", id_width: int = 5) -> DataFrame:
    """The clean lines together with returns, cleaned alike; returns have negative quantities and values."""
    return _merge_lines(parse_cells(raw).filter(passes_rules(prefix) | is_return(prefix)), id_width)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with rows that agree in all columns merged, looked for only after they were dealt out by the business columns."""
    return lines.repartition(*BUSINESS_COLUMNS).dropDuplicates()


def _merge_lines(passed: DataFrame, id_width: int) -> DataFrame:
    merged = distinct_lines(normalize_business_columns(passed, id_width, title_key).select(*BUSINESS_COLUMNS))
    # Made after the merge, titles cost nothing where a query doesn't read them.
    return merged.withColumn("Description", title_of_key(F.col("Description"))).transform(add_derived_columns).select(*CLEAN_COLUMNS)


def rejected_lines(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Every raw row that fails one of the four rules, exactly as stored, with its ``Reason``."""
    return annotate_rejects(raw, prefix).filter(F.col("Reason").isNotNull())


# DuckDB statements that restate the rules above over a view named
# invoice_lines; the tests compare the Spark plans with them.
_WS = WHITESPACE_CLASS

# DuckDB: raw lines with the numbers and the timestamp read (nothing filtered).
PARSED_LINES_SQL = rf"""
SELECT *,
  CASE WHEN regexp_matches(Quantity, '{NUMBER_PATTERN}')
       THEN TRY_CAST(regexp_replace(Quantity, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END AS q,
  CASE WHEN regexp_matches(UnitPrice, '{NUMBER_PATTERN}')
       THEN TRY_CAST(regexp_replace(UnitPrice, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END AS p,
  CASE WHEN regexp_matches(InvoiceDate, '{DATE_TIME_PATTERN}')
       THEN try_strptime(
         regexp_extract(InvoiceDate, '{DATE_TIME_PATTERN}', 1) || ' '
         || coalesce(nullif(regexp_extract(InvoiceDate, '{DATE_TIME_PATTERN}', 2), ''), '00:00')
         || coalesce(nullif(regexp_extract(InvoiceDate, '{DATE_TIME_PATTERN}', 3), ''), ':00'),
         '%Y-%m-%d %H:%M:%S') END AS ts
FROM invoice_lines
"""

# DuckDB: the first rule a parsed raw row fails, or null.
REJECT_REASON_SQL = f"""
CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancellation'
     WHEN CustomerID IS NULL THEN 'no_customer'
     WHEN NOT coalesce(q > 0 AND p > 0 AND q < {MAX_QUANTITY} AND floor(q) * p < {MAX_LINE_VALUE}, false) THEN 'not_positive'
     WHEN ts IS NULL THEN 'bad_date' END
"""

# DuckDB: true for a return.
IS_RETURN_SQL = f"""
coalesce(starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL AND ts IS NOT NULL
         AND q < 0 AND p > 0 AND -q < {MAX_QUANTITY} AND floor(-q) * p < {MAX_LINE_VALUE}, false)
"""


def normalized_lines_sql(condition: str) -> str:
    """DuckDB: normalised lines of the parsed raw rows that meet ``condition``, before the duplicate merge."""
    return rf"""
SELECT
  regexp_replace(InvoiceNo, '^{_WS}+|{_WS}+$', '', 'g') AS InvoiceNo,
  upper(regexp_replace(StockCode, '^{_WS}+|{_WS}+$', '', 'g')) AS StockCode,
  array_to_string(list_transform(
      regexp_extract_all(lower(regexp_replace(Description, '^{_WS}+|{_WS}+$', '', 'g')), '\p{{L}}+|\P{{L}}+'),
      lambda x: CASE WHEN regexp_matches(x, '^\p{{L}}') THEN upper(left(x, 1)) || substr(x, 2) ELSE x END), '')
    AS Description,
  CAST(trunc(q) AS INTEGER) AS Quantity,
  ts AS InvoiceDate,
  p AS UnitPrice,
  CASE WHEN length(cid) < 5 THEN lpad(cid, 5, '0') ELSE cid END AS CustomerID,
  regexp_replace(Country, '^{_WS}+|{_WS}+$', '', 'g') AS Country,
  CAST(round_even(CAST(trunc(q) AS INTEGER) * p * 100, 0) / 100 AS DECIMAL(18,2)) AS TotalLineValue,
  CAST(year(ts) AS SMALLINT) AS Year,
  CAST(month(ts) AS TINYINT) AS Month,
  strftime(ts, '%b') AS MonthName,
  strftime(ts, '%A') AS DayOfWeek,
  CAST(hour(ts) AS TINYINT) AS Hour,
  CAST(weekofyear(ts) AS TINYINT) AS WeekNo
FROM (
  SELECT *, regexp_replace(CustomerID, '^{_WS}+|{_WS}+$', '', 'g') AS cid
  FROM ({PARSED_LINES_SQL}) parsed
  WHERE {condition}
) passed
"""


# DuckDB: normalised lines that pass the four rules, before the duplicate merge.
PASSED_LINES_SQL = normalized_lines_sql(f"({REJECT_REASON_SQL}) IS NULL")

# DuckDB: the clean table.
CLEAN_LINES_SQL = f"SELECT DISTINCT * FROM ({PASSED_LINES_SQL}) lines"


def with_clean_lines(query_sql: str) -> str:
    """Prefix a DuckDB query over ``clean`` with the clean-lines CTE."""
    return f"WITH clean AS ({CLEAN_LINES_SQL})\n{query_sql}"
