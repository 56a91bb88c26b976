"""Data-quality profiles of the raw and clean lines, returned as rows.

All figures come from global aggregates, which Spark computes as partial
aggregates per task merged in one final step, so they cost one scan each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import average_money, half_up_div, money
from tillroll.functions.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS
from tillroll.operators import sqltext as q
from tillroll.operators.cleaning import (
    PARSED_LINES_SQL,
    PASSED_LINES_SQL,
    REJECT_REASON_SQL,
    REJECT_REASONS,
    normalize_business_columns,
    normalize_lines,
    parse_cells,
    reject_reason,
    with_clean_lines,
)
from tillroll.operators.ranking import value_at, value_runs, with_total


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


def profile_columns(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """Per column: type, non-null and null counts, and null share in percent to 1 place.

    With ``nan_as_null`` a NaN in a floating-point column counts as null.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        if nan_as_null and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        aggs.append(F.count(col).alias(f"_nn{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("ColumnName"),
                F.lit(_type_name(field.dataType)).alias("DataType"),
                F.col(f"_nn{i}").alias("NonNull"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("Nulls"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows), "_rows").select(
        "ColumnName",
        "DataType",
        "NonNull",
        "Nulls",
        F.coalesce(half_up_div(F.col("Nulls") * 1000, F.col("_rows")) / F.lit(10.0), F.lit(0.0)).alias("NullPct"),
    )


def profile_clean_columns(clean: DataFrame) -> DataFrame:
    """``profile_columns`` of the clean lines, NaN counted as null."""
    return profile_columns(clean.select(*CLEAN_COLUMNS), nan_as_null=True)


def _profile_sql(source: str, columns: list[tuple[str, str]]) -> str:
    counts = ", ".join(f"count(\"{c}\") AS nn{i}" for i, (c, _) in enumerate(columns))
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS ColumnName, '{t}' AS DataType, CAST(nn{i} AS BIGINT) AS NonNull, "
        f"CAST(n - nn{i} AS BIGINT) AS Nulls, n FROM cnt"
        for i, (c, t) in enumerate(columns)
    )
    return (
        f", cnt AS (SELECT count(*) AS n, {counts} FROM {source}),\n"
        f"r AS ({rows})\n"
        "SELECT ColumnName, DataType, NonNull, Nulls, "
        f"coalesce(CAST({q.half_up('Nulls * 1000', 'n')} AS DOUBLE) / 10, 0.0) AS NullPct FROM r"
    )


_RAW_TYPES = [(c, "string") for c in
              ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
               "source_file"]] + [("received_at", "timestamp_ntz")]

PROFILE_COLUMNS_SQL = "WITH raw AS (SELECT * FROM invoice_lines)\n" + _profile_sql("raw", _RAW_TYPES)

_CLEAN_TYPES = [
    ("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"), ("Quantity", "int"),
    ("InvoiceDate", "timestamp_ntz"), ("UnitPrice", "double"), ("CustomerID", "string"), ("Country", "string"),
    ("TotalLineValue", "decimal(18,2)"), ("Year", "smallint"), ("Month", "tinyint"), ("MonthName", "string"),
    ("DayOfWeek", "string"), ("Hour", "tinyint"), ("WeekNo", "tinyint"),
]

PROFILE_CLEAN_COLUMNS_SQL = with_clean_lines(_profile_sql("clean", _CLEAN_TYPES))


def cleaning_funnel(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Rows removed and remaining at each cleaning step, each raw row charged to the first rule it fails.

    Step 0 is the raw table, steps 1 to 4 the four rules, step 5 the merge of
    identical clean rows.
    """
    lines = normalize_business_columns(parse_cells(raw).withColumn("Reason", reject_reason(prefix)))
    # One group per distinct clean line, and one for all rows that a rule rejects.
    kept = [F.when(F.col("Reason").isNull(), F.col(c)).alias(c) for c in BUSINESS_COLUMNS]
    groups = lines.select("Reason", *kept).groupBy("Reason", *BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))

    def rows_of(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    passed = F.col("Reason").isNull()
    tally = groups.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("raw"), *[rows_of(F.col("Reason") == r).alias(r) for r in REJECT_REASONS],
        (rows_of(passed) - F.count_if(passed)).alias("duplicate"))
    steps = [("raw", F.lit(0).cast("long"))] + [(r, F.col(r)) for r in [*REJECT_REASONS, "duplicate"]]
    removed_so_far = F.lit(0).cast("long")
    structs = []
    for i, (rule, removed) in enumerate(steps):
        removed_so_far = removed_so_far + removed
        structs.append(
            F.struct(
                F.lit(i).alias("Step"),
                F.lit(rule).alias("Rule"),
                removed.cast("long").alias("Removed"),
                (F.col("raw") - removed_so_far).cast("long").alias("Remaining"),
            )
        )
    return tally.select(F.inline(F.array(*structs)))


CLEANING_FUNNEL_SQL = with_clean_lines(
    f"""
, parsed AS ({PARSED_LINES_SQL}),
t AS (SELECT count(*) AS raw,
        count_if(r = 'cancellation') AS c1, count_if(r = 'no_customer') AS c2,
        count_if(r = 'not_positive') AS c3, count_if(r = 'bad_date') AS c4
      FROM (SELECT {REJECT_REASON_SQL} AS r FROM parsed)),
k AS (SELECT count(*) AS kept FROM clean)
SELECT * FROM (
  SELECT 0 AS Step, 'raw' AS Rule, CAST(0 AS BIGINT) AS Removed, CAST(raw AS BIGINT) AS Remaining FROM t
  UNION ALL SELECT 1, 'cancellation', c1, raw - c1 FROM t
  UNION ALL SELECT 2, 'no_customer', c2, raw - c1 - c2 FROM t
  UNION ALL SELECT 3, 'not_positive', c3, raw - c1 - c2 - c3 FROM t
  UNION ALL SELECT 4, 'bad_date', c4, raw - c1 - c2 - c3 - c4 FROM t
  UNION ALL SELECT 5, 'duplicate', raw - c1 - c2 - c3 - c4 - kept, kept FROM t, k)
ORDER BY Step
"""
)

REJECTED_LINES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file,
       received_at, Reason
FROM (SELECT *, {REJECT_REASON_SQL} AS Reason FROM parsed) WHERE Reason IS NOT NULL
"""


def line_values_before_merge(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Normalised lines that pass the four rules, repeated rows kept (no duplicate merge)."""
    return normalize_lines(raw, prefix)


def _quartile_positions(n, k: int):
    """0-based ``k/4 * (n - 1)``: integer part and quarter steps of the fraction."""
    h4 = (n - 1) * k
    return F.call_function("div", h4, F.lit(4)), h4 % 4


def describe_line_value(values: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ``TotalLineValue``.

    Quartiles interpolate linearly between order statistics at position
    ``p * (n - 1)`` from 0, as pandas does, computed exactly in decimals from
    the values at two global positions, counted per distinct value. All but the count are rounded half up to 2 places.
    """
    v = values.select(F.col("TotalLineValue").alias("v")).filter(F.col("v").isNotNull())
    runs = with_total(value_runs(v, "v"))
    picks = []
    for k in (1, 2, 3):
        lo, quarters = _quartile_positions(F.col("total"), k)
        lo_val = value_at(lo + 1)
        hi_val = value_at(F.least(lo + 2, F.col("total")))
        frac = F.max(quarters).cast("decimal(3,2)") / F.lit(4)
        picks.append(F.round(lo_val + (hi_val - lo_val) * frac, 2).cast("double").alias(f"Q{25 * k}"))
    quartiles = runs.agg(*picks)
    stats = v.agg(
        F.count(F.lit(1)).alias("Count"),
        average_money(F.sum("v"), F.count(F.lit(1))).alias("Mean"),
        F.round(F.stddev_samp(F.col("v").cast("double")), 2).alias("Std"),
        money(F.min("v")).alias("Min"),
        money(F.max("v")).alias("Max"),
    )
    return stats.select(
        "Count",
        "Mean",
        "Std",
        "Min",
        quartiles.select("Q25").scalar().alias("Q25"),
        quartiles.select("Q50").scalar().alias("Q50"),
        quartiles.select("Q75").scalar().alias("Q75"),
        "Max",
    )


def approx_describe_line_value(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``describe_line_value`` with ``percentile_approx`` quartiles (rank error at most ``n / accuracy``).

    The sketches merge across tasks, so nothing but fixed-size summaries
    reaches the final aggregate.
    """
    v = values.select(F.col("TotalLineValue").alias("v")).filter(F.col("v").isNotNull())
    q3 = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return v.agg(
        F.count(F.lit(1)).alias("Count"),
        average_money(F.sum("v"), F.count(F.lit(1))).alias("Mean"),
        F.round(F.stddev_samp(F.col("v").cast("double")), 2).alias("Std"),
        money(F.min("v")).alias("Min"),
        q3.alias("_q"),
        money(F.max("v")).alias("Max"),
    ).select(
        "Count",
        "Mean",
        "Std",
        "Min",
        F.round(F.col("_q")[0], 2).cast("double").alias("Q25"),
        F.round(F.col("_q")[1], 2).cast("double").alias("Q50"),
        F.round(F.col("_q")[2], 2).cast("double").alias("Q75"),
        "Max",
    )


def _quartile_sql(k: int) -> str:
    lo = f"(((n - 1) * {k}) // 4)"
    fr = f"(((n - 1) * {k}) % 4)"
    return (
        f"(SELECT round(max(CASE WHEN pos = {lo} + 1 THEN v END) + "
        f"(max(CASE WHEN pos = least({lo} + 2, n) THEN v END) - max(CASE WHEN pos = {lo} + 1 THEN v END)) "
        f"* CAST(max({fr}) AS DECIMAL(3,2)) / 4, 2) FROM ordered)"
    )


DESCRIBE_LINE_VALUE_SQL = f"""
WITH vals AS (SELECT TotalLineValue AS v FROM ({PASSED_LINES_SQL}) passed),
ordered AS (SELECT v, row_number() OVER (ORDER BY v) AS pos, count(*) OVER () AS n FROM vals)
SELECT CAST(count(*) AS BIGINT) AS Count, {q.avg_money('sum(v)', 'count(*)')} AS Mean,
       round(stddev_samp(CAST(v AS DOUBLE)), 2) AS Std, CAST(min(v) AS DOUBLE) AS Min,
       CAST({_quartile_sql(1)} AS DOUBLE) AS Q25, CAST({_quartile_sql(2)} AS DOUBLE) AS Q50,
       CAST({_quartile_sql(3)} AS DOUBLE) AS Q75, CAST(max(v) AS DOUBLE) AS Max
FROM vals
"""


def summarize_dataset(clean: DataFrame) -> DataFrame:
    """Size, distinct customers, invoices, stock codes and countries, date range and revenue."""
    return clean.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.lit(len(CLEAN_COLUMNS)).alias("Columns"),
        F.countDistinct("CustomerID").alias("Customers"),
        F.countDistinct("InvoiceNo").alias("Invoices"),
        F.countDistinct("StockCode").alias("StockCodes"),
        F.countDistinct("Country").alias("Countries"),
        F.to_date(F.min("InvoiceDate")).alias("FirstDay"),
        F.to_date(F.max("InvoiceDate")).alias("LastDay"),
        money(F.sum("TotalLineValue")).alias("Revenue"),
    )


SUMMARIZE_DATASET_SQL = with_clean_lines(
    f"""
SELECT CAST(count(*) AS BIGINT) AS Rows, 15 AS Columns, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices, CAST(count(DISTINCT StockCode) AS BIGINT) AS StockCodes,
       CAST(count(DISTINCT Country) AS BIGINT) AS Countries, CAST(min(InvoiceDate) AS DATE) AS FirstDay,
       CAST(max(InvoiceDate) AS DATE) AS LastDay, {q.money('sum(TotalLineValue)')} AS Revenue
FROM clean
"""
)


def verify_load(stored: DataFrame) -> DataFrame:
    """Row count, first and last timestamp, distinct customers and stock codes of a stored table."""
    return stored.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.min("InvoiceDate").alias("FirstInvoiceDate"),
        F.max("InvoiceDate").alias("LastInvoiceDate"),
        F.countDistinct("CustomerID").alias("Customers"),
        F.countDistinct("StockCode").alias("StockCodes"),
    )


VERIFY_LOAD_SQL = with_clean_lines(
    """
SELECT CAST(count(*) AS BIGINT) AS Rows, min(InvoiceDate) AS FirstInvoiceDate, max(InvoiceDate) AS LastInvoiceDate,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers, CAST(count(DISTINCT StockCode) AS BIGINT) AS StockCodes
FROM clean
"""
)
