"""SQL fragments for the DuckDB statements that restate each operator.

Each operator module keeps a ``*_SQL`` constant beside its Spark code; the
tests run that SQL on DuckDB over the same Parquet files and compare results.
These helpers spell the shared money rules once.
"""

from __future__ import annotations


def cents(amount: str) -> str:
    """A 2-place decimal amount as whole cents."""
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def half_up(num: str, den: str) -> str:
    """``num / den`` for whole numbers, rounded half away from zero."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) END)"
    )


def money(amount: str) -> str:
    """An exact decimal amount as a double."""
    return f"CAST(({amount}) AS DOUBLE)"


def avg_money(sum_amount: str, count: str) -> str:
    """Mean of 2-place amounts, exact, rounded half up to cents."""
    return f"CAST({half_up(cents(sum_amount), f'CAST({count} AS HUGEINT)')} AS DOUBLE) / 100"


def avg_units(sum_units: str, count: str) -> str:
    """Mean of whole numbers, rounded half up to 2 places."""
    return f"CAST({half_up(f'CAST({sum_units} AS HUGEINT) * 100', f'CAST({count} AS HUGEINT)')} AS DOUBLE) / 100"


def share_pct(part: str, whole: str) -> str:
    """``100 * part / whole`` rounded half up to 2 places."""
    return f"CAST({half_up(cents(part) + ' * 10000', cents(whole))} AS DOUBLE) / 100"
