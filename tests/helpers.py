"""Comparison helpers shared by the tests."""

import decimal

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, tables: dict[str, str]) -> pd.DataFrame:
    con = duckdb.connect()
    for name, path in tables.items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.sql(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for column in frame.columns:
        values = frame[column]
        if str(values.dtype).startswith("datetime"):
            frame[column] = values.astype("datetime64[us]")
        elif values.dtype == object:
            sample = values.dropna()
            if len(sample) and isinstance(sample.iloc[0], decimal.Decimal):
                frame[column] = values.astype(float)
            else:
                frame[column] = values.map(lambda v: v if v is None or isinstance(v, float) else str(v))
    return frame.sort_values(list(frame.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows: same columns in the same order, floats equal to 1e-9."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, e = _normalise(actual), _normalise(expected)
    for column in a.columns:
        left, right = a[column], e[column]
        if left.dtype.kind == "f" or right.dtype.kind == "f":
            assert np.allclose(left.astype(float), right.astype(float), equal_nan=True, rtol=0, atol=1e-9), column
        else:
            assert (left.astype(str) == right.astype(str)).all(), column
