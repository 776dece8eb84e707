"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rounded(value: float, places: int = 2) -> float:
    """Round the value's decimal ``repr``, with ties rounded away from zero."""
    step = Decimal(1).scaleb(-places)
    return (
        float(Decimal(repr(float(value))).quantize(step, ROUND_HALF_UP, Context(400)))
        + 0.0
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row) -> tuple[list[str], list[str]]:
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    # The irrational offset keeps cent amounts off the rounding boundaries at 8 significant digits.
    approx_key = [
        f"{value + math.pi / 1e4:.8g}" for value in row if isinstance(value, float)
    ]
    return exact_key, approx_key
