"""Comparing tables regardless of row order, and running SQL over a data folder."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of DuckDB SQL over the folder's tables."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            database.read_parquet(str(path)).create_view(path.stem)
        return database.sql(sql).to_arrow_table()


def to_pandas(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Any kind of table as a pandas frame."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pandas() if isinstance(rows, pa.Table) else rows


def _sort_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows sorted by their exact columns first, so that float noise cannot reorder them."""
    floats = list(rows.select_dtypes("float").columns)
    exact = rows.drop(columns=floats).astype(str)
    keys = pd.concat([exact, rows[floats].round(6)], axis=1)
    return rows.loc[keys.sort_values(list(keys.columns)).index].reset_index(drop=True)


def _cast_to_actual_dtype(actual: pd.Series, expected: pd.Series) -> pd.Series:
    """The expected values in the actual type, which must be able to hold them unchanged."""
    converted = expected.astype(actual.dtype)
    unchanged = (converted == expected) | (converted.isna() & expected.isna())
    assert (
        unchanged.all()
    ), f"{actual.name} is {actual.dtype}, which loses the expected values"
    return converted


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Both tables have the same columns and, up to order and float noise, the same rows."""
    actual, expected = (
        to_pandas(rows).reset_index(drop=True) for rows in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if len(actual):
        for name in actual.columns[actual.dtypes != expected.dtypes]:
            expected[name] = _cast_to_actual_dtype(actual[name], expected[name])
        pd.testing.assert_frame_equal(
            _sort_rows(actual), _sort_rows(expected), rtol=tolerance, atol=tolerance
        )
