"""Test that the shared assertion helpers detect schema and value mismatches."""

import importlib
import pkgutil

import pandas as pd
import pyarrow as pa
import pytest

from farecraft import queries
from farecraft.queries.trips import quality_funnel
from tests.compare import assert_same_rows
from tests.schemas import EXPECTED_SCHEMAS, assert_expected_schema


def test_every_query_has_expected_schema():
    query_names = set()
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            members = (
                f
                for f in vars(module).values()
                if getattr(f, "__module__", "") == module.__name__
            )
            query_names.update(
                query.__name__
                for query in members
                if not query.__name__.startswith("_")
            )
    assert query_names == set(EXPECTED_SCHEMAS)


def test_schema_check_rejects_missing_reordered_or_retyped_columns():
    valid_table = pa.table({"metric": ["rows"], "value": [1]})
    assert_expected_schema(quality_funnel, valid_table)
    retyped_table = valid_table.set_column(1, "value", pa.array([1], pa.int32()))
    for invalid_table in (
        valid_table.select([0]),
        valid_table.select([1, 0]),
        retyped_table,
    ):
        with pytest.raises(AssertionError):
            assert_expected_schema(quality_funnel, invalid_table)


@pytest.mark.parametrize(("actual", "expected"), [(1, 1.9), (True, 2), (1, "1")])
def test_row_comparison_does_not_coerce_mismatched_values(actual, expected):
    with pytest.raises(AssertionError):
        assert_same_rows(pd.DataFrame({"x": [actual]}), pd.DataFrame({"x": [expected]}))
