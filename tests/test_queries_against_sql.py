"""Compare queries against their reference SQL on the provided, edge-case and empty datasets."""

import importlib
import pkgutil

import pytest

from farecraft import queries
from tests.compare import assert_same_rows, run_sql
from tests.schemas import assert_expected_schema


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(module_info.name)
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, query in vars(query_module).items():
                defined_in_module = (
                    getattr(query, "__module__", None) == query_module.__name__
                )
                if defined_in_module and hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.mark.parametrize("data", ["given", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(result_of, data_dirs, query, sql, data):
    assert_expected_schema(query, result_of(query, data))
    assert_same_rows(result_of(query, data), run_sql(sql, data_dirs[data]))
