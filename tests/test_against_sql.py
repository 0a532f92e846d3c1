"""Check every exact analysis against its reference SQL query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from gleanery import plans
from tests.support import assert_query_matches_sql, data_folder


def _queries_with_sql() -> list:
    """Pair each query function with the same-named SQL constant in its sibling ``_sql`` module."""
    params = []
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "shared_sql"
        ):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            params += [
                pytest.param(query, statements[name.upper()], id=name)
                for name, query in inspect.getmembers(module, inspect.isfunction)
                if name.upper() in statements
                and "folder" in inspect.signature(query).parameters
            ]
    return params


@pytest.mark.parametrize(("query", "sql"), _queries_with_sql())
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, awkward_folder, empty_folder, query, sql
):
    folders = [data_folder("sf0.01"), awkward_folder, empty_folder]
    sample_count, edge_case_count, _ = assert_query_matches_sql(
        spark, query, sql, folders
    )
    assert sample_count > 0 and edge_case_count > 0
