"""Every query with a reference statement matches DuckDB on the same files."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tests.helpers import duckdb_rows, rows_of
from wardbook.operators.reference_sql import available, reference_sql
from wardbook.plans import runs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    got = rows_of(getattr(runs, name)(spark, path).collect())
    want = duckdb_rows(path, reference_sql(name))
    assert got == want
