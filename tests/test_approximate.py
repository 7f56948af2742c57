"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tests.conftest import data_dir
from wardbook.config import REQUEST_TABLES, TABLES
from wardbook.operators.reference_sql import reference_sql
from wardbook.plans import runs


def _exact(folder: str, body: str) -> list:
    con = duckdb.connect()
    for t in (*TABLES, *REQUEST_TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    # Reuse the accepted-table statements and add an exact query on top.
    prefix = reference_sql("ingest_visits").rsplit("SELECT * FROM acc_visits", 1)[0]
    return con.execute(prefix + body).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_five_percent(spark, folder):
    path = os.path.join(data_dir(), folder)
    exact = dict(_exact(path, "SELECT specialization_name, count(DISTINCT patient_id) FROM vis_spec GROUP BY 1"))
    got = {r.specialization_name: r.patients_estimate for r in runs.approx_distinct_patients_by_specialization(spark, path).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stay_quantiles_within_rank_bounds(spark, folder):
    path = os.path.join(data_dir(), folder)
    stays = _exact(
        path,
        "SELECT specialization_name, list(datediff('day', registration_date, discharge_date) ORDER BY 1) "
        "FROM vis_spec WHERE registration_date IS NOT NULL AND discharge_date IS NOT NULL GROUP BY 1",
    )
    exact = {name: sorted(values) for name, values in stays}
    got = {r.specialization_name: r for r in runs.approx_stay_quantiles_by_specialization(spark, path).collect()}
    assert set(got) == set(exact)
    for name, values in exact.items():
        n = len(values)
        r = got[name]
        assert r.n == n
        for q, value in ((0.5, r.median_stay), (0.9, r.p90_stay)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (name, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (name, q)
