"""Regular deliveries: late parents, parents that become invalid, and equality with a full load."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb

from tests.conftest import data_dir
from tests.helpers import T0, duckdb_rows, write_tables
from wardbook import schema
from wardbook.config import TABLES
from wardbook.operators.reference_sql import reference_sql
from wardbook.plans import runs

D = dt.date
DAY = dt.timedelta(days=1)


def _feeds(spark, rows: dict) -> dict:
    return {t: spark.createDataFrame(rows[t], schema.FEED[t]) for t in rows}


# Made-up people and stays.
def _doctor(key, spec="A", name="Ann", salary=5000, day=0):
    return (key, spec, name, "Lee", "F", D(1980, 1, 1), None, D(2010, 1, 1), Decimal(salary), T0 + day * DAY)


def _patient(key, name="Eva", day=0):
    return (key, name, "Nowak", "F", D(1985, 1, 2), None, T0 + day * DAY)


def _visit(key, doctor, patient, day=0):
    return (key, doctor, patient, D(2020, 1, 1), D(2019, 1, 1), T0 + day * DAY)


def _course(key, visit, day=0):
    return (key, 1, visit, D(2020, 1, 1), D(2020, 2, 1), 2, T0 + day * DAY)


P1, P2 = "85010212340", "85010212364"
FIRST = {
    "specializations": [("A", "Alpha", None, Decimal(9000))],
    "drugs": [(1, "Some drug", None, None)],
    "doctors": [_doctor(1, salary=12000), _doctor(2)],
    "patients": [_patient(P1)],
    "visits": [_visit(1, 1, P1), _visit(2, 2, P1), _visit(3, 3, P1), _visit(4, 1, P2), (None, 1, P1, None, None, T0)],
    "prescriptions": [_course(1, 1), _course(2, 2), _course(3, 3), _course(4, 4)],
}
# Doctor 3 and patient P2 arrive late, doctor 2 becomes invalid, an old version of doctor 1 comes after its time,
# the band is lowered and a visit without a key is sent again.
LATER = {
    "specializations": [("A", "Alpha", None, Decimal(8000))],
    "doctors": [_doctor(3, day=1), _doctor(2, name=None, day=1), _doctor(1, name="Old", day=-9)],
    "patients": [_patient(P2, day=1)],
    "visits": [(None, 1, P1, None, None, T0)],
}


def test_delivery_over_the_feeds_equals_a_full_load(spark, scratch_dir):
    folder = os.path.join(data_dir(), "sf0.001")
    got = {r[0]: tuple(r[1:]) for r in runs.ingest_all_feeds_increment(spark, folder).collect()}
    for t in TABLES:
        early = "WHERE received_at < TIMESTAMP '2024-07-01'" if t in schema.VERSIONED else ""
        duckdb.execute(f"COPY (SELECT * FROM read_parquet('{folder}/{t}.parquet') {early}) TO '{scratch_dir}/{t}.parquet'")
    for t in TABLES:
        before, after = ({r[0]: r for r in duckdb_rows(where, reference_sql(f"ingest_{t}"))} for where in (scratch_dir, folder))
        both = before.keys() & after.keys()
        changed = sum(before[k] != after[k] for k in both)
        assert got[t] == (len(before), len(after) - len(both), changed, len(before) - len(both), len(after)), t


def _small_ward(spark, folder: str) -> str:
    # Made-up patient.
    return write_tables(spark, folder, {
        "specializations": [("A", "Alpha", None, None)],
        "doctors": [(1, "A", "Ann", "Lee", "F", D(1980, 1, 1), None, D(2010, 1, 1), None, T0)],
        "patients": [("85010212340", "Eva", "Nowak", "F", D(1985, 1, 2), None, T0)],
        "visits": [(1, 1, "85010212340", D(2020, 1, 1), D(2020, 1, 4), T0), (2, 1, "85010212340", D(2021, 1, 1), None, T0)],
    })
