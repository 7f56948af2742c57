"""Drug combinations, patients registered twice and patients per period, against plain Python and exact counts."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations

import pytest

from tests.conftest import data_dir
from tests.helpers import duckdb_rows
from wardbook.operators.combinations import drug_combinations
from wardbook.operators.duplicates import duplicate_patients
from wardbook.operators.reference_sql import reference_sql
from wardbook.plans import runs
from wardbook.sources.feeds import Feeds
from wardbook.sources.snapshots import SnapshotStore


def test_drug_combinations_equal_counting_all_sets(spark, small_folder):
    ward = runs.accepted_ward(spark, small_folder)
    baskets: dict = {}
    for r in ward.prescriptions.join(ward.drugs, "drug_id").select("visit_id", "drug_name").collect():
        baskets.setdefault(r.visit_id, set()).add(r.drug_name)
    least = 5  # few visits here, so rarer sets are asked for than in a whole ward
    counts = Counter(s for names in baskets.values() for k in range(1, len(names) + 1) for s in combinations(sorted(names), k))
    lift = lambda s, n: n / len(baskets) / math.prod(counts[(name,)] / len(baskets) for name in s)
    want = {s: (n, pytest.approx(lift(s, n))) for s, n in counts.items() if len(s) > 1 and n >= least}
    got = {tuple(r.drug_names): (r.visits, r.lift) for r in runs.drug_combinations(spark, small_folder, least).collect()}
    assert want and max(map(len, want)) > 1 and got == want


def test_drug_sets_are_counted_by_number(spark, small_folder, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    drug_combinations(runs.accepted_ward(spark, small_folder), store, 5)
    assert dict(spark.read.parquet(f"{scratch_dir}/snapshots/*/level_0").dtypes)["set"] == "array<bigint>"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _groups(patients) -> set:
    full = lambda r: f"{r.first_name.lower().strip(' ')} {r.last_name.lower().strip(' ')}"
    known = [r for r in patients if r.date_of_birth and (r.first_name or "").strip(" ") and (r.last_name or "").strip(" ")]
    group = {r.patient_id: r.patient_id for r in known}
    born: dict = {}
    for r in known:
        born.setdefault(r.date_of_birth, []).append(r)
    changed = True
    while changed:
        changed = False
        for same_day in born.values():
            for a, b in combinations(same_day, 2):
                if group[a.patient_id] != group[b.patient_id] and _one_edit(full(a), full(b)):
                    group[a.patient_id] = group[b.patient_id] = min(group[a.patient_id], group[b.patient_id])
                    changed = True
    sizes = Counter(group.values())
    return {(p, g, sizes[g]) for p, g in group.items() if sizes[g] > 1}


def test_patients_registered_twice(spark):
    # Made-up people: a chain of spellings, namesakes of another day, missing parts and very many copies.
    day, other = "1980-01-02", "1980-02-01"
    rows = [("09", "Anna", "Kowalska", day), ("08", " anna", "KOWALSKA ", day), ("07", "Ana", "Kowalska", day), ("06", "Ana", "Kowalski", day),
            ("05", "Anna", "Kowalska", other), ("04", "Jan", "Nowak", day), ("03", None, "Nowak", day), ("02", "Jan", " ", day),
            ("01", "Jan", "Nowak", None), ("10", "Łucja", "Żak", day), ("11", "Łucia", "Żak", day), ("12", "Jan", "Nowakk", day)]
    rows += [(f"x{i}", "Eva", "Same", day) for i in range(300)]
    table = spark.createDataFrame(rows, "patient_id string, first_name string, last_name string, date_of_birth string").selectExpr(
        "patient_id", "first_name", "last_name", "CAST(date_of_birth AS DATE) AS date_of_birth")
    got = {tuple(r) for r in duplicate_patients(table).collect()}
    assert got == _groups(table.collect())
    assert {("09", "06", 4), ("12", "04", 2), ("x7", "x0", 300)} <= got


def test_patients_registered_twice_in_the_feed(spark):
    folder = os.path.join(data_dir(), "odd")
    got = {tuple(r) for r in runs.duplicate_patients(spark, folder).collect()}
    patients = [r for r in Feeds.read(spark, folder).current("patients").collect() if r.patient_id]
    assert got == _groups(patients)


def test_patients_by_period_are_close_to_exact_counts(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    visits = reference_sql("visits_by_specialization").rsplit("SELECT", 1)[0]
    exact = duckdb_rows(folder, visits + """
        SELECT CAST(m AS DATE), n, specialization_name, count(DISTINCT patient_id) FROM vis_spec,
            generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m), (VALUES (1), (3), (12)) l(n)
        WHERE registration_date >= m - to_months(n - 1) AND registration_date < m + INTERVAL 1 MONTH GROUP BY ALL""")
    got = {(r.last_month, r.months, r.specialization_name): r.patients_estimate for r in runs.patients_by_period(spark, folder).collect()}
    assert got.keys() == {tuple(r[:3]) for r in exact}
    assert all(abs(got[tuple(r[:3])] - r[3]) <= 0.05 * r[3] for r in exact)
