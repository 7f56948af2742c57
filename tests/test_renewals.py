"""Renewal orders: the batch result equals applying orders one at a time."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_dir
from wardbook.operators import prescribing
from wardbook.plans import runs
from wardbook.plans.ward import accepted_ward, requests

AS_OF = dt.date(2025, 1, 1)


def simulate(prescriptions, visit_patient, orders):
    """Apply ok orders in request order, one at a time, with plain Python."""
    rows = {r["prescription_id"]: dict(r) for r in prescriptions}
    next_id = max(rows, default=0)
    outcome = {}
    for o in sorted(orders, key=lambda o: o["request_id"]):
        if o["status"] != "ok":
            outcome[o["request_id"]] = (o["status"], None, 0)
            continue
        closed = 0
        for r in rows.values():
            same = visit_patient.get(r["visit_id"]) == o["patient_id"] and r["drug_id"] == o["drug_id"]
            if same and r["end_date"] is not None and r["end_date"] >= AS_OF:
                r["end_date"] = AS_OF
                closed += 1
        next_id += 1
        rows[next_id] = {
            "prescription_id": next_id, "drug_id": o["drug_id"], "visit_id": o["visit_id"],
            "start_date": AS_OF, "end_date": o["end_date"], "daily_amount": o["daily_amount"],
        }
        outcome[o["request_id"]] = ("ok", next_id, closed)
    return rows, outcome


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_equals_sequential(spark, folder):
    path = os.path.join(data_dir(), folder)
    ward = accepted_ward(spark, path, AS_OF)
    checked = prescribing.prescription_requests_check(ward, requests(spark, path, "renewal_requests"))
    rx = [r.asDict() for r in ward.prescriptions.collect()]
    vp = {r.visit_id: r.patient_id for r in ward.visits.select("visit_id", "patient_id").collect()}
    orders = [r.asDict() for r in checked.collect()]
    want_rows, want_outcome = simulate(rx, vp, orders)
    got_rows = {r.prescription_id: r.asDict() for r in prescribing.prescription_renew(ward, checked, AS_OF).collect()}
    assert got_rows == want_rows
    got_outcome = {
        r.request_id: (r.status, r.new_prescription_id, r.closed)
        for r in prescribing.visit_outcome(ward, checked, AS_OF).collect()
    }
    assert got_outcome == want_outcome


def test_renewal_cases_on_built_rows(spark):
    """Zero, one and two matches; an empty table starts at id 1; two orders
    for one patient and drug close the first new course."""
    from wardbook.plans.ward import Ward
    from wardbook import schema

    D = dt.date
    visits = spark.createDataFrame(
        [(1, 7, "P1", D(2024, 1, 1), None), (2, 7, "P1", D(2024, 6, 1), None), (3, 7, "P2", D(2024, 6, 1), None)],
        schema.VISITS,
    )
    drugs = spark.createDataFrame([(5, "A", None, None), (6, "B", None, None)], schema.DRUGS)
    empty = spark.createDataFrame([], schema.PRESCRIPTIONS)
    ward = Ward(drugs, drugs, drugs, drugs, visits, empty)
    checked = spark.createDataFrame(
        [(1, 1, "A", D(2025, 5, 1), 2, 5, "P1", "ok"), (2, 2, "A", D(2025, 7, 1), 3, 5, "P1", "ok"),
         (3, 3, "B", D(2024, 7, 1), 1, 6, "P2", "ok")],
        "request_id long, visit_id long, drug_name string, end_date date, daily_amount int, drug_id long, patient_id string, status string",
    )
    got = {r.prescription_id: r for r in prescribing.prescription_renew(ward, checked, AS_OF).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].end_date == AS_OF  # closed by the second order
    assert got[2].end_date == D(2025, 7, 1)
    assert got[3].end_date == D(2024, 7, 1)
    out = {r.request_id: r.closed for r in prescribing.visit_outcome(ward, checked, AS_OF).collect()}
    assert out == {1: 0, 2: 1, 3: 0}


def test_prior_prescriptions_are_active_only(spark):
    path = os.path.join(data_dir(), "sf0.001")
    rows = runs.prior_prescriptions(spark, path).collect()
    assert all(r.end_date >= AS_OF for r in rows)
