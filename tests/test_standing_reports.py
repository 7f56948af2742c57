"""The standing reports on a small made-up ward, with answers worked out by hand.

Two specialties and two drugs share a name, one specialty has no doctor, one
doctor no visit, and some dates, doses and salaries are missing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wardbook import schema
from wardbook.operators import reports
from wardbook.plans.ward import Ward

D = dt.date


def _doctor(key, spec, first, last, gender, born, hired, salary):
    return {"doctor_id": key, "specialization_id": spec, "first_name": first, "last_name": last, "gender": gender,
            "date_of_birth": D(born, 1, 1), "hire_date": D(hired, 1, 1), "salary": None if salary is None else Decimal(salary)}


def _visit(key, doctor, patient, registered, discharged):
    return {"visit_id": key, "doctor_id": doctor, "patient_id": patient, "registration_date": registered, "discharge_date": discharged}


def _course(key, drug, visit, start, end, dose):
    return {"prescription_id": key, "drug_id": drug, "visit_id": visit, "start_date": start, "end_date": end, "daily_amount": dose}


ROWS = {
    "specializations": [{"specialization_id": i, "specialization_name": n} for i, n in (("A", "Surgery"), ("B", "Surgery"), ("C", "Allergy"), ("D", "Eyes"))],
    "drugs": [{"drug_id": i, "drug_name": n} for i, n in ((1, "Celvoxin"), (2, "Celvoxin"), (3, "Dorbanil"), (4, "Unused"))],
    "doctors": [
        _doctor(1, "A", "Ann", "Lee", "F", 1970, 2000, "5000.00"),
        _doctor(2, "B", "Bob", "Hall", "M", 1980, 2010, "7000.00"),
        _doctor(3, "C", "Cid", "Moor", "M", 1991, 2020, None),
        _doctor(4, "C", "Dee", "Lee", "F", 1950, 2000, "4000.00"),
    ],
    "patients": [
        {"patient_id": i, "first_name": f, "last_name": n, "gender": g, "date_of_birth": D(1980, 1, 1)}
        for i, f, n, g in (("p1", "Eva", "Nowak", "F"), ("p2", "Eva", "Nowak", "F"), ("p3", "Jan", "Adam", "M"))
    ],
    "visits": [
        _visit(10, 1, "p1", D(2019, 1, 7), D(2019, 1, 10)),  # a Monday, as are 12 and 13
        _visit(11, 1, "p1", D(2019, 12, 31), D(2020, 1, 7)),
        _visit(12, 2, "p2", D(2020, 1, 6), None),
        _visit(13, 2, "p2", D(2019, 1, 14), D(2019, 1, 14)),
        _visit(14, 3, "p3", D(2019, 6, 5), None),
    ],
    "prescriptions": [
        _course(100, 1, 10, D(2019, 1, 7), D(2019, 1, 10), 2),
        _course(101, 2, 12, D(2020, 1, 6), None, 5),
        _course(102, 3, 14, D(2019, 6, 5), D(2019, 6, 5), 9),
        _course(103, 1, 11, D(2019, 12, 31), D(2020, 1, 5), None),
    ],
}

# Report -> its rows; those without an order of their own are compared sorted.
ORDERED = {
    "patient_specializations": [
        (10, "p1", "Eva", "Nowak", None, "Surgery"), (11, "p1", "Eva", "Nowak", None, "Surgery"), (12, "p2", "Eva", "Nowak", None, "Surgery"),
        (13, "p2", "Eva", "Nowak", None, "Surgery"), (14, "p3", "Jan", "Adam", None, "Allergy")],
    "visits_by_specialization": [("Allergy", 1), ("Surgery", 4)],
    "salary_statistics": [("Allergy", Decimal(4000), Decimal(4000), Decimal(4000), 4000.0), ("Surgery", Decimal(7000), Decimal(5000), Decimal(12000), 6000.0)],
    "busiest_weekday_patients": [(10, "p1", "Eva", "Nowak", "F"), (12, "p2", "Eva", "Nowak", "F"), (13, "p2", "Eva", "Nowak", "F")],
    "registrations_by_year": [(2019, 4), (2020, 1)],
    "stay_by_specialization": [("C", "Allergy", 0.0), ("D", "Eyes", 0.0), ("A", "Surgery", 10 / 3), ("B", "Surgery", 10 / 3)],
}
UNORDERED = {
    "doctors_below_average_load": [(3, "Moor", "Allergy", 1)],
    "patient_visits_in_year": [("p1", 2), ("p2", 1), ("p3", 1)],
    "prescription_totals": [(100, "Nowak", "Celvoxin", 6), (102, "Adam", "Dorbanil", 0), (103, "Nowak", "Celvoxin", None)],
    "dose_by_doctor_gender": [("F", 2.0), ("M", 5.0)],
    "doctors_below_hiring_age": [(3, "Cid", "Moor", 34.0, None)],
}


@pytest.fixture(scope="module")
def ward(spark):
    return Ward(**{t: spark.createDataFrame(rows, schema.STORED[t]) for t, rows in ROWS.items()})


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_report(ward, name):
    assert [tuple(r) for r in getattr(reports, name)(ward).collect()] == ORDERED[name]


@pytest.mark.parametrize("name", UNORDERED)
def test_report(ward, name):
    assert sorted(tuple(r) for r in getattr(reports, name)(ward).collect()) == UNORDERED[name]


def test_doctors_hired_on_the_same_day_are_not_later(ward):
    assert [r.doctor_id for r in reports.doctors_hired_after(ward, "Ann", "Lee").collect()] == [2, 3]
