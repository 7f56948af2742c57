"""Readmissions, overlapping courses, updates and expired renewals on small wards with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import T0, write_tables
from wardbook.plans import runs

# Made-up ids with valid birth dates and check digits.
ANN, BEN = "80010100029", "75050500016"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    visit = lambda i, patient, came, left: (i, 1, patient, came and day(came), left and day(left), T0)
    course = lambda i, drug, visit_id, start, end: (i, drug, visit_id, day(start), end and day(end), 2, T0)
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("safety")),
        {
            "specializations": [("CAR", "Cardiology", Decimal(1000), Decimal(5000))],
            "drugs": [(1, "Alphadrol", None, None), (2, "Alphadrol", None, None), (3, "Betazine", None, None)],
            "doctors": [(1, "CAR", "Eva", "Lind", "F", day("1970-01-01"), None, day("2012-01-01"), Decimal(2000), T0)],
            "patients": [
                (ANN, "Ann", "Berg", "F", day("1980-01-01"), 123456789, T0),
                (BEN, "Ben", "Falk", "M", day("1975-05-05"), None, T0),
            ],
            "visits": [
                visit(1, ANN, "2020-01-01", "2020-01-10"),
                visit(2, ANN, "2020-01-10", "2020-01-12"),  # came back on the day of discharge only
                visit(3, ANN, "2020-02-11", "2020-02-12"),  # 30 days after visit 2, 32 after visit 1
                visit(4, BEN, None, "2024-12-20"),  # its own defaulted registration is no readmission
                visit(5, BEN, "2024-08-01", None),
            ],
            "prescriptions": [
                course(1, 1, 1, "2020-01-01", "2020-03-01"),
                course(2, 2, 2, "2020-02-20", "2020-04-01"),  # same name, another id and visit
                course(3, 1, 3, "2020-04-01", "2020-05-01"),  # begins when course 2 ends
                course(4, 3, 3, "2020-01-01", "2020-05-01"),
                course(5, 1, 4, "2020-01-01", None),
            ],
            "renewal_requests": [(1, 3, "Betazine", day("2024-01-01"), 1), (2, 3, "Betazine", day("2026-01-01"), 1)],
        },
    )


def test_readmissions_count_other_visits_within_the_days(spark, folder):
    (row,) = runs.readmissions_within_days(spark, folder).collect()
    assert (row.discharges, row.readmissions, row.patients, row.readmission_rate) == (4, 1, 1, 0.25)


def test_overlaps_pair_courses_by_drug_name(spark, folder):
    (row,) = runs.prescription_overlaps(spark, folder).collect()
    assert (row.patient_id, row.prescription_id, row.other_prescription_id) == (ANN, 1, 2)
    assert (row.overlap_start, row.overlap_end, row.overlap_days) == (day("2020-02-20"), day("2020-03-01"), 10)


def test_updates_repair_changed_rows_only(spark, folder):
    changes = {tuple(r) for r in runs.update_records(spark, folder).collect()}
    assert changes == {
        ("doctors", "1", "salary", "2000.00", "5000.00"),
        ("patients", ANN, "phone_number", "123456789", None),
        ("visits", "5", "discharge_date", None, "2024-08-01"),
    }


def test_renewals_of_expired_courses_end_them_once(spark, folder):
    ends = {r.prescription_id: r.end_date for r in runs.renew_expired_courses(spark, folder).collect()}
    assert ends[4] == ends[6] == day("2025-01-01")  # the expired course, and the first order's own one
    assert ends[7] == day("2026-01-01")
    assert (ends[1], ends[5]) == (day("2020-03-01"), None)


def test_a_stream_goes_on_where_it_stopped(spark, folder):
    first = runs.ingest_visits_stream(spark, folder)
    assert first.count() == 5
    again = runs.ingest_visits_stream(spark, folder)
    assert sorted(again.collect()) == sorted(runs.ingest_visits(spark, folder).collect())
