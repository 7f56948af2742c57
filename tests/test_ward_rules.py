"""Load rules, routine statuses and raise/renewal semantics on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, write_tables
from wardbook.plans import runs

D = dt.date
AS_OF = D(2025, 1, 1)
H = dt.timedelta(hours=1)


def _doctor(i, spec, salary, first="Ann", last="Lee", gender="F", hire=D(2010, 1, 1), at=T0):
    return (i, spec, first, last, gender, D(1980, 1, 1), 222333444, hire, salary, at)


def _patient(pid, first="Eva", last="Nowak", gender="F", dob=None, at=T0):
    return (pid, first, last, gender, dob or D(1985, 1, 2), 600700800, at)


@pytest.fixture(scope="module")
def ward_folder(spark, tmp_path_factory):
    """A tiny ward with made-up people, one of every awkward case."""
    folder = str(tmp_path_factory.mktemp("ward"))
    tables = {
        "specializations": [
            ("ALRG", "Allergology", Decimal("5000.00"), Decimal("9000.00")),
            ("DERM", "Dermatology", Decimal("6000.00"), Decimal("12000.00")),
            ("DER2", "Dermatology", Decimal("6500.00"), Decimal("11000.00")),
            ("EMPT", "Empty", Decimal("1000.00"), Decimal("2000.00")),
            ("TOOLONGIDXX", "Bad", None, None),
            ("BLNK", "", None, None),
        ],
        "drugs": [
            (1, "Zinnat", "antibiotic", "oral"),
            (2, "Cezera", None, "oral"),
            (3, "Dup", None, None),
            (4, "Dup", None, None),
            (5, "Never", None, None),
            (6, "NoDose", None, None),
        ],
        "doctors": [
            _doctor(101, "ALRG", Decimal("9500.00"), at=T0),
            _doctor(101, "ALRG", Decimal("8800.00"), at=T0 + H),  # newer version wins
            _doctor(102, "ALRG", Decimal("4000.00"), gender="M", last="Hall"),
            _doctor(103, "DERM", None),
            _doctor(104, "NOPE", Decimal("7000.00")),  # unknown specialty: rejected
            _doctor(105, "DER2", Decimal("7000.00"), first=None),  # missing name: rejected
        ],
        "patients": [
            _patient("85010212340", gender="f", dob=D(1985, 1, 3)),
            _patient("4251512350", first="Jan", gender="F", dob=D(2004, 5, 15)),  # lost leading zero
            _patient("85130212340"),  # impossible month: rejected
            _patient("85010212350", gender=None),  # missing gender: rejected
            _patient("10320312360", dob=D(2010, 12, 3), at=T0),
            _patient("10320312360", last="Kowalska", dob=D(2010, 12, 3), at=T0 + H),
        ],
        "visits": [
            (1, 101, "85010212340", D(2019, 3, 1), D(2019, 3, 6), T0),
            (2, 101, "04251512350", D(2019, 3, 8), D(2019, 3, 9), T0),
            (3, 102, "85010212340", D(2020, 5, 1), None, T0),
            (3, 102, "85010212340", D(2020, 5, 1), D(2020, 4, 1), T0 + H),  # discharge moved up
            (4, 103, "10320312360", None, None, T0),  # registration defaulted
            (5, 104, "85010212340", D(2020, 1, 1), None, T0),  # rejected doctor
            (6, 101, "99999999999", D(2020, 1, 1), None, T0),  # unknown patient
            (7, 103, "4251512350", D(2021, 1, 1), D(2021, 1, 4), T0),
        ],
        "prescriptions": [
            (10, 1, 1, D(2019, 3, 1), D(2025, 3, 1), 2, T0),
            (11, 1, 3, D(2020, 5, 1), D(2026, 1, 1), 1, T0),
            (12, 2, 2, D(2019, 3, 8), D(2019, 3, 9), 3, T0),
            (13, 6, 7, D(2021, 1, 1), D(2021, 1, 2), None, T0),
            (14, 1, 5, D(2020, 1, 1), None, 1, T0),  # visit rejected
            (15, 1, 1, D(2019, 3, 1), D(2019, 4, 1), 150, T0),  # dose too large
            (16, 3, 2, None, None, 5, T0),
        ],
        "stay_requests": [(1, "Allergology"), (2, "Dermatology"), (3, "Empty"), (4, "allergology"), (5, None)],
        "dose_requests": [
            (1, "Zinnat", 0.0, 150.0), (2, "Zinnat", None, 200.0), (3, "Zinnat", None, 100.0),
            (4, "Unknown", 0.0, 150.0), (5, "NoDose", 0.0, 150.0), (6, "Zinnat", 100.0, 150.0),
            (7, "Zinnat", 50.0, 10.0),
        ],
        "history_requests": [(1, "85010212340"), (2, "4251512350"), (3, "10320312360"), (4, "00000000000"), (5, None)],
        "raise_requests": [(1, "ALRG", Decimal("10.0000")), (2, "DERM", None), (3, "EMPT", Decimal("5.0000")),
                           (4, "DER2", Decimal("1.0000")), (5, "DER2", Decimal("2.0000"))],
        "renewal_requests": [
            (1, 1, "Zinnat", D(2025, 6, 1), 3),  # closes course 10 and 11 (same patient, both visits)
            (2, 3, "Zinnat", D(2025, 9, 1), 4),  # closes both again and the course added by order 1
            (3, 2, "Dup", D(2025, 6, 1), 1),  # ambiguous
            (4, 99, "Zinnat", D(2025, 6, 1), 1),  # unknown visit
            (5, 2, "Missing", D(2025, 6, 1), 1),  # unknown drug
            (6, 2, "Cezera", None, 1),  # no active course: only adds a row
        ],
    }
    return write_tables(spark, folder, tables)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_load_counts_and_repairs(spark, ward_folder):
    summary = by_key(runs.ingest_all_feeds(spark, ward_folder), "table_name")
    for r in summary.values():
        assert r.accepted + r.rejected == r.current_keys
    assert (summary["specializations"].accepted, summary["specializations"].rejected) == (4, 2)
    assert (summary["doctors"].input_rows, summary["doctors"].accepted) == (6, 3)
    assert (summary["patients"].accepted, summary["patients"].rejected) == (3, 2)
    assert (summary["visits"].accepted, summary["visits"].rejected) == (5, 2)
    assert (summary["prescriptions"].accepted, summary["prescriptions"].rejected) == (5, 2)
    doctors = by_key(runs.ingest_doctors(spark, ward_folder), "doctor_id")
    assert doctors[101].salary == Decimal("8800.00")
    assert doctors[102].salary == Decimal("5000.00")
    patients = by_key(runs.ingest_patients(spark, ward_folder), "patient_id")
    assert patients["85010212340"].gender == "F" and patients["85010212340"].date_of_birth == D(1985, 1, 2)
    assert patients["04251512350"].gender == "M"
    assert patients["10320312360"].last_name == "Kowalska"
    visits = by_key(runs.ingest_visits(spark, ward_folder), "visit_id")
    assert visits[3].discharge_date == D(2020, 5, 1)
    assert visits[4].registration_date == AS_OF
    codes = {(r.table_name, r.record_key, r.code) for r in runs.notice_log(spark, ward_folder).collect()}
    assert ("patients", "85010212340", "gender_set") in codes
    assert ("patients", "85010212340", "birth_date_set") in codes
    assert ("patients", "04251512350", "gender_set") in codes
    assert ("visits", "3", "discharge_moved") in codes
    assert ("visits", "4", "registration_defaulted") in codes
    assert ("doctors", "102", "salary_clamped") in codes


def test_average_stay_statuses(spark, ward_folder):
    got = by_key(runs.average_stay(spark, ward_folder), "request_id")
    assert (got[1].status, got[1].average_stay) == ("ok", 2.0)  # stays of 5, 1 and 0 days
    assert got[2].status == "ok"
    assert (got[3].status, got[3].average_stay) == ("no_visits", 0.0)
    assert got[4].status == "unknown_specialization"
    assert got[5].status == "unknown_specialization"


def test_average_dose_statuses(spark, ward_folder):
    got = by_key(runs.average_dose_for_ages(spark, ward_folder), "request_id")
    assert (got[1].status, got[1].average_dose) == ("ok", 1.5)
    assert got[2].status == "age_out_of_range"
    assert got[3].status == "age_is_null"
    assert got[4].status == "unknown_drug"
    assert (got[5].status, got[5].average_dose) == ("no_amounts", 0.0)
    assert got[6].status == "no_prescriptions"
    assert got[7].status == "no_prescriptions"


def test_patient_summary_and_history(spark, ward_folder):
    summary = by_key(runs.patient_summary(spark, ward_folder), "request_id")
    assert summary[1].status == "ok" and summary[1].gender_text == "Female"
    assert summary[2].patient_id == "04251512350" and summary[2].gender_text == "Male"
    assert summary[3].status == "no_history"
    assert summary[4].status == "unknown_patient" and summary[4].first_name is None
    assert summary[5].status == "unknown_patient"
    hist = runs.patient_history(spark, ward_folder).collect()
    keys = [(r.patient_id, r.registration_date, r.visit_id, r.prescription_id) for r in hist]
    assert keys == sorted(keys)
    assert all(r.line for r in hist)
    text = runs.show_patient_history(spark, ward_folder).collect()
    assert [r.line for r in text if r.request_id == 4] == ["This id is not registered."]


def test_raises(spark, ward_folder):
    applied = by_key(runs.salary_raise_apply(spark, ward_folder), "doctor_id")
    assert applied[101].salary == Decimal("9000.00")  # 8800 + 10% clamped to the maximum
    assert applied[102].salary == Decimal("5500.00")
    assert applied[103].salary is None
    widened = by_key(runs.salary_band_widen(spark, ward_folder), "specialization_id")
    assert widened["ALRG"].max_salary == Decimal("9680.00")
    assert widened["DERM"].max_salary == Decimal("12000.00")
    outcomes = by_key(runs.raise_salary(spark, ward_folder), "request_id")
    assert (outcomes[1].status, outcomes[1].doctors_changed) == ("ok", 2)
    assert outcomes[2].status == "refused_null_pct"
    assert outcomes[3].status == "no_doctors"
    assert outcomes[4].status == "refused_repeated" and outcomes[5].status == "refused_repeated"
    changes = by_key(runs.preview_salary_changes(spark, ward_folder), "doctor_id")
    assert set(changes) == {101, 102}
    preview = by_key(runs.salary_raise_preview(spark, ward_folder), "doctor_id")
    assert preview[101].new_salary == Decimal("9680.000000")


def test_raise_sequence_compounds(spark, ward_folder):
    seq = by_key(runs.raise_salary_sequence(spark, ward_folder), "doctor_id")
    assert seq[102].salary == Decimal("5500.00")
    assert seq[101].salary == Decimal("9000.00")


def test_tied_weekday_fails(spark, scratch_dir):
    from wardbook.operators.reports import busiest_weekdays

    visits = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 2),)], "registration_date date")
    with pytest.raises(Exception, match="share the highest"):
        busiest_weekdays(visits).collect()
    assert len(busiest_weekdays(visits, ties="all").collect()) == 2


def test_hired_after_needs_a_single_anchor(spark, ward_folder):
    assert runs.doctors_hired_after(spark, ward_folder, "Nobody", "Here").count() == 0
    with pytest.raises(Exception):
        runs.doctors_hired_after(spark, ward_folder, "Ann", "Lee").collect()


def test_rejected_records_explain_every_rejection(spark, ward_folder):
    rejected = {(r.table_name, r.record_key): r.reasons for r in runs.rejected_records(spark, ward_folder).collect()}
    summary = by_key(runs.ingest_all_feeds(spark, ward_folder), "table_name")
    for table, row in summary.items():
        assert sum(1 for t, _ in rejected if t == table) == row.rejected
    assert rejected[("doctors", "104")] == ["specialization_id:unknown"]
    assert rejected[("doctors", "105")] == ["first_name:not_null"]
    assert rejected[("patients", "85130212340")] == ["patient_id:date"]
    assert rejected[("visits", "6")] == ["patient_id:unknown"]
    assert rejected[("prescriptions", "15")] == ["daily_amount:range"]
    accepted = {r.doctor_id for r in runs.ingest_doctors(spark, ward_folder).collect()}
    assert not accepted & {int(k) for t, k in rejected if t == "doctors"}
