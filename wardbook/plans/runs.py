"""Every ward job as a function of (spark, folder).

``folder`` holds the raw feeds and request tables as ``<table>.parquet``.
Each function loads the accepted tables with the standard rules (reporting
day 1 January 2025 unless given) and returns the job's result as a lazy
DataFrame; jobs that store tables say so in their docstrings.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import schema
from wardbook.config import AS_OF, TABLES
from wardbook.operators import analytics, checks, combinations, duplicates, history, metrics, payroll, prescribing, reports, safety
from wardbook.operators import ingest as ing
from wardbook.operators import repairs as rep
from wardbook.plans import jobs, sql_functions
from wardbook.plans.ward import requests as _requests
from wardbook.session import work_root
from wardbook.sources.feeds import Feeds, feed_path, feeds_version, read_feed
from wardbook.sources.snapshots import SnapshotStore
from wardbook.streaming import live
from wardbook.streaming.deliveries import DeliveryStream, read_feeds_stream
from wardbook.streaming.feeds import read_feed_stream


def _store(spark: SparkSession, name: str) -> SnapshotStore:
    """A snapshot store for job ``name`` under the session's shared folder."""
    return SnapshotStore(spark, f"{work_root(spark)}/wardbook/{name}")


def _stored(spark: SparkSession, folder: str, as_of=AS_OF) -> jobs.StoredLoad:
    return jobs.stored_load(spark, folder, _store(spark, "ward"), as_of)


def accepted_ward(spark: SparkSession, folder: str, as_of=AS_OF):
    """Accepted tables of the feeds in ``folder``, each loaded and stored once, when a report first reads it."""
    return jobs.ward_on_demand(spark, folder, _store(spark, "ward"), as_of)


def doctors_below_average_load(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Doctors with fewer visits than the average doctor with visits."""
    return reports.doctors_below_average_load(accepted_ward(spark, folder, as_of))


def patient_visits_in_year(spark: SparkSession, folder: str, year: int = 2019, as_of=AS_OF) -> DataFrame:
    """Visits per patient registered in one calendar year."""
    return reports.patient_visits_in_year(accepted_ward(spark, folder, as_of), year)


def prescription_totals(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Total amount of drug per prescription with both course dates."""
    return reports.prescription_totals(accepted_ward(spark, folder, as_of))


def dose_by_doctor_gender(spark: SparkSession, folder: str, drug_name: str = "Celvoxin", as_of=AS_OF) -> DataFrame:
    """Mean daily dose of one drug name by the prescribing doctor's gender."""
    return reports.dose_by_doctor_gender(accepted_ward(spark, folder, as_of), drug_name)


def doctors_below_hiring_age(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Doctors younger than the average age at hire."""
    return reports.doctors_below_hiring_age(accepted_ward(spark, folder, as_of), as_of)


def patient_specializations(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each visit's patient with the specialty seen, sorted by patient name."""
    return reports.patient_specializations(accepted_ward(spark, folder, as_of))


def visits_by_specialization(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Visits per specialty name."""
    return reports.visits_by_specialization(accepted_ward(spark, folder, as_of))


def salary_statistics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Salary statistics per specialty name that has doctors."""
    return reports.salary_statistics(accepted_ward(spark, folder, as_of))


def busiest_weekday_patients(spark: SparkSession, folder: str, ties: str = "error", as_of=AS_OF) -> DataFrame:
    """Patients of every visit registered on the busiest weekday."""
    return reports.busiest_weekday_patients(accepted_ward(spark, folder, as_of), ties)


def doctors_hired_after(
    spark: SparkSession, folder: str, first_name: str = "Odessa", last_name: str = "Varnholt", as_of=AS_OF
) -> DataFrame:
    """Doctors hired strictly after the named doctor."""
    return reports.doctors_hired_after(accepted_ward(spark, folder, as_of), first_name, last_name)


def registrations_by_year(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Visits registered per calendar year."""
    return reports.registrations_by_year(accepted_ward(spark, folder, as_of))


def stay_by_specialization(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean length of stay for every specialty row, 0 without data."""
    return reports.stay_by_specialization(accepted_ward(spark, folder, as_of))


# --- routines answered for request tables ---------------------------------


def average_stay(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean length of stay per requested specialty name, with a status."""
    return metrics.average_stay(accepted_ward(spark, folder, as_of), _requests(spark, folder, "stay_requests"))


def average_dose_for_ages(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean daily dose of a drug for an age range, per request, with a status."""
    ward = accepted_ward(spark, folder, as_of)
    return metrics.average_dose_for_ages(ward, _requests(spark, folder, "dose_requests"), as_of)


def dose_by_drug(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean daily dose over ages 0 to 150 for every drug row."""
    return metrics.dose_by_drug(accepted_ward(spark, folder, as_of), as_of)


def dose_by_drug_age_band(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean daily dose per drug name for children, adults and the elderly."""
    return metrics.dose_by_drug_age_band(accepted_ward(spark, folder, as_of), as_of)


def patient_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """History header per requested patient id, with a status."""
    ward = accepted_ward(spark, folder, as_of)
    return history.patient_summary(ward, _requests(spark, folder, "history_requests"))


def patient_history(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """One history line per prescription of each requested patient."""
    ward = accepted_ward(spark, folder, as_of)
    return history.patient_history(ward, _requests(spark, folder, "history_requests"))


def show_patient_history(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Printable history text per requested patient."""
    ward = accepted_ward(spark, folder, as_of)
    return history.show_patient_history(ward, _requests(spark, folder, "history_requests"))


def salary_raise_preview(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Current and raised salary of each doctor an order affects."""
    ward = accepted_ward(spark, folder, as_of)
    return payroll.salary_raise_preview(ward, _requests(spark, folder, "raise_requests"))


def salary_raise_apply(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The doctors table after the valid raise orders, clamped to bands."""
    ward = accepted_ward(spark, folder, as_of)
    return payroll.salary_raise_apply(ward, _requests(spark, folder, "raise_requests"))


def salary_band_widen(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Specialty bands with the maximum lifted to the top raised salary."""
    ward = accepted_ward(spark, folder, as_of)
    return payroll.salary_band_widen(ward, _requests(spark, folder, "raise_requests"))


def raise_salary_sequence(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Raise orders applied one after another, compounding."""
    ward = accepted_ward(spark, folder, as_of)
    return payroll.raise_salary_sequence(ward, _requests(spark, folder, "raise_requests"))


def preview_salary_changes(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Doctor rows a raise batch would change, before and after."""
    ward = accepted_ward(spark, folder, as_of)
    after = payroll.salary_raise_apply(ward, _requests(spark, folder, "raise_requests"))
    return payroll.preview_salary_changes(ward.doctors, after)


def raise_salary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Whole raise job: load, apply the orders, publish doctors and bands.

    Writes under the session's shared folder; returns one outcome per order.
    """
    _, outcomes = jobs.raise_salary(_stored(spark, folder, as_of), _requests(spark, folder, "raise_requests"))
    return outcomes


def raise_salary_widening(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Raise salaries and lift the bands they exceed; publishes both and returns every doctor's salary and band."""
    raised, _ = jobs.raise_salary(_stored(spark, folder, as_of), _requests(spark, folder, "raise_requests"), widen=True)
    return payroll.salaries_with_bands(raised.ward)


def doctor_salary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each doctor's salary over all received versions, which ``doctor_archive`` keeps in the doctor feed's layout."""
    versions = spark.read.schema(schema.FEED["doctors"]).parquet(feed_path(folder, "doctor_archive"))
    bands = ing.ingest_specializations(read_feed(spark, folder, "specializations")).accepted
    return payroll.doctor_salary_history(versions, bands)


def prescription_requests_check(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each renewal order's resolved drug and patient, with a status."""
    ward = accepted_ward(spark, folder, as_of)
    checked = prescribing.prescription_requests_check(ward, _requests(spark, folder, "renewal_requests"))
    return checked.select("request_id", "drug_id", "patient_id", "status")


def prior_prescriptions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Active courses of the same patient and drug for each valid order."""
    ward = accepted_ward(spark, folder, as_of)
    checked = prescribing.prescription_requests_check(ward, _requests(spark, folder, "renewal_requests"))
    return prescribing.prior_prescriptions(ward, checked, as_of)


def prescription_renew(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The prescriptions table after applying the renewal orders."""
    ward = accepted_ward(spark, folder, as_of)
    checked = prescribing.prescription_requests_check(ward, _requests(spark, folder, "renewal_requests"))
    return prescribing.prescription_renew(ward, checked, as_of)


def visit_outcome(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Whole renewal job: load, apply the orders, publish prescriptions.

    Writes under the session's shared folder; returns one outcome per order.
    """
    orders = _requests(spark, folder, "renewal_requests")
    return jobs.renew_prescriptions(_stored(spark, folder, as_of), orders, as_of)[1]


def renew_expired_courses(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Apply the renewal orders to expired instead of running courses; publishes and returns the prescriptions."""
    orders = _requests(spark, folder, "renewal_requests")
    renewed, _ = jobs.renew_prescriptions(_stored(spark, folder, as_of), orders, as_of, match="expired")
    return renewed.table("prescriptions")


# --- load jobs, checks and repairs ----------------------------------------


def ingest_specializations(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted specialties of the feed."""
    return accepted_ward(spark, folder, as_of).specializations


def ingest_drugs(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted drugs of the feed."""
    return accepted_ward(spark, folder, as_of).drugs


def ingest_doctors(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted doctors, newest versions, salaries clamped."""
    return accepted_ward(spark, folder, as_of).doctors


def ingest_patients(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted patients, ids restored, gender and birth date from the id."""
    return accepted_ward(spark, folder, as_of).patients


def ingest_visits(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted visits, newest versions, dates repaired."""
    return accepted_ward(spark, folder, as_of).visits


def ingest_prescriptions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted prescriptions, newest versions."""
    return accepted_ward(spark, folder, as_of).prescriptions


def ingest_all_feeds(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load all feeds and publish one snapshot; returns counts per table."""
    loaded, summary = jobs.ingest_all_feeds(Feeds.read(spark, folder), _store(spark, "ward"), as_of)
    jobs.remember_load(spark, folder, loaded, as_of)
    return summary


def ingest_all_feeds_increment(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load the catalogues and what had arrived before July 2024, then merge the rest as one delivery.

    Returns per table the accepted rows before and after the delivery, and how many it added, changed and removed.
    """
    feeds, start = Feeds.read(spark, folder), F.lit(_dt.datetime(2024, 7, 1))
    earlier = Feeds(*[feeds.table(t).where(F.col("received_at") < start) if t in schema.VERSIONED else feeds.table(t) for t in TABLES])
    stored, _ = jobs.ingest_all_feeds(earlier, _store(spark, "deliveries"), as_of)
    later = {t: feeds.table(t).where(F.col("received_at") >= start) for t in schema.VERSIONED}
    return jobs.merge_feeds(stored, later, as_of)[1]


def rejected_records(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every current record the full load rejects, with all of its failing rules.

    One row per table and key: table_name, record_key and reasons (an array
    of ``column:rule`` codes such as ``phone_number:range`` or
    ``doctor_id:unknown``), read from the stored load.
    """
    loaded = _stored(spark, folder, as_of)
    return loaded.store.read("rejected", loaded.snapshot_id)


def notice_log(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every value the load repaired, one row per record and repair, from the stored load."""
    return _stored(spark, folder, as_of).table("notices")


def run_clinical_reports(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load, then run and store the thirteen reports; rows per report."""
    return jobs.run_clinical_reports(_stored(spark, folder, as_of).ward, _store(spark, "reports"), as_of)


def close_ongoing_visits(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load, then discharge open stays registered before 2024 on 2024-01-01."""
    return jobs.close_ongoing_visits(_stored(spark, folder, as_of), _dt.date(2024, 1, 1), as_of)


def update_records(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Set salaries of doctors hired since 2010, clear low phone numbers and discharge the stays of 2024; every changed value."""
    in_2024 = F.col("registration_date").between(_dt.date(2024, 1, 1), _dt.date(2024, 12, 31))
    updates = {
        "doctors": (F.col("hire_date") >= _dt.date(2010, 1, 1), {"salary": F.lit("6000.00").cast("decimal(8,2)")}),
        "patients": (
            F.col("phone_number") < 200_000_000,
            {"phone_number": F.lit(None).cast("int"), "date_of_birth": F.lit(_dt.date(1990, 7, 7))},
        ),
        "visits": (in_2024, {"discharge_date": F.lit(_dt.date(2024, 6, 30))}),
    }
    return jobs.update_records(_stored(spark, folder, as_of), updates, as_of)


def upsert_visits_increment(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Store visits received before 2024-07-01, then merge the later rows."""
    feeds = Feeds.read(spark, folder)
    ward = accepted_ward(spark, folder, as_of)
    doctors, patients = ward.doctors, ward.patients

    def ingest(rows):
        return ing.ingest_visits(rows, doctors, patients, as_of)

    return jobs.upsert_increment(
        _store(spark, "visits_increment"), "visits", feeds.visits, _dt.datetime(2024, 7, 1), ingest
    )


def upsert_patients_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Store patients received before 2024-01-01, then merge the later rows."""
    feeds = Feeds.read(spark, folder)
    return jobs.upsert_increment(
        _store(spark, "patients_increment"), "patients", feeds.patients, _dt.datetime(2024, 1, 1), ing.ingest_patients
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in required columns of current records."""
    return checks.check_not_null(Feeds.read(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur in several feed rows, with rows and versions."""
    return checks.check_primary_keys(Feeds.read(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References to parent keys that do not exist."""
    return checks.check_foreign_keys(Feeds.read(spark, folder))


def check_national_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Mistyped national ids of patients and visits."""
    return checks.check_national_ids(Feeds.read(spark, folder))


def check_phone_range(spark: SparkSession, folder: str) -> DataFrame:
    """Phones outside the allowed range."""
    return checks.check_phone_range(Feeds.read(spark, folder))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Values wider than declared and doses beyond two digits."""
    return checks.check_widths(Feeds.read(spark, folder))


def check_all_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts per table, rule and column."""
    return checks.check_all_constraints(Feeds.read(spark, folder))


def repair_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender from the national id for every current patient."""
    return rep.repair_gender(Feeds.read(spark, folder).current("patients"))


def repair_birth_date(spark: SparkSession, folder: str) -> DataFrame:
    """Birth date from the national id for every current patient."""
    return rep.repair_birth_date(Feeds.read(spark, folder).current("patients"))


def repair_birth_date_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Birth date as the original trigger derived it."""
    return rep.repair_birth_date(Feeds.read(spark, folder).current("patients"), "legacy").select(
        "patient_id", "date_of_birth"
    )


def repair_visit_dates(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Repaired visit dates for every current visit."""
    return rep.repair_visit_dates(Feeds.read(spark, folder).current("visits"), as_of)


def repair_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors' salaries clamped into the band of their (raw) specialty."""
    feeds = Feeds.read(spark, folder)
    return rep.repair_salary(feeds.current("doctors"), feeds.current("specializations"))


# --- further reports --------------------------------------------------------


def stay_by_doctor(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Completed stays and mean stay per doctor."""
    return analytics.stay_by_doctor(accepted_ward(spark, folder, as_of))


def patient_visits_all_years(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Visits per patient and registration year."""
    return analytics.patient_visits_all_years(accepted_ward(spark, folder, as_of))


def doctor_monthly_workload(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Visits per doctor and month."""
    return analytics.doctor_monthly_workload(accepted_ward(spark, folder, as_of))


def ongoing_visits_as_of(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Stays still open on the reporting day."""
    return analytics.ongoing_visits_as_of(accepted_ward(spark, folder, as_of), as_of)


def inpatient_census_by_day(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Patients in care per day and specialty name."""
    return analytics.inpatient_census_by_day(accepted_ward(spark, folder, as_of))


def late_rows_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that arrived over 30 days after the event, per month."""
    return analytics.late_rows_by_month(Feeds.read(spark, folder))


def approx_distinct_patients_by_specialization(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Estimated distinct patients per specialty name."""
    return analytics.approx_distinct_patients_by_specialization(accepted_ward(spark, folder, as_of))


def approx_stay_quantiles_by_specialization(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Approximate median and 90th percentile stay per specialty name."""
    return analytics.approx_stay_quantiles_by_specialization(accepted_ward(spark, folder, as_of))


def active_prescriptions_as_of(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Courses running on the reporting day."""
    return analytics.active_prescriptions_as_of(accepted_ward(spark, folder, as_of), as_of)


def ambiguous_names(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Drug and specialty names shared by several ids."""
    return analytics.ambiguous_names(accepted_ward(spark, folder, as_of))


def readmissions_within_days(spark: SparkSession, folder: str, days: int = 30, as_of=AS_OF) -> DataFrame:
    """Discharges per specialty name followed by a registration of the same patient within ``days`` days."""
    return safety.readmissions_within_days(accepted_ward(spark, folder, as_of), days)


def prescription_overlaps(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Pairs of courses of the same drug name that one patient takes at the same time."""
    return safety.prescription_overlaps(accepted_ward(spark, folder, as_of))


def register_sql_functions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Make ``average_dose_for_ages`` and ``average_stay`` callable in the session's SQL queries; lists such functions."""
    return sql_functions.register(accepted_ward(spark, folder, as_of), _store(spark, "sql_functions"), as_of)


def unusual_doses(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Running courses with more than twice the average dose for patients of similar age."""
    register_sql_functions(spark, folder, as_of)
    return safety.unusual_doses(accepted_ward(spark, folder, as_of), _store(spark, "unusual_doses"), as_of)


def treatment_episodes(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Unbroken treatments of each patient with each drug name."""
    return safety.treatment_episodes(accepted_ward(spark, folder, as_of))


def visits_with_doctor_version(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each visit with the specialty and salary its doctor had on the day of registration."""
    return history.visits_with_doctor_version(accepted_ward(spark, folder, as_of), doctor_salary_history(spark, folder))


def patients_by_period(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Estimated patients per specialty name for every month, quarter and year, from stored monthly summaries."""
    store = _store(spark, "patient_sketches")
    sid = store.new_id()
    path = store.write(sid, "monthly_patients", analytics.monthly_patient_sketches(accepted_ward(spark, folder, as_of)))
    store.commit(sid, {"monthly_patients": path})
    return analytics.patients_by_period(store.read("monthly_patients", sid))


def drug_combinations(spark: SparkSession, folder: str, least: int = 20, as_of=AS_OF) -> DataFrame:
    """Sets of drug names that occur together in at least ``least`` visits."""
    return combinations.drug_combinations(accepted_ward(spark, folder, as_of), _store(spark, "drug_combinations"), least)


def duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """People registered under several patient ids."""
    return duplicates.duplicate_patients(Feeds.read(spark, folder).current("patients"))


# --- streams ----------------------------------------------------------------


def _stream_root(spark: SparkSession, folder: str, name: str, as_of=AS_OF) -> str:
    """The folder of a stream's checkpoint and tables.

    It is the same for every run over the same files, so a stopped stream goes on. Feeds that were
    delivered again, parents included, are loaded from the start, because a stream does not notice that a file
    with a known name has new content.
    """
    feed = hashlib.sha256(f"{folder.rstrip('/')} {as_of} {feeds_version(spark, folder)}".encode()).hexdigest()[:16]
    return f"{work_root(spark)}/wardbook/streams/{name}-{feed}"


def _stream_path(folder: str, table: str) -> str:
    """A pattern that only this feed matches: it may be one file or a folder of part files."""
    return f"{folder}/[{table[0]}]{table[1:]}.parquet"


def _run_stream(spark: SparkSession, folder: str, table: str, job, root: str, output: str | None = None) -> DataFrame:
    stream = read_feed_stream(spark, _stream_path(folder, table), table)
    query = job.start(stream, f"{root}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.current(output)


def ingest_visits_stream(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load the visit feed as a stream until all of it has arrived."""
    root = _stream_root(spark, folder, "visits", as_of)
    job = live.visit_stream_job(spark, accepted_ward(spark, folder, as_of), root, as_of)
    return _run_stream(spark, folder, "visits", job, root)


def ingest_prescriptions_stream(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load the prescription feed as a stream until all of it has arrived."""
    root = _stream_root(spark, folder, "prescriptions", as_of)
    job = live.prescription_stream_job(spark, accepted_ward(spark, folder, as_of), root)
    return _run_stream(spark, folder, "prescriptions", job, root)


def ingest_patients_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load the patient feed as a stream until all of it has arrived."""
    root = _stream_root(spark, folder, "patients")
    return _run_stream(spark, folder, "patients", live.patient_stream_job(spark, root), root)


def ingest_all_feeds_stream(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load four feeds as one stream until all rows have arrived; every record with its status."""
    feeds = Feeds.read(spark, folder)
    stream = DeliveryStream(spark, _stream_root(spark, folder, "all_feeds", as_of), feeds.specializations, feeds.drugs, as_of)
    query = stream.start(read_feeds_stream(spark, {t: _stream_path(folder, t) for t in schema.VERSIONED}))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.states()


def _live_report(spark: SparkSession, folder: str, report: str, as_of=AS_OF) -> DataFrame:
    root = _stream_root(spark, folder, report, as_of)
    job = live.visit_stream_job(spark, accepted_ward(spark, folder, as_of), root, as_of, (report,))
    return _run_stream(spark, folder, "visits", job, root, report)


def registrations_by_year_stream(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Yearly registration counts kept current while visits stream in."""
    return _live_report(spark, folder, "registrations_by_year", as_of)


def visits_by_specialization_stream(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Visit counts per specialty name kept current while visits stream in."""
    return _live_report(spark, folder, "visits_by_specialization", as_of)


def stay_by_specialization_stream(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean stay per specialty kept current while visits stream in."""
    return _live_report(spark, folder, "stay_by_specialization", as_of)
