"""Patient histories for a table of requested patient ids.

The original procedure printed one patient's header and then one line per
prescription.  Here a batch of requests is answered with three joins: the
header from patients, the lines from visits, prescriptions, drugs and the
doctor's specialty.  Text is built with JVM-side string functions, and a
printable listing is ordered by sort keys rather than numbered, so no group
of lines ever has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.national_id import pad_patient_id
from wardbook.operators.reports import doctor_specialty
from wardbook.plans.ward import Ward


def _padded(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", pad_patient_id(F.col("patient_id")).alias("patient_id"))


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def history_line() -> F.Column:
    """A readable sentence for one prescription of one stay."""
    stay = F.when(
        F.col("is_ongoing"),
        F.concat(F.lit("Stay since "), _text(F.col("registration_date")), F.lit(", still admitted,")),
    ).otherwise(
        F.concat(
            F.lit("Stay from "),
            _text(F.col("registration_date")),
            F.lit(" to "),
            _text(F.col("discharge_date")),
            F.lit(","),
        )
    )
    return F.concat(
        stay,
        F.lit(" under "),
        _text(F.col("specialization_name")),
        F.lit(": prescribed "),
        _text(F.col("drug_name")),
        F.lit(", daily dose "),
        F.coalesce(F.col("daily_amount").cast("string"), F.lit("unknown")),
        F.lit(", from "),
        F.coalesce(F.col("start_date").cast("string"), F.lit("an unknown date")),
        F.lit(" to "),
        F.coalesce(F.col("end_date").cast("string"), F.lit("an unknown date")),
        F.lit("."),
    )


def patient_history(ward: Ward, requests: DataFrame) -> DataFrame:
    """One row per request and prescription of an accepted visit of the patient.

    Visits without prescriptions and unknown patients give no rows; a
    repeated request gets its own copy of the lines.  Ordered by patient,
    registration date, visit and prescription.
    """
    req = _padded(requests).where(F.col("patient_id").isNotNull())
    visits = ward.visits.join(req.select("patient_id").distinct(), "patient_id", "left_semi")
    drugs = ward.small("drugs", ward.drugs.select("drug_id", "drug_name"))
    lines = (
        visits.join(doctor_specialty(ward).select("doctor_id", "specialization_name"), "doctor_id")
        .join(
            ward.prescriptions.select(
                "prescription_id", "visit_id", "drug_id", "daily_amount", "start_date", "end_date"
            ),
            "visit_id",
        )
        .join(drugs, "drug_id")
        .withColumn("is_ongoing", F.col("discharge_date").isNull())
    )
    out = req.join(lines, "patient_id").select(
        "request_id",
        "patient_id",
        "visit_id",
        "registration_date",
        "discharge_date",
        "is_ongoing",
        "specialization_name",
        "prescription_id",
        "drug_name",
        "daily_amount",
        "start_date",
        "end_date",
        history_line().alias("line"),
    )
    return out.orderBy("patient_id", "registration_date", "visit_id", "prescription_id", "request_id")


def patient_summary(ward: Ward, requests: DataFrame) -> DataFrame:
    """History header per request: name, birth date, gender text, phone, status.

    ``unknown_patient`` when no accepted patient has the (padded) id,
    ``no_history`` when the patient has no history line, otherwise ``ok``.
    """
    req = _padded(requests)
    p = ward.patients.withColumn("_known", F.lit(True))
    has_lines = patient_history_keys(ward, req)
    out = req.join(p, "patient_id", "left").join(has_lines, "patient_id", "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown_patient")
        .when(F.col("_has_lines").isNull(), "no_history")
        .otherwise("ok")
    )
    return out.select(
        "request_id",
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        F.when(F.col("_known").isNull(), F.lit(None).cast("string"))
        .when(F.col("gender") == "F", "Female")
        .otherwise("Male")
        .alias("gender_text"),
        "phone_number",
        status.alias("status"),
    )


def patient_history_keys(ward: Ward, padded_requests: DataFrame) -> DataFrame:
    """Requested patient ids that have at least one history line.

    Accepted tables are referentially whole (every visit has an accepted
    doctor and specialty, every prescription an accepted drug), so a visit
    with a prescription is enough.
    """
    ids = padded_requests.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    visits = ward.visits.select("visit_id", "patient_id").join(ids, "patient_id", "left_semi")
    return (
        visits.join(ward.prescriptions.select("visit_id"), "visit_id", "left_semi")
        .select("patient_id")
        .distinct()
        .withColumn("_has_lines", F.lit(True))
    )


def show_patient_history(ward: Ward, requests: DataFrame) -> DataFrame:
    """Printable history per request: four header lines, then one line per
    prescription, or a failure message.

    Columns: request_id, section (1 header, 2 history, 3 message), and the
    sort keys ``position``, ``registration_date``, ``visit_id``,
    ``prescription_id`` followed by ``line``.  Rows come back in print order.
    """
    summary = patient_summary(ward, requests)
    known = summary.where(F.col("status") != "unknown_patient")
    header_lines = F.array(
        F.concat(F.lit("Name  "), _text(F.col("first_name")), F.lit(" "), _text(F.col("last_name"))),
        F.concat(F.lit("Born  "), _text(F.col("date_of_birth"))),
        F.concat(F.lit("Sex   "), _text(F.col("gender_text"))),
        F.concat(F.lit("Phone "), F.coalesce(F.col("phone_number").cast("string"), F.lit("none"))),
    )
    headers = known.select("request_id", F.posexplode(header_lines).alias("position", "line")).select(
        "request_id",
        F.lit(1).alias("section"),
        "position",
        F.lit(None).cast("date").alias("registration_date"),
        F.lit(None).cast("bigint").alias("visit_id"),
        F.lit(None).cast("bigint").alias("prescription_id"),
        "line",
    )
    hist = patient_history(ward, requests).select(
        "request_id",
        F.lit(2).alias("section"),
        F.lit(0).alias("position"),
        "registration_date",
        "visit_id",
        "prescription_id",
        "line",
    )
    messages = summary.where(F.col("status") != "ok").select(
        "request_id",
        F.lit(3).alias("section"),
        F.lit(0).alias("position"),
        F.lit(None).cast("date").alias("registration_date"),
        F.lit(None).cast("bigint").alias("visit_id"),
        F.lit(None).cast("bigint").alias("prescription_id"),
        F.when(F.col("status") == "unknown_patient", F.lit("This id is not registered."))
        .otherwise(F.lit("No prescriptions on record."))
        .alias("line"),
    )
    return (
        headers.unionByName(hist)
        .unionByName(messages)
        .orderBy("request_id", "section", "position", "registration_date", "visit_id", "prescription_id")
    )


def visits_with_doctor_version(ward: Ward, versions: DataFrame, spread: int = 16) -> DataFrame:
    """Each visit with the specialty and salary its doctor had on the day of registration.

    ``versions`` are those of :func:`wardbook.operators.payroll.doctor_salary_history`.  A doctor's
    versions, a few each year, are kept in one row, from which a visit takes the latest that had been
    received by its registration day; so the join never multiplies visits.  That row is copied ``spread`` times, which
    splits the visits of a busy doctor over as many tasks.  A visit before the first version keeps NULLs.
    """
    names = ward.small("specializations", ward.specializations.select("specialization_id", "specialization_name"))
    named = versions.join(names, "specialization_id", "left")
    version = F.struct(F.col("received_at").alias("version_received_at"), "specialization_id", "specialization_name", "salary")
    part = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    known = named.groupBy("doctor_id").agg(F.collect_list(version).alias("_versions")).withColumn("_part", part)
    visits = ward.visits.select("visit_id", "doctor_id", "registration_date")
    visits = visits.withColumn("_part", F.pmod(F.xxhash64("visit_id"), F.lit(spread)).cast("int"))
    valid = F.filter("_versions", lambda v: F.to_date(v["version_received_at"]) <= F.col("registration_date"))
    found = visits.join(known, ["doctor_id", "_part"], "left").withColumn("_version", F.array_max(valid))
    columns = ("version_received_at", "specialization_id", "specialization_name", "salary")
    return found.select("visit_id", "doctor_id", "registration_date", *[F.col(f"_version.{c}").alias(c) for c in columns])
