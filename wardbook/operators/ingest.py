"""Validate, repair and split each feed into accepted and rejected records.

Every load job follows the same shape: take the current version of each
record, repair what the rules allow, collect every failing rule into an
array of reasons, and split on that array.  Children are checked against the
*accepted* parents only, so a table never references a rejected record.
Notices describe each value a repair changed.

All steps are narrow projections except the latest-version aggregation and
the parent-key joins, which shuffle on the key being checked (catalogue
parents are broadcast after a size check).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schema
from wardbook.config import DOSE_LIMIT, KEYS, PHONE_MAX, PHONE_MIN
from wardbook.functions.national_id import birth_date_from_id, gender_digit
from wardbook.functions.sizing import broadcast_if_small
from wardbook.operators.repairs import (
    changed,
    clamp_salary,
    repaired_birth_date,
    repaired_gender,
    visit_date_columns,
)
from wardbook.sources.feeds import current

REASONS = "_reasons"


@dataclass(frozen=True)
class Ingested:
    """Outcome of one load job.

    ``checked`` holds every current record with its stored columns, an array
    of failing rules and the repair flags; the other three are projections
    of it.
    """

    table: str
    checked: DataFrame

    @property
    def key(self) -> str:
        return KEYS[self.table]

    @property
    def accepted(self) -> DataFrame:
        cols = schema.STORED[self.table].fieldNames()
        ok = (F.size(REASONS) == 0) & F.col(self.key).isNotNull()
        return self.checked.where(ok).select(*cols)

    @property
    def rejected(self) -> DataFrame:
        bad = (F.size(REASONS) > 0) | F.col(self.key).isNull()
        reasons = F.when(
            F.col(self.key).isNull(), F.array_union(F.array(F.lit(f"{self.key}:not_null")), F.col(REASONS))
        ).otherwise(F.col(REASONS))
        return self.checked.where(bad).select(
            F.lit(self.table).alias("table_name"),
            F.col(self.key).cast("string").alias("record_key"),
            reasons.alias("reasons"),
        )

    @property
    def notices(self) -> DataFrame:
        ok = (F.size(REASONS) == 0) & F.col(self.key).isNotNull()
        acc = self.checked.where(ok)
        parts = [
            acc.where(flag).select(
                F.lit(self.table).alias("table_name"),
                F.col(self.key).cast("string").alias("record_key"),
                F.lit(code).alias("code"),
                message.alias("message"),
            )
            for code, flag, message in notice_rules(self.table)
        ]
        if not parts:
            return acc.sparkSession.createDataFrame([], schema.NOTICES)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def notice_rules(table: str) -> list:
    """(code, flag, message) of each repair that the load of ``table`` makes."""
    text = lambda c: F.col(c).cast("string")
    if table == "doctors":
        message = F.format_string("salary clamped from %s to %s", text("_salary_given"), text("salary"))
        return [("salary_clamped", changed(F.col("salary"), F.col("_salary_given")), message)]
    if table == "patients":
        gender = F.format_string("gender set to %s from the id (was %s)", F.col("gender"), F.col("_gender_given"))
        birth = F.format_string("birth date set to %s from the id (was %s)", text("date_of_birth"), text("_dob_given"))
        return [
            ("gender_set", changed(F.col("gender"), F.col("_gender_given")), gender),
            ("birth_date_set", changed(F.col("date_of_birth"), F.col("_dob_given")), birth),
        ]
    if table == "visits":
        moved = F.format_string("discharge date %s preceded registration; set to %s", text("_discharge_given"), text("discharge_date"))
        return [
            ("registration_defaulted", F.col("_defaulted"), F.format_string("missing registration date set to %s", text("registration_date"))),
            ("discharge_moved", F.col("_moved"), moved),
        ]
    return []


def reasons(*rules: tuple[Column, str]) -> Column:
    """Array of the codes whose condition is true; NULL conditions pass."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in rules]))


def not_null_rules(cols) -> list:
    return [(F.col(c).isNull(), f"{c}:not_null") for c in cols]


def width_rules(widths: dict) -> list:
    return [(F.length(c) > n, f"{c}:width") for c, n in widths.items()]


def phone_rule() -> tuple:
    return (~F.col("phone_number").between(PHONE_MIN, PHONE_MAX), "phone_number:range")


def parent_flag(child: DataFrame, parent: DataFrame, key: str, flag: str, small: bool = False) -> DataFrame:
    """Left-join a presence flag for ``key`` from the accepted parent table."""
    keys = parent.select(key, F.lit(True).alias(flag))
    if small:
        keys = broadcast_if_small(keys)
    return child.join(keys, key, "left")


def unknown_rule(key: str, flag: str) -> tuple:
    return (F.col(key).isNotNull() & F.col(flag).isNull(), f"{key}:unknown")


def ingest_specializations(raw: DataFrame) -> Ingested:
    """Accept a specialty whose id and name are present and within width.

    Values are copied unchanged; names may repeat and bands may be open or
    inverted.
    """
    cur = current(raw, "specializations")
    checked = cur.withColumn(
        REASONS,
        reasons(
            *not_null_rules(["specialization_id", "specialization_name"]),
            *width_rules({"specialization_id": 10, "specialization_name": 15}),
        ),
    )
    return Ingested("specializations", checked)


def ingest_drugs(raw: DataFrame) -> Ingested:
    """Accept a drug with a name of at most 20 characters and text in width."""
    cur = current(raw, "drugs")
    checked = cur.withColumn(
        REASONS,
        reasons(
            *not_null_rules(["drug_name"]),
            *width_rules({"drug_name": 20, "drug_description": 200, "dosage_method": 50}),
        ),
    )
    return Ingested("drugs", checked)


def ingest_doctors(raw: DataFrame, specializations: DataFrame) -> Ingested:
    """Newest version per doctor, salary clamped into the specialty band.

    A doctor is rejected for a missing required value, an unknown specialty,
    an over-long name or a phone out of range.  Gender is kept as given.
    """
    cur = current(raw, "doctors")
    bands = broadcast_if_small(
        specializations.select(
            "specialization_id",
            F.col("min_salary").alias("_lo"),
            F.col("max_salary").alias("_hi"),
            F.lit(True).alias("_has_spec"),
        )
    )
    joined = cur.join(bands, "specialization_id", "left")
    salary = clamp_salary(F.col("salary"), F.col("_lo"), F.col("_hi"))
    checked = joined.select(
        *[c for c in cur.columns if c != "salary"],
        salary.alias("salary"),
        F.col("salary").alias("_salary_given"),
        reasons(
            *not_null_rules(
                ["specialization_id", "first_name", "last_name", "gender", "date_of_birth", "hire_date"]
            ),
            unknown_rule("specialization_id", "_has_spec"),
            *width_rules({"first_name": 20, "last_name": 20}),
            phone_rule(),
        ).alias(REASONS),
    )
    return Ingested("doctors", checked)


def ingest_patients(raw: DataFrame, mode: str = "standard") -> Ingested:
    """Newest version per (padded) id, gender and birth date taken from the id.

    A patient is rejected when the id is not 11 characters, its parity
    character is not a digit or it encodes no valid date; for a missing
    name, gender or birth date; for an over-long name; or for a phone out of
    range.
    """
    cur = current(raw, "patients")
    pid = F.col("patient_id")
    gender = repaired_gender(pid, F.col("gender"))
    dob = repaired_birth_date(pid, F.col("date_of_birth"), mode)
    checked = cur.select(
        "patient_id",
        "first_name",
        "last_name",
        gender.alias("gender"),
        dob.alias("date_of_birth"),
        "phone_number",
        "received_at",
        F.col("gender").alias("_gender_given"),
        F.col("date_of_birth").alias("_dob_given"),
        reasons(
            (F.length(pid) != 11, "patient_id:length"),
            (pid.isNotNull() & gender_digit(pid).isNull(), "patient_id:gender_digit"),
            (pid.isNotNull() & birth_date_from_id(pid).isNull(), "patient_id:date"),
            *not_null_rules(["first_name", "last_name"]),
            (F.col("gender").isNull(), "gender:not_null"),
            (F.col("date_of_birth").isNull(), "date_of_birth:not_null"),
            *width_rules({"first_name": 20, "last_name": 20}),
            phone_rule(),
        ).alias(REASONS),
    )
    return Ingested("patients", checked)


def ingest_visits(raw: DataFrame, doctors: DataFrame, patients: DataFrame, as_of) -> Ingested:
    """Newest version per visit, dates repaired, unknown parents rejected."""
    cur = current(raw, "visits")
    flagged = parent_flag(cur, doctors, "doctor_id", "_has_doctor")
    flagged = parent_flag(flagged, patients, "patient_id", "_has_patient")
    dates = visit_date_columns(as_of)
    checked = flagged.select(
        "visit_id",
        "doctor_id",
        "patient_id",
        dates["registration_date"].alias("registration_date"),
        dates["discharge_date"].alias("discharge_date"),
        "received_at",
        dates["registration_defaulted"].alias("_defaulted"),
        dates["discharge_moved"].alias("_moved"),
        F.col("discharge_date").alias("_discharge_given"),
        reasons(
            *not_null_rules(["doctor_id", "patient_id"]),
            unknown_rule("doctor_id", "_has_doctor"),
            unknown_rule("patient_id", "_has_patient"),
        ).alias(REASONS),
    )
    return Ingested("visits", checked)


def ingest_prescriptions(raw: DataFrame, drugs: DataFrame, visits: DataFrame) -> Ingested:
    """Newest version per prescription; unknown drugs or visits and doses
    outside two digits are rejected.  No value is repaired."""
    cur = current(raw, "prescriptions")
    flagged = parent_flag(cur, drugs, "drug_id", "_has_drug", small=True)
    flagged = parent_flag(flagged, visits, "visit_id", "_has_visit")
    checked = flagged.select(
        *cur.columns,
        reasons(
            *not_null_rules(["drug_id", "visit_id"]),
            unknown_rule("drug_id", "_has_drug"),
            unknown_rule("visit_id", "_has_visit"),
            (F.abs(F.col("daily_amount")) > DOSE_LIMIT, "daily_amount:range"),
        ).alias(REASONS),
    )
    return Ingested("prescriptions", checked)


# Values that the checked records keep as they were received, because a repair may change them ...
RECEIVED = {
    "doctors": {"salary": "_salary_given"},
    "patients": {"gender": "_gender_given", "date_of_birth": "_dob_given"},
    "visits": {"registration_date": "IF(_defaulted, NULL, registration_date)", "discharge_date": "_discharge_given"},
}
# ... and the same columns for a row that no repair has changed.
UNREPAIRED = {
    "doctors": {"_salary_given": "salary"},
    "patients": {"_gender_given": "gender", "_dob_given": "date_of_birth"},
    "visits": {"_defaulted": "false", "_moved": "false", "_discharge_given": "discharge_date"},
}

# Types of those columns.
MORE_COLUMNS = {
    "doctors": "_salary_given decimal(8,2)",
    "patients": "_gender_given string, _dob_given date",
    "visits": "_defaulted boolean, _moved boolean, _discharge_given date",
}


def checked_schema(table: str) -> T.StructType:
    """Columns of a table's checked records: those of its feed, the ones above and the failing rules."""
    more = T.StructType.fromDDL(MORE_COLUMNS[table]).fields if table in MORE_COLUMNS else []
    return T.StructType([*schema.FEED[table].fields, *more, T.StructField(REASONS, T.ArrayType(T.StringType()))])


def as_received(checked: DataFrame, table: str) -> DataFrame:
    """Checked records in their feed's layout again, without the repairs, so that they can be checked anew."""
    given = RECEIVED.get(table, {})
    return checked.select(*[F.expr(given.get(c, c)).alias(c) for c in schema.FEED[table].fieldNames()])


def as_checked(rows: DataFrame, table: str) -> DataFrame:
    """Accepted rows, with ``received_at`` if the feed has it, in the layout of checked records."""
    more = {c: F.expr(e) for c, e in UNREPAIRED.get(table, {}).items()}
    return rows.withColumns(more | {REASONS: F.array().cast("array<string>")})
