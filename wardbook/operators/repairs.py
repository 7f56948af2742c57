"""Value repairs applied to whole tables of current record versions.

Each repair rewrites one or two columns from the record itself (or from a
small catalogue joined to it) and keeps the given value beside the result,
so a caller can see what changed.  A NULL given value is never repaired: it
is left for the checks to reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import as_of_col
from wardbook.functions.national_id import (
    birth_date_from_id,
    birth_date_from_id_legacy,
    gender_from_id,
)
from wardbook.functions.sizing import broadcast_if_small


def changed(new: Column, old: Column) -> Column:
    """True when the values differ, NULL counting as equal to NULL."""
    return ~new.eqNullSafe(old)


def repaired_gender(pid: Column, given: Column) -> Column:
    """Gender from the id's parity digit; a NULL given gender stays NULL."""
    return F.when(given.isNotNull(), F.coalesce(gender_from_id(pid), given))


def repaired_birth_date(pid: Column, given: Column, mode: str = "standard") -> Column:
    """Birth date from the id; a NULL given date stays NULL.

    ``mode="standard"`` reads the century from the month field;
    ``mode="legacy"`` reproduces the original trigger (two-digit year in the
    2000s).  An id without a valid date yields NULL.
    """
    derive = {"standard": birth_date_from_id, "legacy": birth_date_from_id_legacy}[mode]
    return F.when(given.isNotNull(), derive(pid))


def repair_gender(patients: DataFrame) -> DataFrame:
    """patient_id, gender_given, gender, changed for every patient row."""
    pid, given = F.col("patient_id"), F.col("gender")
    gender = F.when(given.isNotNull(), gender_from_id(pid))
    return patients.select(
        "patient_id",
        given.alias("gender_given"),
        gender.alias("gender"),
        changed(gender, given).alias("changed"),
    )


def repair_birth_date(patients: DataFrame, mode: str = "standard") -> DataFrame:
    """patient_id, date_of_birth_given, date_of_birth, changed per patient."""
    pid, given = F.col("patient_id"), F.col("date_of_birth")
    dob = repaired_birth_date(pid, given, mode)
    return patients.select(
        "patient_id",
        given.alias("date_of_birth_given"),
        dob.alias("date_of_birth"),
        changed(dob, given).alias("changed"),
    )


def visit_date_columns(as_of) -> dict[str, Column]:
    """Repaired registration and discharge dates plus what was done.

    A missing registration becomes ``as_of`` and the discharge is left as
    given, even if earlier; otherwise a discharge before the registration is
    moved up to it.  Both rules read the original values only.
    """
    reg, dis = F.col("registration_date"), F.col("discharge_date")
    defaulted = reg.isNull()
    moved = reg.isNotNull() & (dis < reg)
    return {
        "registration_date": F.coalesce(reg, as_of_col(as_of)),
        "discharge_date": F.when(moved, reg).otherwise(dis),
        "registration_defaulted": defaulted,
        "discharge_moved": F.coalesce(moved, F.lit(False)),
    }


def repair_visit_dates(visits: DataFrame, as_of) -> DataFrame:
    """visit_id, repaired dates and the two repair flags per visit."""
    cols = visit_date_columns(as_of)
    return visits.select("visit_id", *[c.alias(n) for n, c in cols.items()])


def clamp_salary(salary: Column, lo: Column, hi: Column) -> Column:
    """Clamp into [lo, hi], testing the maximum first.

    NULL salary stays NULL and a NULL bound does not limit.  ``least`` and
    ``greatest`` are not used because they skip NULLs.
    """
    return F.when(salary > hi, hi).when(salary < lo, lo).otherwise(salary)


def repair_salary(doctors: DataFrame, specializations: DataFrame) -> DataFrame:
    """doctor_id, salary_given, salary, changed for doctors of a known specialty."""
    bands = broadcast_if_small(
        specializations.select("specialization_id", "min_salary", "max_salary")
    )
    joined = doctors.join(bands, "specialization_id", "inner")
    salary = clamp_salary(F.col("salary"), F.col("min_salary"), F.col("max_salary"))
    return joined.select(
        "doctor_id",
        F.col("salary").alias("salary_given"),
        salary.alias("salary"),
        changed(salary, F.col("salary")).alias("changed"),
    )
