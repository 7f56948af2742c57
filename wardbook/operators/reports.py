"""The ward's thirteen standing reports over the accepted tables.

Literal arguments of the original reports (a year, a drug, a doctor's name)
are parameters here.  Joins follow the foreign keys; catalogues of
specialties and drugs are broadcast after a size check, the fact tables
shuffle on their join keys and aggregate partially before any shuffle.
Sorting happens once, at the end, where the report defines an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.config import AS_OF
from wardbook.functions.dates import age_years, days_between, year_range
from wardbook.plans.ward import Ward


def doctor_specialty(ward: Ward) -> DataFrame:
    """doctor_id with its specialty id and name."""
    specs = ward.small("specializations", ward.specializations.select("specialization_id", "specialization_name"))
    return ward.doctors.select("doctor_id", "specialization_id").join(specs, "specialization_id")


def visits_with_specialty(ward: Ward) -> DataFrame:
    """Accepted visits with the specialty name of the visit's doctor."""
    return ward.visits.join(doctor_specialty(ward).drop("specialization_id"), "doctor_id")


def stay_days():
    return days_between(F.col("discharge_date"), F.col("registration_date"))


def doctors_below_average_load(ward: Ward) -> DataFrame:
    """Doctors with fewer visits than the mean over doctors who have visits."""
    counts = ward.visits.groupBy("doctor_id").agg(F.count("*").alias("visits_number"))
    mean = counts.select(F.avg("visits_number")).scalar()
    below = counts.where(F.col("visits_number") < mean)
    names = ward.doctors.select("doctor_id", "last_name")
    return (
        below.join(names, "doctor_id")
        .join(doctor_specialty(ward).drop("specialization_id"), "doctor_id")
        .select("doctor_id", "last_name", "specialization_name", "visits_number")
    )


def patient_visits_in_year(ward: Ward, year: int = 2019) -> DataFrame:
    """Visits per patient registered in ``year``; patients without any are absent."""
    return (
        ward.visits.where(year_range(F.col("registration_date"), year))
        .groupBy("patient_id")
        .agg(F.count("*").alias("totalnumber"))
    )


def prescription_totals(ward: Ward) -> DataFrame:
    """(end - start) days times the daily amount, for courses with both dates."""
    rx = ward.prescriptions.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    drugs = ward.small("drugs", ward.drugs.select("drug_id", "drug_name"))
    # Names are attached to visits first, so prescriptions shuffle once.
    visit_names = ward.visits.select("visit_id", "patient_id").join(
        ward.patients.select("patient_id", "last_name"), "patient_id"
    )
    total = (days_between(F.col("end_date"), F.col("start_date")).cast("bigint") * F.col("daily_amount")).cast(
        "bigint"
    )
    return (
        rx.join(drugs, "drug_id")
        .join(visit_names.select("visit_id", "last_name"), "visit_id")
        .select("prescription_id", "last_name", "drug_name", total.alias("total_amount"))
    )


def dose_by_doctor_gender(ward: Ward, drug_name: str = "Celvoxin") -> DataFrame:
    """Mean daily dose of the named drug(s) by the prescribing doctor's gender."""
    wanted = ward.small("drugs", ward.drugs.where(F.col("drug_name") == drug_name).select("drug_id"))
    rx = ward.prescriptions.join(wanted, "drug_id", "left_semi").select("visit_id", "daily_amount")
    return (
        rx.join(ward.visits.select("visit_id", "doctor_id"), "visit_id")
        .join(ward.doctors.select("doctor_id", "gender"), "doctor_id")
        .groupBy("gender")
        .agg(F.avg("daily_amount").alias("average_amount"))
    )


def doctors_below_hiring_age(ward: Ward, as_of=AS_OF) -> DataFrame:
    """Doctors whose age (1 decimal) is below the mean age at hire (whole years)."""
    d = ward.doctors
    age = F.round(age_years(as_of, F.col("date_of_birth")), 1)
    hire_age = days_between(F.col("hire_date"), F.col("date_of_birth")) / F.lit(365.242199)
    threshold = d.select(F.round(F.avg(hire_age), 0)).scalar()
    return d.select("doctor_id", "first_name", "last_name", age.alias("age"), "salary").where(
        F.col("age") < threshold
    )


def patient_specializations(ward: Ward) -> DataFrame:
    """Every visit's patient with the specialty seen, by name (last name descending)."""
    p = ward.patients.select("patient_id", "first_name", "last_name", "phone_number")
    return (
        visits_with_specialty(ward)
        .select("visit_id", "patient_id", "specialization_name")
        .join(p, "patient_id")
        .select("visit_id", "patient_id", "first_name", "last_name", "phone_number", "specialization_name")
        .orderBy(
            F.col("last_name").desc(),
            F.col("first_name").asc(),
            F.col("specialization_name").asc(),
            F.col("visit_id").asc(),
        )
    )


def visits_by_specialization(ward: Ward) -> DataFrame:
    """Visits per specialty name; names without visits are absent."""
    return stay_summary(ward).select("specialization_name", F.col("visits").alias("visits_number")).orderBy("specialization_name")


def salary_statistics(ward: Ward) -> DataFrame:
    """Max, min, sum and mean of doctors' salaries per specialty name."""
    specs = ward.small("specializations", ward.specializations.select("specialization_id", "specialization_name"))
    return (
        ward.doctors.select("specialization_id", "salary")
        .join(specs, "specialization_id")
        .groupBy("specialization_name")
        .agg(
            F.max("salary").alias("max_salary"),
            F.min("salary").alias("min_salary"),
            F.sum("salary").alias("salaries_sum"),
            (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary"),
        )
        .orderBy("specialization_name")
    )


def busiest_weekdays(visits: DataFrame, ties: str = "error") -> DataFrame:
    """Weekday numbers (1 = Sunday) with the most registrations.

    With ``ties="error"`` a tie for the top count fails the job at run time;
    with ``ties="all"`` every tied weekday is returned.
    """
    by_day = visits.groupBy(F.dayofweek("registration_date").alias("weekday")).agg(F.count("*").alias("n"))
    top = by_day.select(F.max("n")).scalar()
    best = by_day.where(F.col("n") == top)
    if ties == "all":
        return best.select("weekday")
    if ties != "error":
        raise ValueError(f"ties must be 'error' or 'all', not {ties!r}")
    summary = best.agg(F.count("*").alias("k"), F.min("weekday").alias("weekday"))
    checked = summary.select(
        F.when(F.col("k") > 1, F.raise_error(F.lit("several weekdays share the highest registration count")))
        .otherwise(F.col("weekday"))
        .alias("weekday")
    )
    return checked


def busiest_weekday_patients(ward: Ward, ties: str = "error") -> DataFrame:
    """Patients of every visit registered on the busiest weekday."""
    days = busiest_weekdays(ward.visits, ties)
    v = ward.visits.withColumn("weekday", F.dayofweek("registration_date"))
    # At most seven weekdays, so the broadcast side is bounded by construction.
    chosen = v.join(F.broadcast(days), "weekday", "left_semi")
    p = ward.patients.select("patient_id", "first_name", "last_name", "gender")
    return (
        chosen.select("visit_id", "patient_id")
        .join(p, "patient_id")
        .select("visit_id", "patient_id", "first_name", "last_name", "gender")
        .orderBy("last_name", "first_name", "visit_id")
    )


def doctors_hired_after(ward: Ward, first_name: str = "Odessa", last_name: str = "Varnholt") -> DataFrame:
    """Doctors hired strictly after the one doctor with that exact name.

    No such doctor gives no rows; two or more fail the job (a scalar
    subquery may return one row only).
    """
    d = ward.doctors
    anchor = (
        d.where((F.col("first_name") == first_name) & (F.col("last_name") == last_name))
        .select("hire_date")
        .scalar()
    )
    return (
        d.where(F.col("hire_date") > anchor)
        .select("doctor_id", "first_name", "last_name", "hire_date")
        .orderBy("last_name", "first_name", "hire_date", "doctor_id")
    )


def registrations_by_year(ward: Ward) -> DataFrame:
    """Visits (not distinct patients) per registration year."""
    return (
        ward.visits.groupBy(F.year("registration_date").alias("year"))
        .agg(F.count("*").alias("no_of_patients"))
        .orderBy("year")
    )


def stay_summary(ward: Ward) -> DataFrame:
    """Per specialty name with visits: visits, stays with both dates, and the stays' unrounded mean length.

    Visits are summed per doctor before names are joined, so only one row per
    doctor is shuffled, however many visits a doctor has.
    """
    both = F.col("registration_date").isNotNull() & F.col("discharge_date").isNotNull()
    per_doctor = ward.visits.groupBy("doctor_id").agg(
        F.count("*").alias("visits"),
        F.count_if(both).alias("stays"),
        F.sum(F.when(both, stay_days())).alias("days"),
    )
    return (
        per_doctor.join(doctor_specialty(ward).drop("specialization_id"), "doctor_id")
        .groupBy("specialization_name")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("stays").alias("stays"),
            (F.sum("days").cast("double") / F.sum("stays")).alias("mean_stay"),
        )
    )


def stay_by_specialization(ward: Ward) -> DataFrame:
    """Mean stay for every specialty row (names pooled), 0 without data."""
    stays = stay_summary(ward).select("specialization_name", F.col("mean_stay").alias("average_stay"))
    return (
        ward.specializations.select("specialization_id", "specialization_name")
        .join(stays, "specialization_name", "left")
        .select(
            "specialization_id",
            "specialization_name",
            F.coalesce(F.col("average_stay"), F.lit(0.0)).alias("average_stay"),
        )
        .orderBy("specialization_name", "specialization_id")
    )


