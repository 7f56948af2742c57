"""Patient-safety reports: early readmissions, overlapping drug courses, unusual doses and treatment episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook.config import AS_OF
from wardbook.functions.dates import age_years, days_between
from wardbook.operators.analytics import active_prescriptions_as_of
from wardbook.operators.metrics import AGE_MAX, AGE_MIN
from wardbook.plans.ward import Ward
from wardbook.sources.snapshots import SnapshotStore

# Courses are matched within periods of this many days, so that one patient's
# courses of a drug are compared only with those of the same time.
PERIOD_DAYS = 30


def readmissions_within_days(ward: Ward, days: int = 30) -> DataFrame:
    """Discharges per specialty name that the patient's next registration followed within ``days`` days.

    A registration on the day of discharge does not count, nor does the
    discharged visit's own one (a defaulted registration can be later than
    its discharge).  Visits are counted per patient and day first, so the
    window sorts a patient's days, not visits.
    """
    own = F.coalesce(days_between(F.col("registration_date"), F.col("discharge_date")).between(1, days), F.lit(False))
    left = (
        ward.visits.where(F.col("discharge_date").isNotNull())
        .groupBy("patient_id", "doctor_id", F.unix_date("discharge_date").alias("day"), own.cast("int").alias("own"))
        .agg(F.count("*").alias("discharges"))
    )
    came = ward.visits.groupBy("patient_id", F.unix_date("registration_date").alias("day")).agg(
        F.count("*").alias("registrations")
    )
    soon = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    judged = (
        left.unionByName(came, allowMissingColumns=True)
        .withColumn("back", F.coalesce(F.sum("registrations").over(soon), F.lit(0)) > F.col("own"))
        .where(F.col("discharges").isNotNull())
    )
    names = ward.small("specializations", ward.specializations.select("specialization_id", "specialization_name"))
    doctors = ward.doctors.select("doctor_id", "specialization_id").join(names, "specialization_id")
    counted = (
        judged.join(doctors, "doctor_id")
        .groupBy("specialization_name")
        .agg(
            F.sum("discharges").alias("discharges"),
            F.sum(F.when(F.col("back"), F.col("discharges")).otherwise(0)).alias("readmissions"),
            F.count_distinct(F.when(F.col("back"), F.col("patient_id"))).alias("patients"),
        )
    )
    return counted.withColumn("readmission_rate", F.col("readmissions") / F.col("discharges"))


def dated_courses(ward: Ward) -> DataFrame:
    """Courses that last at least a day, with their patient and drug name."""
    return (
        ward.prescriptions.where(F.col("end_date") > F.col("start_date"))
        .join(ward.visits.select("visit_id", "patient_id"), "visit_id")
        .join(ward.small("drugs", ward.drugs.select("drug_id", "drug_name")), "drug_id")
        .select("patient_id", "drug_name", "prescription_id", "start_date", "end_date")
    )


def prescription_overlaps(ward: Ward) -> DataFrame:
    """Pairs of courses of one drug name that a patient takes on the same days.

    A course runs from its start up to, but not including, its end; one
    without both dates or without a day in between is left out.  Each course
    is listed under every period it touches and met there by the courses
    that begin in that period, so each pair is found once.
    """
    day = lambda name: F.unix_date(F.col(name))
    period = lambda d: F.floor(d / PERIOD_DAYS)
    courses = dated_courses(ward)
    running = courses.withColumn("period", F.explode(F.sequence(period(day("start_date")), period(day("end_date") - 1))))
    begun = courses.select(
        "patient_id",
        "drug_name",
        period(day("start_date")).alias("period"),
        F.col("prescription_id").alias("later_id"),
        F.col("start_date").alias("overlap_start"),
        F.col("end_date").alias("later_end"),
    )
    first = F.struct("start_date", "prescription_id") < F.struct("overlap_start", "later_id")
    pairs = running.join(begun, ["patient_id", "drug_name", "period"]).where(first & (F.col("overlap_start") < F.col("end_date")))
    overlap_end = F.least("end_date", "later_end")
    return pairs.select(
        "patient_id",
        "drug_name",
        F.least("prescription_id", "later_id").alias("prescription_id"),
        F.greatest("prescription_id", "later_id").alias("other_prescription_id"),
        "overlap_start",
        overlap_end.alias("overlap_end"),
        days_between(overlap_end, F.col("overlap_start")).alias("overlap_days"),
    )


def unusual_doses(ward: Ward, store: SnapshotStore, as_of=AS_OF, span: int = 5, factor: int = 2) -> DataFrame:
    """Running courses with a daily dose of more than ``factor`` times the average for patients of similar age.

    Similar means at most ``span`` years younger or older.  Averages come from the SQL function
    ``average_dose_for_ages`` (see :mod:`wardbook.plans.sql_functions`), which must be registered.  It is asked once for each
    drug name and age that occurs, so its work does not grow with the courses.  Courses without an average are left out.
    """
    active = active_prescriptions_as_of(ward, as_of).where("daily_amount IS NOT NULL").select("prescription_id", "patient_id", "drug_name", "daily_amount")
    age = F.floor(age_years(as_of, F.col("date_of_birth"))).cast("int")
    sid = store.new_id()

    def written(name: str, df: DataFrame) -> DataFrame:
        return store.spark.read.parquet(store.write(sid, name, df))

    courses = written("dose_courses", active.join(ward.patients.select("patient_id", age.alias("age")), "patient_id"))
    bounds = f"drug_name, CAST(greatest(age - {span}, {AGE_MIN}) AS DOUBLE), CAST(least(age + {span}, {AGE_MAX}) AS DOUBLE)"
    # Stored before the averages are asked for, because Spark would else join every course with all totals of its drug.
    averages = written("dose_ages", courses.select("drug_name", "age").distinct()).selectExpr(
        "drug_name", "age", f"average_dose_for_ages({bounds}) AS average_dose", f"dose_status_for_ages({bounds}) AS status")
    found = courses.join(averages.where("status = 'ok'").drop("status"), ["drug_name", "age"])
    return found.where(F.col("daily_amount") > factor * F.col("average_dose")).select("prescription_id", "patient_id", "drug_name", "age", "daily_amount", "average_dose")


def treatment_episodes(ward: Ward) -> DataFrame:
    """How long each patient took a drug without a break: courses that overlap or touch, merged.

    Courses that begin on the same day are combined first, so at most one row per day of a patient and
    drug is put in order.  An episode begins where a course starts after all earlier ones have ended.
    """
    starts = dated_courses(ward).groupBy("patient_id", "drug_name", "start_date").agg(F.max("end_date").alias("end_date"), F.count("*").alias("courses"))
    in_order = Window.partitionBy("patient_id", "drug_name").orderBy("start_date")
    last_end = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(last_end.isNull() | (F.col("start_date") > last_end), 1).otherwise(0)
    numbered = starts.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = numbered.groupBy("patient_id", "drug_name", "_episode").agg(
        F.min("start_date").alias("episode_start"), F.max("end_date").alias("episode_end"), F.sum("courses").alias("courses")
    )
    return episodes.drop("_episode").withColumn("days", days_between(F.col("episode_end"), F.col("episode_start")))
