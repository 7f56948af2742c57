"""Stream jobs for the visit, prescription and patient feeds, and live reports.

Parents come from a stored load (:class:`~wardbook.plans.ward.Ward` read
from files), so every micro-batch validates against stored accepted parents
instead of re-deriving them from the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.config import AS_OF
from wardbook.functions.dates import days_between
from wardbook.operators import ingest as ing
from wardbook.operators.reports import doctor_specialty
from wardbook.plans.ward import Ward
from wardbook.streaming.feeds import FeedStreamJob, LiveAggregate


def _both_dates():
    return F.col("registration_date").isNotNull() & F.col("discharge_date").isNotNull()


def registrations_by_year_live() -> LiveAggregate:
    """Accepted visits per registration year."""
    return LiveAggregate(
        name="registrations_by_year",
        groups=["year"],
        measures={},
        prepare=lambda rows: rows.withColumn("year", F.year("registration_date")),
        finish=lambda agg: agg.select("year", F.col("_count").alias("no_of_patients")).orderBy("year"),
    )


def visits_by_specialization_live(names: DataFrame) -> LiveAggregate:
    """Accepted visits per specialty name; ``names`` maps doctor_id to it."""
    return LiveAggregate(
        name="visits_by_specialization",
        groups=["specialization_name"],
        measures={},
        prepare=lambda rows: rows.join(names, "doctor_id"),
        finish=lambda agg: agg.select("specialization_name", F.col("_count").alias("visits_number")).orderBy(
            "specialization_name"
        ),
    )


def stay_by_specialization_live(names: DataFrame, specializations: DataFrame) -> LiveAggregate:
    """Mean stay per specialty row, from live stay counts and sums per name."""

    def finish(agg: DataFrame) -> DataFrame:
        per_name = agg.where(F.col("stays") > 0).select(
            "specialization_name", (F.col("stay_sum").cast("double") / F.col("stays")).alias("average_stay")
        )
        return (
            specializations.select("specialization_id", "specialization_name")
            .join(per_name, "specialization_name", "left")
            .select(
                "specialization_id",
                "specialization_name",
                F.coalesce(F.col("average_stay"), F.lit(0.0)).alias("average_stay"),
            )
            .orderBy("specialization_name", "specialization_id")
        )

    return LiveAggregate(
        name="stay_by_specialization",
        groups=["specialization_name"],
        measures={
            "stays": F.when(_both_dates(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
            "stay_sum": F.when(_both_dates(), days_between(F.col("discharge_date"), F.col("registration_date")))
            .otherwise(F.lit(0))
            .cast("bigint"),
        },
        prepare=lambda rows: rows.join(names, "doctor_id"),
        finish=finish,
    )


def visit_stream_job(
    spark: SparkSession, ward: Ward, root: str, as_of=AS_OF, reports: tuple = ()
) -> FeedStreamJob:
    """Visits stream checked against the stored accepted doctors and patients.

    ``reports`` picks live aggregates by name: ``registrations_by_year``,
    ``visits_by_specialization``, ``stay_by_specialization``.
    """
    doctors, patients, specs = ward.doctors, ward.patients, ward.specializations
    aggregates = []
    if reports:
        # One row per accepted doctor: bounded by the doctor table, which is
        # broadcast to the micro-batches only through the planner's size check.
        names = doctor_specialty(ward).select("doctor_id", "specialization_name")
        makers = {
            "registrations_by_year": registrations_by_year_live,
            "visits_by_specialization": lambda: visits_by_specialization_live(names),
            "stay_by_specialization": lambda: stay_by_specialization_live(names, specs),
        }
        aggregates = [makers[r]() for r in reports]

    def validate(rows):
        return ing.ingest_visits(rows, doctors, patients, as_of)

    return FeedStreamJob(spark, "visits", root, validate, tuple(aggregates))


def prescription_stream_job(spark: SparkSession, ward: Ward, root: str) -> FeedStreamJob:
    """Prescriptions stream checked against the stored accepted drugs and visits."""
    drugs, visits = ward.drugs, ward.visits

    def validate(rows):
        return ing.ingest_prescriptions(rows, drugs, visits)

    return FeedStreamJob(spark, "prescriptions", root, validate)


def patient_stream_job(spark: SparkSession, root: str) -> FeedStreamJob:
    """Patients stream; patients have no parents."""
    return FeedStreamJob(spark, "patients", root, ing.ingest_patients)
