"""The ward's averages as functions that any SQL query can call, with columns as arguments.

``register`` stores the totals that the functions read and creates them for the session:

``average_dose_for_ages(drug_name, min_age, max_age)``, ``average_stay(specialization_name)``
    the average, 0 where there is none
``dose_status_for_ages(...)``, ``stay_status(...)``
    ``ok``, or why there is none

They are Spark's own SQL functions, so a query that calls one over a table is planned as a join with
the totals, not as a call per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.config import AS_OF
from wardbook.operators import metrics
from wardbook.plans.ward import Ward
from wardbook.sources.snapshots import SnapshotStore

RANGE = "drug_name STRING, min_age DOUBLE, max_age DOUBLE"
READ = f"ARRAY<{metrics.TOTALS}>"

# Name and parameters, type and body of each function, in the order in which they build on each other.
FUNCTIONS = (
    ("ward_dose_totals(drug STRING)", metrics.DOSE_TOTALS, "(SELECT any_value(totals) FROM ward_dose_totals_by_drug WHERE drug_name = drug)"),
    (f"ward_read_totals(totals {metrics.DOSE_TOTALS}, min_age DOUBLE, max_age DOUBLE)", READ, metrics.READ_TOTALS),
    (f"ward_dose_status(totals {metrics.DOSE_TOTALS}, read {READ}, min_age DOUBLE, max_age DOUBLE)", "STRING", metrics.DOSE_STATUS),
    (
        f"ward_dose_answer(totals {metrics.DOSE_TOTALS}, read {READ}, min_age DOUBLE, max_age DOUBLE)",
        "DOUBLE",
        f"IF(ward_dose_status(totals, read, min_age, max_age) = 'ok', {metrics.AVERAGE_DOSE}, 0D)",
    ),
    # Each function below looks a drug's totals up once and hands them on, because every lookup is a join.
    (
        f"ward_average_dose(totals {metrics.DOSE_TOTALS}, min_age DOUBLE, max_age DOUBLE)",
        "DOUBLE",
        "ward_dose_answer(totals, ward_read_totals(totals, min_age, max_age), min_age, max_age)",
    ),
    (
        f"ward_age_status(totals {metrics.DOSE_TOTALS}, min_age DOUBLE, max_age DOUBLE)",
        "STRING",
        "ward_dose_status(totals, ward_read_totals(totals, min_age, max_age), min_age, max_age)",
    ),
    (f"average_dose_for_ages({RANGE})", "DOUBLE", "ward_average_dose(ward_dose_totals(drug_name), min_age, max_age)"),
    (f"dose_status_for_ages({RANGE})", "STRING", "ward_age_status(ward_dose_totals(drug_name), min_age, max_age)"),
    ("average_stay(name STRING)", "DOUBLE", "coalesce((SELECT any_value(average_stay) FROM ward_stay_by_name WHERE specialization_name = name), 0D)"),
    ("stay_status(name STRING)", "STRING", "coalesce((SELECT any_value(status) FROM ward_stay_by_name WHERE specialization_name = name), 'unknown_specialization')"),
)


def register(ward: Ward, store: SnapshotStore, as_of=AS_OF) -> DataFrame:
    """Store the ward's totals as of now and create the functions in the store's session.

    The functions go on answering from these totals; register them again after a load.
    Returns the names of the functions that are not Spark's own.
    """
    names = ward.specializations.select("specialization_name").distinct().withColumn("request_id", F.lit(0).cast("bigint"))
    tables = {
        "ward_dose_totals_by_drug": metrics.dose_totals(ward, as_of),
        "ward_stay_by_name": metrics.average_stay(ward, names).drop("request_id"),
    }
    sid = store.new_id()
    paths = {name: store.write(sid, name, df) for name, df in tables.items()}
    store.commit(sid, paths)
    for name, path in paths.items():
        store.spark.read.parquet(path).createOrReplaceTempView(name)
    for signature, kind, body in FUNCTIONS:
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {kind} RETURN {body}")
    return store.spark.sql("SHOW USER FUNCTIONS")
