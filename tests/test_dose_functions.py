"""Average doses for any age range, asked by request table and from SQL, against plain counting."""

from __future__ import annotations

import os
import random
from tests.helpers import rows_of
from wardbook import schema
from wardbook.plans import runs


def test_stay_function_gives_the_report(spark, small_folder):
    runs.register_sql_functions(spark, small_folder)
    runs.accepted_ward(spark, small_folder).specializations.createOrReplaceTempView("specialties")
    report = spark.sql("SELECT specialization_id, specialization_name, average_stay(specialization_name) AS average_stay FROM specialties")
    assert rows_of(report.collect()) == rows_of(runs.stay_by_specialization(spark, small_folder).collect())
    assert spark.sql("SELECT average_stay('No such specialty'), stay_status(NULL)").first()[:] == (0.0, "unknown_specialization")


def test_unusual_doses_asks_once_per_drug_and_age(spark, small_folder):
    """A drug's totals are long, so they are joined with the ages that occur, not with courses, and once per function."""
    plan = runs.unusual_doses(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in plan.splitlines() if "Aggregate" in line]
    assert len(lines) == 2 and all("any_value(totals" in line for line in lines)
