"""Repairs of visit dates, salaries, gender and birth dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardbook import schema
from wardbook.operators import repairs

AS_OF = dt.date(2025, 1, 1)
D = dt.date


def test_visit_dates(spark):
    rows = [
        (1, 1, "x", D(2021, 11, 9), D(2021, 11, 1)),  # discharge before registration
        (2, 1, "x", D(2021, 11, 9), D(2021, 11, 9)),  # equal
        (3, 1, "x", D(2021, 11, 9), None),  # ongoing
        (4, 1, "x", None, D(2020, 1, 1)),  # defaulted registration keeps an earlier discharge
        (5, 1, "x", None, None),
    ]
    df = spark.createDataFrame(rows, schema.VISITS)
    got = {r.visit_id: r for r in repairs.repair_visit_dates(df, AS_OF).collect()}
    assert (got[1].discharge_date, got[1].discharge_moved) == (D(2021, 11, 9), True)
    assert (got[2].discharge_date, got[2].discharge_moved) == (D(2021, 11, 9), False)
    assert got[3].discharge_date is None and not got[3].discharge_moved
    assert (got[4].registration_date, got[4].discharge_date) == (AS_OF, D(2020, 1, 1))
    assert got[4].registration_defaulted and not got[4].discharge_moved
    assert got[5].registration_date == AS_OF and got[5].discharge_date is None


def test_visit_dates_not_idempotent_after_default(spark):
    df = spark.createDataFrame([(1, 1, "x", None, D(2020, 1, 1))], schema.VISITS)
    once = repairs.repair_visit_dates(df, AS_OF).select("visit_id", "registration_date", "discharge_date")
    twice_input = once.select(
        "visit_id", F.lit(1).cast("bigint").alias("doctor_id"), F.lit("x").alias("patient_id"),
        "registration_date", "discharge_date",
    )
    twice = repairs.repair_visit_dates(twice_input, AS_OF).first()
    assert twice.discharge_date == AS_OF


def test_salary_clamp(spark):
    specs = spark.createDataFrame(
        [("A", "Band", Decimal("5000.00"), Decimal("9000.00")), ("OPEN", "Open", Decimal("5000.00"), None),
         ("INV", "Inverted", Decimal("9000.00"), Decimal("5000.00"))],
        schema.SPECIALIZATIONS,
    )
    base = (D(1980, 1, 1), 123456789, D(2010, 1, 1))
    docs = [
        (1, "A", "a", "b", "F", base[0], base[1], base[2], Decimal("4000.00")),
        (2, "A", "a", "b", "F", base[0], base[1], base[2], Decimal("9000.00")),
        (3, "A", "a", "b", "F", base[0], base[1], base[2], Decimal("9500.00")),
        (4, "A", "a", "b", "F", base[0], base[1], base[2], None),
        (5, "OPEN", "a", "b", "F", base[0], base[1], base[2], Decimal("99999.00")),
        (6, "INV", "a", "b", "F", base[0], base[1], base[2], Decimal("7000.00")),
        (7, "NOPE", "a", "b", "F", base[0], base[1], base[2], Decimal("7000.00")),
    ]
    got = {r.doctor_id: r for r in repairs.repair_salary(spark.createDataFrame(docs, schema.DOCTORS), specs).collect()}
    assert got[1].salary == Decimal("5000.00") and got[1].changed
    assert got[2].salary == Decimal("9000.00") and not got[2].changed
    assert got[3].salary == Decimal("9000.00")
    assert got[4].salary is None and not got[4].changed
    assert got[5].salary == Decimal("99999.00")
    assert got[6].salary == Decimal("5000.00")  # the maximum is tested first
    assert 7 not in got


def test_gender_repair_is_idempotent(spark):
    # Made-up ids and genders, including lower case and a missing gender.
    df = spark.createDataFrame(
        [("85010212340", "f"), ("85010212350", "F"), ("85010212340", None), ("850102123X0", "M")],
        "patient_id string, gender string",
    )
    once = repairs.repair_gender(df)
    assert [r.changed for r in once.collect()] == [True, True, False, True]
    again = repairs.repair_gender(once.select("patient_id", F.col("gender")))
    assert not any(r.changed for r in again.collect())
