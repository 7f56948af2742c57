"""Appending batches through the write path, conditional updates, previews."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardbook import schema
from wardbook.operators.changes import preview_changes, update_where
from wardbook.operators.repairs import visit_date_columns

D = dt.date


def test_update_where_repairs_changed_rows_only(spark):
    visits = spark.createDataFrame(
        [(1, 1, "p", D(2023, 5, 1), None), (2, 1, "p", D(2024, 5, 1), None), (3, 1, "p", D(2023, 9, 1), D(2023, 1, 1))],
        schema.VISITS,
    )
    cutoff = D(2023, 7, 1)
    hit = F.col("discharge_date").isNull() & (F.col("registration_date") < F.lit(cutoff))
    out = {r.visit_id: r for r in update_where(
        visits, hit, {"discharge_date": F.lit(cutoff)}, repair=lambda: visit_date_columns(D(2025, 1, 1))
    ).collect()}
    assert out[1].discharge_date == cutoff
    assert out[2].discharge_date is None
    assert out[3].discharge_date == D(2023, 1, 1)  # not changed, so not repaired
    diff = preview_changes(visits, update_where(visits, hit, {"discharge_date": F.lit(cutoff)}), "visit_id").collect()
    assert [(r.visit_id, r.discharge_date_before, r.discharge_date_after) for r in diff] == [(1, None, cutoff)]
