"""Whole-table changes: conditional updates and before/after previews.

Parquet files are never changed in place.  A change is a projection that
produces the new version of a table; storing it is the caller's choice
(see :mod:`wardbook.plans.jobs`), so a preview needs no rollback.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: dict,
    repair: Callable[[], dict] | None = None,
) -> DataFrame:
    """Rewrite ``assignments`` (column -> expression) on rows matching ``condition``.

    Expressions read the row's old values.  ``repair`` returns further
    column -> expression rules (such as the visit-date repair) that are
    applied to the changed rows only, after the assignments, as a write
    rule would fire on updated rows.  Other rows are copied unchanged.
    """
    hit = "_updated"
    out = df.withColumn(hit, F.coalesce(condition, F.lit(False)))
    out = out.withColumns({c: F.when(F.col(hit), e).otherwise(F.col(c)) for c, e in assignments.items()})
    if repair is not None:
        rules = {c: e for c, e in repair().items() if c in df.columns}
        out = out.withColumns({c: F.when(F.col(hit), e).otherwise(F.col(c)) for c, e in rules.items()})
    return out.drop(hit)


def preview_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two versions of a table, side by side.

    A full outer join on the key; a row is reported when any column differs
    (NULL equal to NULL) or exists on one side only.  Columns come out as
    ``<column>_before`` and ``<column>_after``.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(key, *[F.col(c).alias(f"{c}_before") for c in cols], F.lit(True).alias("_in_before"))
    a = after.select(key, *[F.col(c).alias(f"{c}_after") for c in cols], F.lit(True).alias("_in_after"))
    j = b.join(a, key, "full_outer")
    differs = F.col("_in_before").isNull() | F.col("_in_after").isNull()
    for c in cols:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return j.where(differs).drop("_in_before", "_in_after")


def replace_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The table with ``rows`` in place of the rows that have the same key, and new keys added."""
    return table.join(rows.select(key), key, "left_anti").unionByName(rows.select(*table.columns))


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose row differs between two versions: ``key``, ``was_there`` and ``is_there``."""
    others = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*others).alias("_old"))
    new = after.select(key, F.struct(*others).alias("_new"))
    differing = old.join(new, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return differing.select(key, F.col("_old").isNotNull().alias("was_there"), F.col("_new").isNotNull().alias("is_there"))
