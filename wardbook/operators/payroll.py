"""Salary raises applied to whole specialties, for a batch of raise orders.

A raise order names a specialty id and a percentage.  The batch is joined
to the doctors once (the planner broadcasts the order table when its measured
size is small), the
new salary is computed in exact decimals and rounded to cents, and the
specialty band clamps it, as the salary rule does on every write.

Decimal arithmetic: ``salary * (100 + pct) * 0.01`` stays exact (scale 8)
before rounding, unlike a division, which Spark would round to an
intermediate scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook import schema
from wardbook.operators.changes import preview_changes
from wardbook.operators.repairs import changed, clamp_salary
from wardbook.plans.ward import Ward
from wardbook.sources.feeds import normalise

MONEY = "decimal(8,2)"
LARGEST_SALARY = 999999.99


def raised(salary: Column, pct: Column) -> Column:
    """Exact raised salary: salary * (1 + pct / 100), at scale 8."""
    return salary * (F.lit(100).cast("decimal(3,0)") + pct) * F.lit(0.01).cast("decimal(2,2)")


def raised_cents(salary: Column, pct: Column) -> Column:
    """Raised salary rounded to cents, halves away from zero; it may be too large for a salary until it is clamped."""
    return F.round(raised(salary, pct), 2)


def order_status(requests: DataFrame) -> DataFrame:
    """Each order with ``valid``: pct present and its specialty named once.

    A specialty named by two orders invalidates both; the order count per
    specialty is an aggregate over the (small) order table.
    """
    counts = requests.groupBy("specialization_id").agg(F.count("*").alias("_orders"))
    return requests.join(counts, "specialization_id").withColumn(
        "valid", F.col("pct").isNotNull() & (F.col("_orders") == 1)
    )


def salary_raise_preview(ward: Ward, requests: DataFrame) -> DataFrame:
    """Each order and affected doctor: old salary and the exact new one.

    Neither rounded nor clamped; NULL when salary or pct is NULL.  Orders
    that match no doctor give no rows.
    """
    req = requests.select("request_id", "specialization_id", "pct")
    d = ward.doctors.select("doctor_id", "specialization_id", "first_name", "last_name", "gender", "salary")
    return d.join(req, "specialization_id").select(
        "request_id",
        "doctor_id",
        "first_name",
        "last_name",
        "gender",
        F.col("salary").alias("old_salary"),
        raised(F.col("salary"), F.col("pct")).cast("decimal(18,6)").alias("new_salary"),
    )


def _valid_orders(requests: DataFrame) -> DataFrame:
    return order_status(requests).where("valid").select("specialization_id", "pct")


def salary_raise_apply(ward: Ward, requests: DataFrame, widen: bool = False) -> DataFrame:
    """The doctors table after applying every valid order.

    Raised salaries are rounded to cents and clamped to the specialty band
    (``widen=True`` first lifts the band maximum as in
    :func:`salary_band_widen`).  Doctors of other specialties are unchanged.
    """
    bands = ward.specializations if not widen else salary_band_widen(ward, requests)
    bands = ward.small(
        "specializations",
        bands.select("specialization_id", F.col("min_salary").alias("_lo"), F.col("max_salary").alias("_hi")),
    )
    joined = ward.doctors.join(_valid_orders(requests), "specialization_id", "left").join(
        bands, "specialization_id", "left"
    )
    new = clamp_salary(raised_cents(F.col("salary"), F.col("pct")), F.col("_lo"), F.col("_hi"))
    salary = F.when(F.col("pct").isNotNull(), new).otherwise(F.col("salary")).cast(MONEY)
    cols = [c if c != "salary" else salary.alias("salary") for c in schema.DOCTORS.fieldNames()]
    return joined.select(*cols)


def salary_band_widen(ward: Ward, requests: DataFrame) -> DataFrame:
    """Specialties whose band maximum is lifted to the top raised salary.

    For each valid order, ``top`` is the highest rounded, unclamped raised
    salary of its doctors.  A band maximum below ``top`` becomes ``top``;
    a NULL maximum or top leaves the row unchanged; the minimum never moves.
    """
    tops = (
        ward.doctors.select("specialization_id", "salary")
        .join(_valid_orders(requests), "specialization_id")
        .groupBy("specialization_id")
        .agg(F.max(raised_cents(F.col("salary"), F.col("pct"))).cast(MONEY).alias("_top"))
    )
    s = ward.specializations.join(tops, "specialization_id", "left")
    new_max = F.when(F.col("_top") > F.col("max_salary"), F.col("_top")).otherwise(F.col("max_salary"))
    return s.select(
        "specialization_id", "specialization_name", "min_salary", new_max.cast(MONEY).alias("max_salary")
    )


def oversized_orders(ward: Ward, requests: DataFrame) -> DataFrame:
    """Valid orders that would take a salary beyond what a salary column can hold."""
    valid = order_status(requests).where("valid").select("request_id", "specialization_id", "pct")
    too_large = F.abs(raised_cents(F.col("salary"), F.col("pct"))) > F.lit(LARGEST_SALARY).cast(MONEY)
    return (
        ward.doctors.select("specialization_id", "salary")
        .join(valid, "specialization_id")
        .where(too_large)
        .select("request_id", "specialization_id")
        .distinct()
    )


def salaries_with_bands(ward: Ward) -> DataFrame:
    """Every doctor's salary beside the band of the specialty."""
    bands = ward.small("specializations", ward.specializations.select("specialization_id", "min_salary", "max_salary"))
    return ward.doctors.join(bands, "specialization_id").select(
        "doctor_id", "specialization_id", "salary", "min_salary", "max_salary"
    )


def doctor_salary_history(versions: DataFrame, specializations: DataFrame) -> DataFrame:
    """The salary of every received version of a doctor, as given and clamped to the specialty's band.

    ``versions`` are rows of the doctor feed; resent rows count once.  Each
    version holds until the doctor's next one.  Band, salary and ``clamped``
    are NULL for an unknown specialty.
    """
    next_version = Window.partitionBy("doctor_id").orderBy("received_at")
    bands = specializations.select("specialization_id", "min_salary", "max_salary", F.lit(True).alias("_known"))
    rows = (
        normalise(versions, "doctors")
        .dropDuplicates(["doctor_id", "received_at"])
        .withColumn("valid_until", F.lead("received_at").over(next_version))
        .join(bands, "specialization_id", "left")
    )
    given = F.col("salary")
    salary = F.when(F.col("_known"), clamp_salary(given, F.col("min_salary"), F.col("max_salary")))
    return rows.select(
        "doctor_id",
        "received_at",
        "valid_until",
        "specialization_id",
        given.alias("salary_given"),
        "min_salary",
        "max_salary",
        salary.alias("salary"),
        F.when(F.col("_known"), changed(salary, given)).alias("clamped"),
    )


def raise_outcomes(ward: Ward, requests: DataFrame, new_doctors: DataFrame) -> DataFrame:
    """One row per order: status and how many stored salaries it changed.

    Statuses, first match wins: ``refused_null_pct``, ``refused_repeated``,
    ``no_doctors`` (also for unknown ids), ``ok``.
    """
    before = ward.doctors.select("doctor_id", "specialization_id", F.col("salary").alias("_before"))
    after = new_doctors.select("doctor_id", F.col("salary").alias("_after"))
    per_spec = (
        before.join(after, "doctor_id")
        .groupBy("specialization_id")
        .agg(
            F.count("*").alias("_doctors"),
            F.count_if(changed(F.col("_after"), F.col("_before"))).alias("_changed"),
        )
    )
    o = order_status(requests).join(per_spec, "specialization_id", "left")
    status = (
        F.when(F.col("pct").isNull(), "refused_null_pct")
        .when(F.col("_orders") > 1, "refused_repeated")
        .when(F.coalesce(F.col("_doctors"), F.lit(0)) == 0, "no_doctors")
        .otherwise("ok")
    )
    return o.select(
        "request_id",
        "specialization_id",
        status.alias("status"),
        F.when(status == "ok", F.col("_changed")).otherwise(F.lit(0)).cast("bigint").alias("doctors_changed"),
    )


def preview_lines(ward: Ward, requests: DataFrame) -> DataFrame:
    """One readable line per valid order and affected doctor: name, title by gender, both salaries."""
    valid = order_status(requests).where("valid").select("request_id")
    p = salary_raise_preview(ward, requests).join(valid, "request_id", "left_semi")
    title = F.when(F.col("gender") == "F", "Ms").otherwise("Mr")
    amount = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("unknown"))
    line = F.concat(F.concat_ws(" ", title, "first_name", "last_name"), F.lit(": salary "), amount("old_salary"), F.lit(" -> "), amount("new_salary"))
    return p.select("request_id", "doctor_id", line.alias("line"))


def raise_salary_sequence(ward: Ward, requests: DataFrame) -> DataFrame:
    """Apply orders one after another in request order, compounding.

    Each doctor folds the ordered list of its specialty's percentages with
    ``aggregate``: round to cents, then clamp, at every step.  Orders with a
    NULL pct change nothing.  The order lists are built per specialty from
    the order table, which the planner broadcasts when small; no doctor data
    leaves its partition.
    """
    seqs = (
        requests.where(F.col("pct").isNotNull())
        .groupBy("specialization_id")
        .agg(F.array_sort(F.collect_list(F.struct("request_id", "pct"))).alias("_orders"))
    )
    bands = ward.specializations.select(
        "specialization_id", F.col("min_salary").alias("_lo"), F.col("max_salary").alias("_hi")
    )
    per_spec = seqs.join(bands, "specialization_id", "left")
    joined = ward.doctors.join(per_spec, "specialization_id", "left")

    def step(acc, order):
        return clamp_salary(raised_cents(acc, order["pct"]), F.col("_lo"), F.col("_hi")).cast(MONEY)

    final = F.when(
        F.col("_orders").isNotNull(),
        F.aggregate(F.col("_orders"), F.col("salary").cast(MONEY), step),
    ).otherwise(F.col("salary"))
    return joined.select("doctor_id", "specialization_id", final.cast(MONEY).alias("salary"))


def preview_salary_changes(before: DataFrame, after: DataFrame, key: str = "doctor_id") -> DataFrame:
    """Doctors whose row differs between two versions of the doctors table,
    with the salary before and after (NULL on the side a doctor is missing)."""
    return preview_changes(before, after, key).select(key, "salary_before", "salary_after")
