"""Operational reports beyond the standing thirteen.

Workload per doctor and month, stays per doctor, open stays and courses on
the reporting day, a daily census per specialty, late-arriving feed rows,
names that lookups cannot resolve, and approximate distinct counts and
quantiles for dashboards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook.config import AS_OF
from wardbook.functions.dates import as_date, as_of_col, days_between, month_start
from wardbook.operators.reports import stay_days, visits_with_specialty
from wardbook.plans.ward import Ward
from wardbook.sources.feeds import Feeds

# Census window: registrations in the feeds run from 2016 to 2024.
CENSUS_FIRST = _dt.date(2016, 1, 1)
CENSUS_LAST = _dt.date(2024, 12, 31)


def stay_by_doctor(ward: Ward) -> DataFrame:
    """Completed stays and their unrounded mean length per doctor."""
    both = F.col("registration_date").isNotNull() & F.col("discharge_date").isNotNull()
    return (
        ward.visits.where(both)
        .groupBy("doctor_id")
        .agg(F.count("*").alias("stays"), F.avg(stay_days()).alias("average_stay"))
    )


def patient_visits_all_years(ward: Ward) -> DataFrame:
    """Visits per patient and registration year, in one aggregation."""
    return ward.visits.groupBy("patient_id", F.year("registration_date").alias("year")).agg(
        F.count("*").alias("totalnumber")
    )


def doctor_monthly_workload(ward: Ward) -> DataFrame:
    """Visits registered per doctor and calendar month.

    The busiest doctor's rows are merged by the map-side partial count
    before the shuffle, so one hot doctor does not make one hot task.
    """
    return ward.visits.groupBy("doctor_id", month_start(F.col("registration_date")).alias("month")).agg(
        F.count("*").alias("visits_number")
    )


def ongoing_visits_as_of(ward: Ward, as_of=AS_OF) -> DataFrame:
    """Open stays with the specialty and days admitted on the reporting day."""
    return visits_with_specialty(ward).where(F.col("discharge_date").isNull()).select(
        "visit_id",
        "patient_id",
        "doctor_id",
        "specialization_name",
        "registration_date",
        days_between(as_of_col(as_of), F.col("registration_date")).alias("days_admitted"),
    )


def active_prescriptions_as_of(ward: Ward, as_of=AS_OF) -> DataFrame:
    """Courses running on the reporting day, with patient and drug name."""
    day = as_of_col(as_of)
    active = ward.prescriptions.where(
        (F.col("end_date") >= day) & (F.col("start_date").isNull() | (F.col("start_date") <= day))
    )
    drugs = ward.small("drugs", ward.drugs.select("drug_id", "drug_name"))
    return (
        active.join(ward.visits.select("visit_id", "patient_id"), "visit_id")
        .join(drugs, "drug_id")
        .select("prescription_id", "patient_id", "drug_id", "drug_name", "daily_amount", "end_date")
    )


def inpatient_census_by_day(ward: Ward, first=CENSUS_FIRST, last=CENSUS_LAST) -> DataFrame:
    """Patients in care on each day, per specialty name.

    A stay counts on day d when registered on or before d and not discharged
    by d.  Each stay becomes a +1 on its first counted day and a -1 on its
    discharge day; deltas are summed per (name, day) - a table bounded by
    names times days whatever the number of visits - then a running sum per
    name gives the census at each change, and each value is expanded over
    the days until the next change.
    """
    lo, hi = as_date(first), as_date(last)
    v = visits_with_specialty(ward).select("specialization_name", "registration_date", "discharge_date")
    start = F.greatest(F.col("registration_date"), lo)
    end = F.least(F.coalesce(F.col("discharge_date"), F.date_add(hi, 1)), F.date_add(hi, 1))
    spans = v.select("specialization_name", start.alias("s"), end.alias("e")).where(F.col("s") < F.col("e"))
    events = spans.select(
        "specialization_name",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("e").alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("ev"),
    ).select("specialization_name", "ev.day", "ev.delta")
    deltas = events.groupBy("specialization_name", "day").agg(F.sum("delta").alias("delta"))
    by_name = Window.partitionBy("specialization_name").orderBy("day")
    running = deltas.select(
        "specialization_name",
        "day",
        F.sum("delta").over(by_name.rowsBetween(Window.unboundedPreceding, 0)).alias("in_care"),
        F.lead("day").over(by_name).alias("next_day"),
    )
    upto = F.least(F.coalesce(F.col("next_day"), F.date_add(hi, 1)), F.date_add(hi, 1))
    return (
        running.where((F.col("in_care") > 0) & (F.col("day") <= hi))
        .select(
            F.explode(F.sequence(F.col("day"), F.date_sub(upto, 1))).alias("day"),
            "specialization_name",
            F.col("in_care").cast("bigint").alias("in_care"),
        )
    )


def late_rows_by_month(feeds: Feeds, delay_days: int = 30) -> DataFrame:
    """Rows per table and event month, and how many arrived over 30 days late.

    Counts every feed row as delivered, resends included.  The event is the
    registration for visits and the course start for prescriptions.
    """
    def one(df: DataFrame, table: str, event: str) -> DataFrame:
        e = F.col(event)
        deadline = F.date_add(e, delay_days).cast("timestamp_ntz")
        return (
            df.where(e.isNotNull())
            .groupBy(month_start(e).alias("month"))
            .agg(F.count("*").alias("rows"), F.count_if(F.col("received_at") > deadline).alias("late_rows"))
            .select(F.lit(table).alias("table_name"), "month", "rows", "late_rows")
        )

    return one(feeds.visits, "visits", "registration_date").unionByName(
        one(feeds.prescriptions, "prescriptions", "start_date")
    )


def ambiguous_names(ward: Ward) -> DataFrame:
    """Drug and specialty names held by two or more accepted ids.

    ids lists them ascending (numerically for drugs), joined by commas.  The
    catalogues are bounded, so each name's id list is small.
    """
    drugs = (
        ward.drugs.groupBy(F.col("drug_name").alias("name"))
        .agg(F.count("*").alias("ids"), F.array_sort(F.collect_list("drug_id")).alias("_ids"))
        .select(F.lit("drugs").alias("table_name"), "name", "ids", F.array_join(F.transform("_ids", lambda x: x.cast("string")), ",").alias("id_list"))
    )
    specs = (
        ward.specializations.groupBy(F.col("specialization_name").alias("name"))
        .agg(F.count("*").alias("ids"), F.array_sort(F.collect_list("specialization_id")).alias("_ids"))
        .select(F.lit("specializations").alias("table_name"), "name", "ids", F.array_join("_ids", ",").alias("id_list"))
    )
    return drugs.unionByName(specs).where(F.col("ids") >= 2)


def approx_distinct_patients_by_specialization(ward: Ward, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per specialty name."""
    return (
        visits_with_specialty(ward)
        .groupBy("specialization_name")
        .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"))
    )


def approx_stay_quantiles_by_specialization(ward: Ward, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay per specialty name.

    ``percentile_approx`` keeps a mergeable sketch per name, so a name with
    a third of all visits is merged from partial sketches, not sorted in one
    task.  Rank error is at most n / accuracy.
    """
    both = F.col("registration_date").isNotNull() & F.col("discharge_date").isNotNull()
    q = F.percentile_approx(stay_days(), [0.5, 0.9], accuracy)
    return (
        visits_with_specialty(ward)
        .where(both)
        .groupBy("specialization_name")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "specialization_name",
            "n",
            F.col("_q")[0].cast("int").alias("median_stay"),
            F.col("_q")[1].cast("int").alias("p90_stay"),
        )
    )


# Lengths of the periods that patients are counted for, in months.
PERIOD_MONTHS = (1, 3, 12)
# A sketch of 2**14 cells estimates within 5% with six standard deviations to spare, merged ones included.
SKETCH_SIZE = 14


def monthly_patient_sketches(ward: Ward) -> DataFrame:
    """A mergeable summary of the patients seen, one per registration month and specialty name."""
    per_month = visits_with_specialty(ward).groupBy("specialization_name", month_start(F.col("registration_date")).alias("month"))
    return per_month.agg(F.hll_sketch_agg("patient_id", F.lit(SKETCH_SIZE)).alias("patients"))


def patients_by_period(sketches: DataFrame, first=CENSUS_FIRST, last=CENSUS_LAST) -> DataFrame:
    """Estimated distinct patients per specialty name for periods that end with each month from ``first`` to ``last``.

    Answered from :func:`monthly_patient_sketches` alone: each period merges the summaries of its months,
    so a patient seen in several of them counts once.  Periods without a visit are left out.
    """
    longest = max(PERIOD_MONTHS)
    begin, end = month_start(as_date(first)), month_start(as_date(last))
    months = F.explode(F.sequence(F.add_months(begin, 1 - longest), end, F.expr("interval 1 month"))).alias("month")
    grid = sketches.select("specialization_name").distinct().select("specialization_name", months)
    filled = grid.join(sketches, ["specialization_name", "month"], "left")
    ending = Window.partitionBy("specialization_name").orderBy("month")
    merged = [
        F.struct(
            F.lit(n).alias("months"),
            F.count("patients").over(ending.rowsBetween(1 - n, 0)).alias("seen"),
            F.hll_union_agg("patients").over(ending.rowsBetween(1 - n, 0)).alias("patients"),
        )
        for n in PERIOD_MONTHS
    ]
    periods = filled.select("specialization_name", F.col("month").alias("last_month"), F.array(*merged).alias("p")).where(F.col("last_month") >= begin)
    each = periods.select("last_month", "specialization_name", F.explode("p").alias("p")).where("p.seen > 0")
    return each.select("last_month", "p.months", "specialization_name", F.hll_sketch_estimate("p.patients").cast("double").alias("patients_estimate"))
