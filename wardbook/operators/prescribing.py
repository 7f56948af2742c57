"""Prescription renewal orders, applied as one batch.

A renewal order names a visit, a drug by name, an end date and a daily
amount.  Applying it ends the patient's active courses of that drug on the
reporting day and adds a new course starting that day.  Orders are applied
in request order; because a closed course still ends on or after the
reporting day, the outcome of the sequence has a closed form:

* an existing course of (patient, drug) active on the reporting day is
  closed if any valid order names that pair;
* the course added for an order is closed if a later valid order names the
  same pair and the new course itself ends on or after the reporting day;
* an order closes the pair's active existing courses plus every active
  course added by earlier orders for the pair.

So a batch needs joins and one window partitioned by (patient, drug), never
a loop over orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook import schema
from wardbook.config import AS_OF
from wardbook.functions.dates import as_of_col
from wardbook.operators.changes import replace_rows
from wardbook.operators.numbering import consecutive_rank
from wardbook.plans.ward import Ward


def prescription_requests_check(ward: Ward, requests: DataFrame) -> DataFrame:
    """Resolve each order's drug by exact name and its visit's patient.

    Statuses, first match wins: ``unknown_drug`` (no accepted drug has the
    name, or it is NULL), ``ambiguous_drug`` (several have it),
    ``unknown_visit``, ``ok``.  Keeps the order's own columns.
    """
    names = ward.drugs.groupBy("drug_name").agg(
        F.count("*").alias("_drugs"), F.min("drug_id").alias("_drug_id")
    )
    req = requests.join(ward.small("drugs", names), "drug_name", "left")
    wanted = requests.select("visit_id").distinct()
    visits = ward.visits.select("visit_id", "patient_id").join(wanted, "visit_id", "left_semi")
    req = req.join(visits, "visit_id", "left")
    status = (
        F.when(F.col("_drugs").isNull(), "unknown_drug")
        .when(F.col("_drugs") > 1, "ambiguous_drug")
        .when(F.col("patient_id").isNull(), "unknown_visit")
        .otherwise("ok")
    )
    return req.select(
        *requests.columns,
        F.when(F.col("_drugs") == 1, F.col("_drug_id")).alias("drug_id"),
        "patient_id",
        status.alias("status"),
    )


def _ok_orders(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == "ok")


def _candidate_visits(ward: Ward, pairs: DataFrame) -> DataFrame:
    """(visit_id, drug_id, patient_id) for every visit of a patient in ``pairs``."""
    return ward.visits.select("visit_id", "patient_id").join(pairs, "patient_id")


def _matches(end_date, as_of, match: str):
    """Whether a course ending on ``end_date`` is one that orders end: running on the reporting day, or expired."""
    day = as_of_col(as_of)
    return F.coalesce({"running": end_date >= day, "expired": end_date < day}[match], F.lit(False))


def _matching(ward: Ward, as_of, match: str = "running") -> DataFrame:
    # Written without coalesce, so that the comparison reaches the scan.
    day = as_of_col(as_of)
    return ward.prescriptions.where({"running": F.col("end_date") >= day, "expired": F.col("end_date") < day}[match])


def prior_prescriptions(ward: Ward, checked: DataFrame, as_of=AS_OF) -> DataFrame:
    """For each valid order, the patient's active courses of the drug.

    Active means ending on or after the reporting day; a NULL end never
    matches.  Courses from any of the patient's visits count.
    """
    ok = _ok_orders(checked).select("request_id", "patient_id", "drug_id")
    pairs = ok.select("patient_id", "drug_id").distinct()
    cand = _candidate_visits(ward, pairs)
    active = _matching(ward, as_of).select("prescription_id", "visit_id", "drug_id", "daily_amount", "end_date")
    found = active.join(cand, ["visit_id", "drug_id"])
    return ok.join(found, ["patient_id", "drug_id"]).select(
        "request_id", "prescription_id", "visit_id", "daily_amount", "end_date"
    )


def _sequenced_orders(ward: Ward, checked: DataFrame, as_of, match: str) -> DataFrame:
    """Valid orders with their new prescription id and sequence facts.

    ``_ends_added`` counts the courses added by earlier orders that this one
    ends.  A running course still matches after it was ended (it ends on the
    reporting day), an expired one does not, so there only the course of the
    order just before can match, and existing courses only match the first order.
    """
    ok = _ok_orders(checked).select("request_id", "visit_id", "drug_id", "patient_id", "end_date", "daily_amount")
    max_id = ward.prescriptions.select(F.coalesce(F.max("prescription_id"), F.lit(0))).scalar()
    ranked = consecutive_rank(ok, "request_id", "_rank")
    pair = Window.partitionBy("patient_id", "drug_id").orderBy("request_id")
    before = Window.unboundedPreceding if match == "running" else -1
    earlier = pair.rowsBetween(before, -1)
    later = pair.rowsBetween(1, Window.unboundedFollowing)
    new_matches = _matches(F.col("end_date"), as_of, match)
    return ranked.select(
        "*",
        (F.lit(max_id) + F.col("_rank")).alias("new_prescription_id"),
        F.coalesce(F.sum(new_matches.cast("long")).over(earlier), F.lit(0)).alias("_ends_added"),
        (F.lit(match == "running") | (F.count("*").over(earlier) == 0)).alias("_ends_existing"),
        ((F.count("*").over(later) > 0) & new_matches).alias("_ended_later"),
    )


def _existing_matches(ward: Ward, orders: DataFrame, as_of, match: str) -> DataFrame:
    """Existing courses of the ordered (patient, drug) pairs that orders end."""
    pairs = orders.select("patient_id", "drug_id").distinct()
    cand = _candidate_visits(ward, pairs)
    return _matching(ward, as_of, match).select("prescription_id", "visit_id", "drug_id").join(cand, ["visit_id", "drug_id"])


def renewal_changes(ward: Ward, checked: DataFrame, as_of=AS_OF, match: str = "running") -> DataFrame:
    """The prescriptions a batch of orders ends or adds, in their new state.

    Existing courses of an ordered (patient, drug) pair end on the reporting
    day if they were running then (``match="running"``) or had expired before
    (``match="expired"``); each valid order adds one course.  ``closed`` marks
    the courses that an order ended, added ones included.  The result is
    proportional to the orders, so a caller should store it before using it twice.
    """
    cols = schema.PRESCRIPTIONS.fieldNames()
    orders = _sequenced_orders(ward, checked, as_of, match)
    closing = _existing_matches(ward, orders, as_of, match).select("prescription_id").distinct()
    closed = ward.prescriptions.join(closing, "prescription_id", "left_semi").withColumns(
        {"end_date": as_of_col(as_of), "closed": F.lit(True)}
    )
    added = orders.select(
        F.col("new_prescription_id").alias("prescription_id"),
        "drug_id",
        "visit_id",
        as_of_col(as_of).alias("start_date"),
        F.when(F.col("_ended_later"), as_of_col(as_of)).otherwise(F.col("end_date")).alias("end_date"),
        "daily_amount",
        F.col("_ended_later").alias("closed"),
    )
    return closed.select(*cols, "closed").unionByName(added)


def prescription_renew(ward: Ward, checked: DataFrame, as_of=AS_OF, match: str = "running") -> DataFrame:
    """The prescriptions table after applying every valid order in request order."""
    return replace_rows(ward.prescriptions, renewal_changes(ward, checked, as_of, match), "prescription_id")


def visit_outcome(ward: Ward, checked: DataFrame, as_of=AS_OF, match: str = "running") -> DataFrame:
    """Per order: status, the id of its new course and how many courses it closed."""
    orders = _sequenced_orders(ward, checked, as_of, match)
    existing = (
        _existing_matches(ward, orders, as_of, match).groupBy("patient_id", "drug_id").agg(F.count("*").alias("_existing"))
    )
    ended = F.when(F.col("_ends_existing"), F.coalesce(F.col("_existing"), F.lit(0))).otherwise(0)
    per_order = orders.join(existing, ["patient_id", "drug_id"], "left").select(
        "request_id", "new_prescription_id", (ended + F.col("_ends_added")).alias("_closed")
    )
    out = checked.select("request_id", "status").join(per_order, "request_id", "left")
    return out.select(
        "request_id",
        "status",
        "new_prescription_id",
        F.coalesce(F.col("_closed"), F.lit(0)).cast("bigint").alias("closed"),
    )
