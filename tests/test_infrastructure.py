"""Numbering, snapshots, streaming replay and the shape of query plans."""

from __future__ import annotations

import glob
import inspect
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import rows_of
from wardbook import schema
from wardbook.operators.ingest import as_received
from wardbook.operators.numbering import consecutive_rank
from wardbook.plans import runs
from wardbook.plans.ward import load
from wardbook.sources.feeds import Feeds
from wardbook.sources.snapshots import SnapshotStore
from wardbook.streaming import live
from wardbook.streaming.feeds import read_feed_stream


def test_consecutive_rank_matches_sorting(spark):
    ids = random.Random(7).sample(range(1, 10_000_000), 5000) + [10**12]
    df = spark.createDataFrame([(i,) for i in ids], "request_id long").repartition(7)
    got = {r.request_id: r["rank"] for r in consecutive_rank(df, "request_id", buckets=16).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


def test_snapshot_publishes_only_on_commit(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    assert store.tables() == {}
    sid = store.new_id()
    p = store.write(sid, "t", spark.range(3))
    assert store.tables() == {}
    store.commit(sid, {"t": p})
    assert store.read("t").count() == 3
    sid2 = store.new_id()
    store.write(sid2, "t", spark.range(5))
    assert store.read("t").count() == 3  # the unpublished write is invisible


def _split_feed(spark, folder, table, target, parts):
    """Copy a feed into several files, in shuffled order, to stream them."""
    df = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("_part", (F.rand(11) * parts).cast("int"))
    for i in random.Random(3).sample(range(parts), parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{target}/part={i:03d}")
    return target


def test_stream_with_restart_equals_batch(spark, scratch_dir):
    folder = os.path.join(data_dir(), "sf0.001")
    source = _split_feed(spark, folder, "visits", f"{scratch_dir}/source", 4)
    ld = load(Feeds.read(spark, folder))
    root = f"{scratch_dir}/stream"
    job = live.visit_stream_job(spark, runs.accepted_ward(spark, folder), root, reports=("registrations_by_year",))
    files = sorted(glob.glob(f"{source}/*/*.parquet"))
    stream_dir = f"{scratch_dir}/landing"
    os.makedirs(stream_dir)
    for f in files[:2]:
        os.link(f, f"{stream_dir}/{os.path.basename(os.path.dirname(f))}-{os.path.basename(f)}")
    q = job.start(read_feed_stream(spark, stream_dir, "visits", max_files=1), f"{root}/checkpoint")
    q.awaitTermination()
    for f in files[2:]:
        os.link(f, f"{stream_dir}/{os.path.basename(os.path.dirname(f))}-{os.path.basename(f)}")
    q = job.start(read_feed_stream(spark, stream_dir, "visits", max_files=1), f"{root}/checkpoint")
    q.awaitTermination()
    assert rows_of(job.current().collect()) == rows_of(ld.result("visits").accepted.collect())
    from wardbook.operators.reports import registrations_by_year

    assert rows_of(job.current("registrations_by_year").collect()) == rows_of(registrations_by_year(ld.ward).collect())
    # Replaying the last batch changes nothing.
    batches = sorted(int(p.split("batch=")[1]) for p in glob.glob(f"{root}/checked/batch=*"))
    assert len(batches) == 4
    before = rows_of(job.current().collect()), rows_of(job.current("registrations_by_year").collect())
    kept = spark.read.parquet(f"{root}/checked/batch={batches[-1]}")
    job.process(spark.createDataFrame(as_received(kept, "visits").collect(), schema.FEED["visits"]), batches[-1])
    assert (rows_of(job.current().collect()), rows_of(job.current("registrations_by_year").collect())) == before


QUERIES = [
    n for n, f in vars(runs).items()
    if inspect.isfunction(f) and f.__module__ == runs.__name__ and not n.startswith("_") and n != "accepted_ward"
]
LAZY = [
    n for n in QUERIES
    if not n.endswith("_stream") and n not in {
        "ingest_all_feeds", "run_clinical_reports", "close_ongoing_visits", "raise_salary", "visit_outcome",
        "upsert_visits_increment", "upsert_patients_increment", "ingest_all_feeds_increment",
    }
]


@pytest.mark.parametrize("name", LAZY)
def test_plans_have_no_python_or_cartesian_steps(spark, name):
    df = getattr(runs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_partition_count_changes_nothing(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(runs.inpatient_census_by_day(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows_of(runs.inpatient_census_by_day(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_stream_drops_a_key_whose_newer_version_is_rejected(spark, scratch_dir):
    import datetime as dt

    from tests.helpers import T0
    from wardbook import schema
    from wardbook.plans.ward import Ward

    D = dt.date
    specs = spark.createDataFrame([("A", "Alpha", None, None)], schema.SPECIALIZATIONS)
    doctors = spark.createDataFrame(
        [(1, "A", "Ann", "Lee", "F", D(1980, 1, 1), None, D(2010, 1, 1), None)], schema.DOCTORS
    )
    # Made-up patient.
    patients = spark.createDataFrame([("85010212340", "Eva", "Nowak", "F", D(1985, 1, 2), None)], schema.PATIENTS)
    ward = Ward(specs, specs, doctors, patients, patients, patients)
    job = live.visit_stream_job(spark, ward, f"{scratch_dir}/s", reports=("visits_by_specialization",))
    landing = f"{scratch_dir}/landing"
    first = [(1, 1, "85010212340", D(2020, 1, 1), None, T0), (2, 1, "85010212340", D(2021, 1, 1), None, T0)]
    spark.createDataFrame(first, schema.FEED["visits"]).coalesce(1).write.parquet(f"{landing}/a")
    q = job.start(read_feed_stream(spark, f"{landing}/*", "visits"), f"{scratch_dir}/s/checkpoint")
    q.awaitTermination()
    assert sorted(r.visit_id for r in job.current().collect()) == [1, 2]
    # A newer version of visit 1 names an unknown doctor, an older one of visit 2 arrives late.
    later = [(1, 99, "85010212340", D(2020, 1, 1), None, T0 + dt.timedelta(days=1)),
             (2, 1, "85010212340", D(1999, 1, 1), None, T0 - dt.timedelta(days=1))]
    spark.createDataFrame(later, schema.FEED["visits"]).coalesce(1).write.parquet(f"{landing}/b")
    q = job.start(read_feed_stream(spark, f"{landing}/*", "visits"), f"{scratch_dir}/s/checkpoint")
    q.awaitTermination()
    rows = job.current().collect()
    assert [(r.visit_id, r.registration_date) for r in rows] == [(2, D(2021, 1, 1))]
    assert [tuple(r) for r in job.current("visits_by_specialization").collect()] == [("Alpha", 1)]
