"""One stream over all feeds: records wait for parents that come in a later file."""

from __future__ import annotations

from wardbook import schema
from wardbook.streaming.deliveries import DeliveryStream, read_feeds_stream

from tests.test_deliveries import FIRST, P1, _course, _doctor, _patient, _visit


def test_children_wait_for_their_parents(spark, scratch_dir):
    def arrive(number, **rows):
        for table in schema.VERSIONED:
            feed = spark.createDataFrame(rows.get(table, []), schema.FEED[table])
            feed.coalesce(1).write.parquet(f"{scratch_dir}/{table}/{number}")

    def run():
        catalogues = [spark.createDataFrame(FIRST[t], schema.FEED[t]) for t in ("specializations", "drugs")]
        stream = DeliveryStream(spark, f"{scratch_dir}/stream", *catalogues)
        query = stream.start(read_feeds_stream(spark, {t: f"{scratch_dir}/{t}/*" for t in schema.VERSIONED}))
        query.awaitTermination()
        assert query.exception() is None
        return stream, {(r.table_name, r.record_key): r.status for r in stream.states().collect()}

    # Children first; one course also has a dose that no parent can mend.
    broken = (9, 1, 1, None, None, 500, _course(9, 1)[-1])
    arrive(1, prescriptions=[_course(1, 1), broken], visits=[_visit(1, 1, P1)])
    _, states = run()
    assert states == {("prescriptions", "1"): "waiting", ("prescriptions", "9"): "rejected", ("visits", "1"): "waiting"}
    arrive(2, doctors=[_doctor(1)], patients=[_patient(P1)])
    stream, states = run()  # a new object goes on where the last one stopped
    assert states[("visits", "1")] == states[("prescriptions", "1")] == states[("doctors", "1")] == "accepted"
    assert states[("prescriptions", "9")] == "rejected"
    # The doctor's newer version is not accepted, so the visit waits again, and its course with it.
    arrive(3, doctors=[_doctor(1, name=None, day=1)])
    stream, states = run()
    assert states[("doctors", "1")] == "rejected" and states[("visits", "1")] == states[("prescriptions", "1")] == "waiting"
    assert stream.current().table("visits").count() == 0
