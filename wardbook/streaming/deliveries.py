"""Load doctors, patients, visits and prescriptions as one stream, in any order.

All feeds are read by one streaming query, whose micro-batches hold rows of any of them.  Each
micro-batch is merged like a regular delivery (see :func:`wardbook.plans.jobs.merge_feeds`): a record whose parents have
not come yet is kept with the rejected records, and is checked again once one of them is accepted or leaves.  So the
accepted tables are those of a batch load of all rows that have arrived, whatever their order.

A batch costs one rewrite of the tables it touches, so with large tables it should gather many rows
(for example with a trigger of some minutes).  Merging rows again changes nothing, so a replayed batch is harmless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook import schema
from wardbook.config import AS_OF, KEYS
from wardbook.operators.ingest import REASONS
from wardbook.plans import jobs
from wardbook.sources.feeds import Feeds
from wardbook.sources.snapshots import SnapshotStore
from wardbook.streaming.feeds import read_feed_stream


def read_feeds_stream(spark: SparkSession, sources: dict, max_files: int | None = None) -> DataFrame:
    """One stream of several feeds (table -> source): each row has the table it belongs to as its only filled column."""
    streams = [read_feed_stream(spark, path, table, max_files=max_files).select(F.struct("*").alias(table)) for table, path in sources.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


class DeliveryStream:
    """Maintain the ward's tables from a stream of :func:`read_feeds_stream`.

    ``specializations`` and ``drugs`` are complete tables, loaded when the stream first starts under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, specializations: DataFrame, drugs: DataFrame, as_of=AS_OF):
        self.spark, self.root, self.as_of = spark, root.rstrip("/"), as_of
        self.store = SnapshotStore(spark, f"{self.root}/tables")
        if self.store.latest_id("visits") is None:
            empty = {t: spark.createDataFrame([], schema.FEED[t]) for t in schema.VERSIONED}
            jobs.ingest_all_feeds(Feeds(specializations=specializations, drugs=drugs, **empty), self.store, as_of)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; a replay of it changes nothing."""
        received = {}
        for table in batch.columns:
            rows = batch.where(F.col(table).isNotNull()).select(f"{table}.*")
            if not rows.isEmpty():
                received[table] = rows
        if received:
            jobs.merge_feeds(jobs.newest_load(self.store), received, self.as_of)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query; without a trigger it processes what has arrived and stops."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def current(self) -> jobs.StoredLoad:
        return jobs.newest_load(self.store)

    def states(self) -> DataFrame:
        """Every record that has arrived: ``accepted``, ``waiting`` (for its parents only) or ``rejected``."""
        stored = self.current()
        waits = F.forall(REASONS, lambda reason: reason.endswith(":unknown"))
        status = F.when(F.size(REASONS) == 0, "accepted").when(waits, "waiting").otherwise("rejected")
        parts = [
            stored.checked(table)
            .where(F.col(KEYS[table]).isNotNull())
            .select(F.lit(table).alias("table_name"), F.col(KEYS[table]).cast("string").alias("record_key"), "received_at", status.alias("status"))
            for table in schema.VERSIONED
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)
