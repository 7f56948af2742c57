"""Load a feed continuously with the same rules as the batch load.

The stream keeps, in Spark's state store, the newest version of every key
seen so far (a streaming ``max`` over ``(received_at, columns)``, so an
older version never replaces a newer one however late it arrives, and a
resend changes nothing).  Each micro-batch emits the keys whose newest
version changed.  ``foreachBatch`` checks them against the accepted parents and
appends the checked records to a plain Parquet table, in a partition named for the batch; the
accepted table is the latest record of each key in it, if accepted.  A replayed
batch writes its own partition again with the same content.
Progress lives in the query's checkpoint, so a stopped stream resumes where it left off.

Live aggregates (:class:`LiveAggregate`) are maintained from the same
changes: each batch appends what its changed keys no longer contribute and what they
contribute now, already summed per group, and the aggregate is the sum over all batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook import schema
from wardbook.config import KEYS
from wardbook.operators.ingest import Ingested, checked_schema
from wardbook.sources.feeds import normalise


def read_feed_stream(
    spark: SparkSession, source: str, table: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one feed from ``source``.

    ``glob`` picks the feed's files when several feeds share a folder;
    ``max_files`` bounds how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema.FEED[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def newest_versions(stream: DataFrame, table: str) -> DataFrame:
    """Streaming newest version per key; emits changed keys in update mode."""
    key = KEYS[table]
    clean = normalise(stream, table).where(F.col(key).isNotNull())
    others = [c for c in clean.columns if c not in (key, "received_at")]
    packed = F.struct(F.col("received_at"), *[F.col(c) for c in others])
    latest = clean.groupBy(key).agg(F.max(packed).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in ["received_at", *others]])


@dataclass
class LiveAggregate:
    """A count and sums per group, kept current from accepted-row changes.

    ``prepare`` adds the group and measure columns to accepted rows (it may
    join small static tables); ``finish`` turns the stored aggregate into
    the published result.
    """

    name: str
    groups: list
    measures: dict
    prepare: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)

    def contributions(self, rows: DataFrame, sign: int) -> DataFrame:
        p = self.prepare(rows)
        return p.select(
            *self.groups,
            F.lit(sign).cast("bigint").alias("_count"),
            *[(F.lit(sign) * c).alias(n) for n, c in self.measures.items()],
        )

    def sums(self, contributions: DataFrame) -> DataFrame:
        return (
            contributions.groupBy(*self.groups)
            .agg(F.sum("_count").alias("_count"), *[F.sum(n).alias(n) for n in self.measures])
        )


class FeedStreamJob:
    """Maintain one accepted table (and live aggregates) from a feed stream.

    ``validate(rows)`` turns a batch of newest versions into an
    :class:`Ingested`; it closes over the accepted parent tables, which
    should be stored tables, not lineage back to the raw feeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        root: str,
        validate: Callable[[DataFrame], Ingested],
        aggregates: tuple = (),
    ):
        self.spark = spark
        self.table = table
        self.key = KEYS[table]
        self.root = root.rstrip("/")
        self.validate = validate
        self.aggregates = list(aggregates)

    def _append(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def _latest(self, before: int | None = None, keys: DataFrame | None = None) -> Ingested:
        """The latest checked record of each key, over all batches or those before one; ``keys`` limits them."""
        kind = checked_schema(self.table)
        rows = self.spark.read.schema(kind.add("batch", "long")).parquet(f"{self.root}/checked")
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        others = [c for c in kind.fieldNames() if c not in (self.key, "batch")]
        latest = rows.groupBy(self.key).agg(F.max(F.struct("batch", *others)).alias("_v"))
        return Ingested(self.table, latest.select(self.key, *[F.col(f"_v.{c}").alias(c) for c in others]))

    def process(self, changed: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changed newest versions (idempotent)."""
        self._append("checked", batch_id, self.validate(changed).checked)
        if not self.aggregates:
            return
        mine = self.spark.read.schema(checked_schema(self.table)).parquet(f"{self.root}/checked/batch={batch_id}")
        old = self._latest(batch_id, mine.select(self.key)).accepted
        for agg in self.aggregates:
            differences = agg.contributions(old, -1).unionByName(agg.contributions(Ingested(self.table, mine).accepted, 1))
            self._append(agg.name, batch_id, agg.sums(differences))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True, **trigger) -> StreamingQuery:
        """Start the query; ``available_now`` processes what has arrived and stops."""
        writer = (
            newest_versions(stream, self.table)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
        return writer.start()

    def current(self, name: str | None = None) -> DataFrame:
        """What has been loaded so far: the accepted table, ``rejected``, ``notices`` or a live aggregate."""
        for agg in self.aggregates:
            if agg.name == name:
                return agg.finish(agg.sums(self.spark.read.parquet(f"{self.root}/{name}")).where("_count <> 0"))
        latest = self._latest()
        return {"rejected": latest.rejected, "notices": latest.notices}[name] if name in ("rejected", "notices") else latest.accepted
