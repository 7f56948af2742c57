"""Table snapshots with an append-only commit log.

Parquet folders cannot be updated in place, and overwriting a folder that a
reader is using breaks the reader.  So every write goes to a fresh folder
``<root>/snapshots/<snapshot_id>/<table>`` and becomes visible only when the
commit rows naming all of its tables are written to
``<root>/_commit_log/snapshot_id=<snapshot_id>``.  Resolving a known snapshot
reads that one small file; committed snapshots never change, so resolved
ones are cached.
Readers resolve a table through the latest commit, so the previous tables
stay readable until the new ones are complete, and a job that fails half
way publishes nothing.  Tables a snapshot does not rewrite are carried over
by path from the snapshot it started from.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


class SnapshotStore:
    """Versioned tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._resolved: dict = {}

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commit_log"

    @staticmethod
    def new_id() -> str:
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    def path(self, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{table}"

    def write(self, snapshot_id: str, table: str, df: DataFrame) -> str:
        """Write one table of a snapshot that is not yet published."""
        p = self.path(snapshot_id, table)
        df.write.mode("overwrite").parquet(p)
        return p

    def commit(self, snapshot_id: str, paths: dict) -> None:
        """Publish a snapshot: one small commit file in the snapshot's own folder.

        Writing the same snapshot again (a replayed batch) replaces its
        commit with identical rows.
        """
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(now, t, p) for t, p in sorted(paths.items())]
        body = T.StructType([f for f in _COMMIT.fields if f.name != "snapshot_id"])
        folder = f"{self.commits_path}/snapshot_id={snapshot_id}"
        self.spark.createDataFrame(rows, body).coalesce(1).write.mode("overwrite").parquet(folder)
        self._resolved.pop(snapshot_id, None)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT).parquet(self.commits_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing has been committed yet

    def latest_id(self, table: str | None = None) -> str | None:
        """Largest committed snapshot id (that names ``table``), or None."""
        log = self._log()
        if log is None:
            return None
        if table is not None:
            log = log.where(F.col("table_name") == table)
        return log.agg(F.max("snapshot_id")).first()[0]

    def tables(self, snapshot_id: str | None = None) -> dict:
        """table -> path of a committed snapshot (the latest by default).

        The commit log holds a handful of rows per snapshot, so reading the
        chosen snapshot's rows to the driver is bounded by its table count.
        """
        if snapshot_id is None:
            log = self._log()
            if log is None:
                return {}
            latest = log.orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc()).select("snapshot_id").first()
            if latest is None:
                return {}
            snapshot_id = latest[0]
        if snapshot_id in self._resolved:
            return dict(self._resolved[snapshot_id])
        try:
            one = self.spark.read.parquet(f"{self.commits_path}/snapshot_id={snapshot_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        rows = one.select("table_name", "path").collect()
        found = {r[0]: r[1] for r in rows}
        self._resolved[snapshot_id] = found
        return dict(found)

    def read(self, table: str, snapshot_id: str | None = None) -> DataFrame:
        paths = self.tables(snapshot_id)
        if table not in paths:
            raise KeyError(f"no committed table {table!r} under {self.root}")
        return self.spark.read.parquet(paths[table])
