"""Stream jobs read a feed that lies in several part files."""

from __future__ import annotations

from wardbook.config import REQUEST_TABLES, TABLES
from wardbook.plans import runs


def test_visit_stream_reads_all_part_files(spark, small_folder, scratch_dir):
    for name in (*TABLES, *REQUEST_TABLES):
        spark.read.parquet(f"{small_folder}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    whole = {tuple(r) for r in runs.ingest_visits(spark, small_folder).collect()}
    for folder in (scratch_dir, small_folder):
        streamed = runs.ingest_visits_stream(spark, folder)
        assert whole and {tuple(r) for r in streamed.select(runs.ingest_visits(spark, small_folder).columns).collect()} == whole
