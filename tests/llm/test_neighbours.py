"""Nearest neighbours of vectors that single precision cannot tell apart, against brute force."""

from __future__ import annotations

import os
import time
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardbook.llm import neighbours


@pytest.mark.parametrize(("scale", "shift"), [(1e25, 0.0), (0.01, 1000.0)])
def test_very_large_and_far_off_vectors(spark, scale, shift):
    vectors = (np.random.default_rng(1).normal(size=(700, 8)) * scale + shift).astype(np.float32)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_rows(neighbours.build_graph(rows), F.col("member") % 50 == 0, k=10).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 700, 50):
        gaps = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        own = {r.member: r.score for r in found if r.query_id == query}
        assert len(own) == 10
        assert all(np.isclose(score, gaps[member], rtol=1e-12) for member, score in own.items())
        hits += len(own.keys() & set(np.argsort(gaps, kind="stable")[:10].tolist()))
    assert hits >= 0.95 * 140


def test_finished_rounds_leave_no_shuffle_files(spark):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def shuffled() -> set[str]:
        return {path for root in local.split(",") for path in glob(f"{root}/blockmgr-*/*/shuffle_*.data")}

    vectors = np.random.default_rng(2).normal(size=(500, 8)).tolist()
    before, as_set = shuffled(), spark.conf.get(setting, None)
    neighbours.build_graph(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"))
    for _ in range(50):  # files are deleted soon after a query, not within it
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(setting, None) == as_set
