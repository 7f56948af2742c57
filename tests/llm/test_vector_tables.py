"""Whitening and hard negatives against plain numpy, odd rows included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardbook.llm import negatives, whitening
from wardbook.llm.fixed_point import fixed_point


def _table(spark, rows, more=""):
    return spark.createDataFrame(rows, f"vec_id bigint, label int, vector array<double>, component string{more}")


def test_fixed_point_refuses_unusable_parts_and_bounds_large_ones(spark):
    rows = [(1, 0, [0.5, -0.26], ""), (2, 0, None, ""), (3, 0, [1.0, None], ""), (4, 0, [float("nan")], ""), (5, 0, [float("-inf")], ""), (6, 0, [1e30, -1e30], ""), (7, 0, [], "")]
    found = {r.vec_id: r.x for r in _table(spark, rows).select("vec_id", fixed_point(F.col("vector"), 4).alias("x")).collect()}
    assert found == {1: [2, -2], 2: None, 3: None, 4: None, 5: None, 6: [2**26, -(2**26)], 7: []}


@pytest.mark.parametrize("common", [0, 10**6])
def test_whitened_components_match_a_direct_decomposition(spark, common):
    rng = np.random.default_rng(5)
    data = rng.integers(-300, 300, (240, 9)) * np.arange(1, 10) + common
    data[40:80] = data[0]  # repeated rows
    rows = [(i, [int(x) for x in row]) for i, row in enumerate(data)] + [(900, None), (901, [1, None]), (902, [5]), (903, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(40)
    found = whitening.whiten(table, components=4).toPandas().sort_values(["vec_id", "component"])
    n, sums = len(data), data.sum(axis=0)
    away = (n * data - sums) / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert list(found.vec_id.unique()) == list(range(n)) and (found.n == n).all()
    got = found.whitened.to_numpy().reshape(n, 4)
    expected = away @ axes[:, :4] / np.sqrt(values[:4])
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    np.testing.assert_allclose(found.explained.to_numpy()[:4], values[:4] / values.sum(), rtol=1e-10)
    assert found.identity_error.max() < 1e-10
    assert [int(x) for x in found.deviation[found.component == 1]] == [int(x) for x in ((n * data - sums) ** 2).sum(axis=1)]


def test_whitening_without_variance_gives_no_rows(spark):
    shape = "vec_id bigint, vector array<bigint>, component string"
    assert whitening.whiten(spark.createDataFrame([], shape).drop("component")).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [3, 4])], "vec_id bigint, vector array<bigint>")).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, [3, 4]) for i in range(9)], "vec_id bigint, vector array<bigint>")).count() == 0


def test_deviations_beyond_64_bits_stay_exact(spark):
    data = [(i, [(-1) ** i * 2**31 + i, i]) for i in range(50)]
    found = whitening.whiten(spark.createDataFrame(data, "vec_id bigint, vector array<bigint>")).where("component = 1").collect()
    sums = [sum(v[d] for _, v in data) for d in range(2)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: sum((50 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in data}


def _brute(rows, positives, negatives_, closest):
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        score = lambda row: sum(a * b for a, b in zip(vector, row[2]))
        others = sorted((r for r in rows if r[0] != anchor), key=lambda r: (-score(r), r[0]))
        for p in [r for r in others if r[1] == label][:positives]:
            near = [r for r in others if r[1] != label and closest * score(p) <= 100 * score(r) <= 100 * score(p)]
            out += [(anchor, p[0], k, r[0], score(p), score(r)) for k, r in enumerate(near[:negatives_], 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 200, 2**26])  # small numbers give many ties, large ones need 64 bits
def test_hard_negatives_match_brute_force(spark, largest):
    rng = np.random.default_rng(largest)
    rows = [(i, int(rng.integers(0, 3)), [int(x) for x in rng.integers(-largest, largest + 1, 11)]) for i in range(150)]
    table = spark.createDataFrame(rows + [(None, 1, rows[0][2]), (500, None, rows[0][2]), (510, 1, None), (520, 1, [1, None])], "vec_id bigint, label int, vector array<bigint>")
    found = negatives.hard_negatives(table.repartition(7), F.col("vec_id") % 10 == 0, positives=3, negatives=4, closest=60)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 3, 4, 60)


def test_anchors_in_several_slices(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 4)
    monkeypatch.setattr(negatives, "ANCHORS_IN_TABLE", 3)
    rows = [(i, i % 2, [i % 5, i % 7, 3]) for i in range(120)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, "vec_id bigint, label int, vector array<bigint>"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 5, 5, 80)


def test_hard_negatives_of_odd_tables(spark):
    shape = "vec_id bigint, label string, vector array<bigint>, key string"
    condition = F.col("vec_id") % 10 == 0
    assert negatives.hard_negatives(spark.createDataFrame([], shape), condition).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame([(10, "a", [1], "x")], shape), condition).count() == 0
    # A repeated row is a candidate of its own; the anchor's own copy is not.
    rows = [(10, "a", [4], "x"), (10, "a", [4], "x"), (11, "a", [4, 9], None), (12, "b", [4], "y"), (12, "b", [4], "y"), (13, "b", [], "y")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, shape), condition).collect()
    assert sorted(map(tuple, found)) == [(10, 11, 1, 12, 16, 16), (10, 11, 2, 12, 16, 16)]
