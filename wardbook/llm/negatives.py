"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of whole-number vectors, computed exactly by the method of
the Four Russians.  For every eight dimensions of an anchor, a table holds the sum of
each of the 256 subsets of its parts.  A candidate's parts are cut into bit planes, and
eight dimensions of one plane form a byte, which is a place in that table.
Adding up the places found, and doubling the sum from plane to plane, gives the score without a multiplication.

Anchors are a stated set of rows; each is compared with all others.  They are handled in
slices of bounded size, which are sent to all tasks, so candidates are read where they lie and never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook.session import work_root

ANCHORS_AT_ONCE = 16_000  # anchors in a slice, about; 8 MB of parts at 64 dimensions
ANCHORS_IN_TABLE = 256  # anchors whose subset sums are held at once
ROWS_AT_ONCE = 4_000
NOTHING = 1 - 2**63  # below every score


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight columns: the sums of all 256 subsets, for every anchor (groups x 256 x anchors)."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows in two's complement, one bit plane after another from the sign on (planes x groups x rows, as bytes)."""
    top = int(np.abs(rows).max(initial=0)).bit_length()
    planes = [np.packbits(((rows >> bit) & 1).astype(np.uint8).reshape(len(rows), -1, 8), axis=2, bitorder="little")[:, :, 0] for bit in range(top, -1, -1)]
    return np.stack(planes).transpose(0, 2, 1)


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors (rows x anchors)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for k, plane in enumerate(planes):
        total += total
        for places, table in zip(plane, sums, strict=True):
            if k == 0:
                total -= table[places]  # the sign's plane counts negative
            else:
                total += table[places]
    return total


def _width(batch: np.ndarray, width: int) -> np.ndarray:
    """Cut or fill rows with zeros to ``width`` columns."""
    return np.pad(batch[:, :width], ((0, 0), (0, max(0, width - batch.shape[1]))))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of any lengths as rows of ``width`` numbers; missing parts count as zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == lengths[0]).all():
        return _width(vectors.flatten().to_numpy().reshape(len(lengths), -1), width)
    rows = np.zeros((len(lengths), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        part = vector.values.to_numpy()[:width]
        row[: len(part)] = part
    return rows


class Best:
    """The ``k`` highest scores of each of several searches so far; ties go to the smaller key."""

    def __init__(self, searches: int, k: int):
        self.scores = np.full((searches, k), NOTHING)
        self.keys = np.full((searches, k), np.iinfo(np.int64).max)

    def offer(self, at: slice, scored: np.ndarray, allowed: np.ndarray, keys: np.ndarray) -> None:
        """Take in rows (searches x rows, in ascending order of ``keys``) where ``allowed``."""
        k = self.scores.shape[1]
        lowest = np.iinfo(scored.dtype).min
        left = np.where(allowed, scored, lowest)
        searches = np.arange(len(left))
        found_scores, found_keys = [self.scores[at]], [self.keys[at]]
        for _ in range(min(k, left.shape[1])):
            place = left.argmax(axis=1)  # the first of equal ones, so the smallest key
            top = left[searches, place]
            if (top == lowest).all():
                break
            found_scores.append(np.where(top == lowest, NOTHING, top.astype(np.int64))[:, None])
            found_keys.append(np.where(top == lowest, np.iinfo(np.int64).max, keys[place])[:, None])
            left[searches, place] = lowest
        merged, names = np.concatenate(found_scores, axis=1), np.concatenate(found_keys, axis=1)
        order = np.lexsort((names, -merged), axis=1)[:, :k]
        self.scores[at], self.keys[at] = np.take_along_axis(merged, order, 1), np.take_along_axis(names, order, 1)

    def as_batch(self) -> pa.RecordBatch:
        search, _ = found = np.nonzero(self.scores > NOTHING)
        return pa.RecordBatch.from_pydict({"search": search, "key": self.keys[found], "score": self.scores[found]})


def _scan(rows: DataFrame, anchors: dict[str, np.ndarray], searches: int, k: int, offer: Callable) -> DataFrame:
    """Score all rows against a slice of anchors; each task returns the best it has seen for each search."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        parts, best = own["parts"], Best(searches, k)
        widest = float(np.abs(parts).max(initial=0)) * parts.shape[1]
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                keys, labels, vectors = (column.slice(at, ROWS_AT_ONCE) for column in batch.columns)
                order = np.argsort(keys.to_numpy(), kind="stable")
                keys, labels = keys.to_numpy()[order], labels.to_numpy(zero_copy_only=False)[order]
                matrix = _matrix(vectors, parts.shape[1])[order]
                planes = bit_planes(matrix)
                # Half as wide numbers do, and are faster, where no sum can exceed them.
                kind = np.int32 if widest * 2.0 ** len(planes) < 2**30 else np.int64
                for a in range(0, len(parts), ANCHORS_IN_TABLE):
                    block = slice(a, a + ANCHORS_IN_TABLE)
                    offer(best, own, block, scores(planes, subset_sums(parts[block].astype(kind))).T, keys, labels)
        yield best.as_batch()

    return rows.mapInArrow(scan, "search bigint, key bigint, score bigint")


def _ranked(found: DataFrame, k: int, *search: str) -> DataFrame:
    order = Window.partitionBy(*search).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, closest: int = 80, key: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score close to it.

    ``vector`` holds whole numbers (see :mod:`wardbook.llm.fixed_point`) and ``key`` too; ``is_anchor`` is a
    condition on the given columns.  An anchor's positives are the ``positives`` highest-scoring other rows of its
    label.  A negative has another label and at least ``closest`` percent of the positive's score, but not more than all of it.
    Equal scores are ordered by key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows with a null key, label, vector or part take no part.  Missing parts of shorter vectors count as zero.  Rows that share
    a key are candidates of their own, but not for an anchor with that key, and count as one anchor (the one with the
    smallest label, then vector).  Without anchors or fitting rows the result is empty.
    """
    spark = rows.sparkSession
    folder = f"{work_root(spark)}/wardbook/hard-negatives/{uuid.uuid4().hex}"
    valid = F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    own = rows.where(valid).select(F.col(key).cast("bigint").alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<bigint>").alias("vector"))
    stated = rows.where(valid & is_anchor).groupBy(F.col(key).cast("bigint").alias("key")).agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).cast("array<bigint>").alias("vector"))).alias("_own"))
    stated = stated.select("key", "_own.*")
    stated.write.parquet(f"{folder}/anchors")
    stated = spark.read.parquet(f"{folder}/anchors")
    slices = -(-stated.count() // ANCHORS_AT_ONCE)
    shape = "anchor_id bigint, positive_id bigint, positive_score bigint, key bigint, score bigint"
    spark.createDataFrame([], shape).write.parquet(f"{folder}/found")

    def offer_positives(best: Best, anchors: dict, block: slice, scored: np.ndarray, keys: np.ndarray, labels: np.ndarray) -> None:
        best.offer(block, scored, (anchors["labels"][block, None] == labels) & (anchors["keys"][block, None] != keys), keys)

    def offer_negatives(best: Best, anchors: dict, block: slice, scored: np.ndarray, keys: np.ndarray, labels: np.ndarray) -> None:
        other = anchors["labels"][block, None] != labels
        a, b, _ = block.indices(len(anchors["keys"]))
        for place in range(positives):
            # Whole-number bounds: closest/100 of the positive's score, rounded up, and that score.
            least, most = anchors["least"][block, place, None], anchors["most"][block, place, None]
            near = other & (scored >= least) & (scored <= most)
            if near.any():
                best.offer(slice(place * len(anchors["keys"]) + a, place * len(anchors["keys"]) + b), scored, near, keys)

    for number in range(slices):
        chosen = stated.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == number).orderBy("key").toArrow().combine_chunks()
        n = len(chosen)
        if n == 0:
            continue
        vectors = chosen["vector"].chunk(0)
        width = -(-max(vectors.value_lengths().to_numpy(zero_copy_only=False).max(), 1) // 8) * 8
        anchors = {"keys": chosen["key"].to_numpy(), "labels": chosen["label"].to_numpy(), "parts": _matrix(vectors, width)}
        # At most ``positives`` rows for each anchor of the slice.
        best = _ranked(_scan(own, anchors, n, positives, offer_positives), positives, "search").toArrow()
        search, place = best["search"].to_numpy(), best["rank"].to_numpy() - 1
        least, most, names = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
        most[search, place], names[search, place] = best["score"].to_numpy(), best["key"].to_numpy()
        least[search, place] = -(-closest * best["score"].to_numpy() // 100)
        found = _scan(own, anchors | {"least": least, "most": most}, n * positives, negatives, offer_negatives)
        pairs = pa.table({"search": np.arange(n * positives), "anchor_id": np.tile(anchors["keys"], positives), "positive_id": names.T.ravel(), "positive_score": most.T.ravel()})
        found.join(spark.createDataFrame(pairs), "search").select("anchor_id", "positive_id", "positive_score", "key", "score").write.mode("append").parquet(f"{folder}/found")
    top = _ranked(spark.read.schema(shape).parquet(f"{folder}/found"), negatives, "anchor_id", "positive_id")
    return top.select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
