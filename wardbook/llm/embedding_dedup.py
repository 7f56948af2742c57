"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

Vectors are scaled to length 1 and projected onto random directions; the
projections, shifted and cut into steps of equal width, give a vector's bucket
in each of several tables.  Close vectors share a bucket in at least one table
with high probability, and every pair that shares one is checked by its exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.buckets import paired_blocks
from wardbook.llm.components import connected_components, smallest_connected
from wardbook.session import work_root

# A pair with cosine 0.9 shares a bucket of one table with probability 0.09 and of
# some table with 0.99; unrelated vectors share one of a table with 0.0002.
TABLES = 48
PROJECTIONS = 12  # per table
STEP = 2.0
SEED = 11
MOST_IN_BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector can have a cosine: not null, all parts finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


_made: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}


def _directions(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if length not in _made:
        rng = np.random.default_rng(SEED)
        directions = np.rint(rng.normal(size=(length, TABLES * PROJECTIONS)) * 2**12)
        _made[length] = directions, rng.uniform(0, STEP, TABLES * PROJECTIONS), rng.integers(1, 1 << 62, PROJECTIONS) * 2 + 1
    return _made[length]


def bucket_codes(rows: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table.

    Vectors and directions are rounded to whole numbers whose products add up
    without error, so that a vector gets the same buckets in any batch.
    """
    directions, shift, odd = _directions(rows.shape[1])
    place = np.rint(rows * 2**20) @ directions / 2**32 + shift
    steps = np.floor(place / STEP).astype(np.int64).reshape(len(rows), TABLES, PROJECTIONS)
    return (steps * odd).sum(axis=2) * 64 + np.arange(TABLES)


def _buckets(vectors: pa.Array) -> pa.Array:
    out: list[np.ndarray | None] = [None] * len(vectors)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        for at in np.array_split(own := np.flatnonzero(lengths == n), -(-len(own) // 1000)):
            for i, codes in zip(at, bucket_codes(unit(as_matrix(vectors.take(pa.array(at))))), strict=True):
                out[i] = codes
    return pa.array(out, pa.list_(pa.int64()))


def _parts(blocks: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """The bounds between blocks, their members' fields, and where each member's numbers begin."""
    members = blocks.flatten()
    bounds = np.concatenate([[0], np.cumsum(blocks.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    fields = {name: members.field(name).to_numpy(zero_copy_only=False) for name in ("id", "copies", "table")}
    vectors = members.field("vector")
    begins = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return bounds, fields | {"numbers": vectors.flatten().to_numpy(zero_copy_only=False)}, begins


def _block(parts: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies, tables and vectors of block k.  Its vectors have one length."""
    bounds, fields, begins = parts
    a, b = bounds[k], bounds[k + 1]
    numbers = fields["numbers"][begins[a] : begins[b]].astype(np.float64)
    return fields["id"][a:b], fields["copies"][a:b], fields["table"][a:b], numbers.reshape(b - a, -1 if b > a else 0)


def _links(left: tuple, right: tuple, threshold: float) -> list[dict]:
    """Links of one pair of blocks: how many each vector gained, and a smaller one it hangs together with.

    A pair that already met in an earlier table has been counted there.
    """
    apart = len(right[0]) > 0
    ids, copies, tables, rows = (np.concatenate([x, y]) for x, y in zip(left, right)) if apart else left
    rows = unit(rows)
    a, b = slice(len(left[0])), slice(len(left[0]), len(ids)) if apart else slice(len(ids))
    linked = rows[a] @ rows[b].T >= threshold
    if not apart:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return []
    codes = bucket_codes(rows)
    for table in range(tables[0]):
        linked &= codes[a, table][:, None] != codes[b, table]
    one, other = np.nonzero(linked)
    gained = np.zeros(len(ids), np.int64)
    gained[a] += linked @ copies[b]
    if apart:
        gained[b] += copies[a] @ linked
    lowest = smallest_connected(len(ids), one, other + (len(left[0]) if apart else 0))
    return [{"id": int(ids[i]), "gained": int(gained[i]), "to": int(ids[lowest[i]])} for i in np.flatnonzero(gained)]


def near_duplicates(rows: DataFrame, threshold: float = 0.9, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """For every row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest key reachable over links, and ``kept`` marks the row that has this key.
    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, zero or not finite, and rows with a null key, have no links.
    """
    work_root(rows.sparkSession)
    whole = rows.select(key, F.col(vector).alias("vector"))
    valid = whole.where(usable(F.col("vector")) & F.col(key).isNotNull())
    distinct = valid.groupBy("vector").agg(F.min(key).alias("id"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("codes", F.arrow_udf(_buckets, "array<bigint>")("vector")).checkpoint()
    members = distinct.select("id", "vector", "copies", F.posexplode("codes").alias("table", "_code"))
    members = members.withColumn("_bucket", F.struct(F.size("vector"), "_code")).drop("_code")
    kind = pa.list_(pa.struct([("id", pa.int64()), ("gained", pa.int64()), ("to", pa.int64())]))

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        one, other = _parts(left), _parts(right)
        return pa.array([_links(_block(one, k), _block(other, k), threshold) for k in range(len(left))], kind)

    found = paired_blocks(members, "id", MOST_IN_BLOCK)
    found = found.select(F.explode(F.arrow_udf(compare, "array<struct<id:bigint,gained:bigint,to:bigint>>")("left", "right")).alias("l")).select("l.*").checkpoint()
    gained = found.groupBy("id").agg(F.sum("gained").alias("gained"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    # Only vectors with links or copies need to be looked up; all others stand alone.
    known = distinct.select("vector", "id", "copies").join(gained, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = known.where("copies > 1 OR gained IS NOT NULL").select(
        F.col("vector").alias("_same"),
        (F.coalesce("gained", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "id").alias("_component"))
    answered = whole.join(known, (F.col("vector") == F.col("_same")) & F.col(key).isNotNull(), "left")
    component = F.coalesce("_component", key)
    return answered.select(key, F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col(key) == component, F.lit(True)).alias("kept"))
