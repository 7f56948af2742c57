"""Near-duplicate texts by SimHash fingerprints and bit-sliced comparison.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's word
shingles.  Fingerprints that differ in few bits agree in some of their parts
(pigeonhole principle), so only those that share such parts are compared.
There, bits are stored in planes: one machine word holds the same bit
of 64 fingerprints, and bitwise counters add up 64 distances at once.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.buckets import paired_blocks
from wardbook.llm.components import connected_components, smallest_connected
from wardbook.llm.text_bytes import in_small_batches, utf8_slices
from wardbook.session import work_root

BITS = 64
SEED = 42
MOST_IN_BLOCK = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no word.

    A-Z count as a-z; words are separated by ASCII white space.  A text of
    fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[:ends[shingle - 1] - 1], SEED)]
    hashes += [digest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[shingle:])]
    own = np.array(hashes, np.uint64)
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(own), 1 << 16):
        votes += np.unpackbits(own[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(own), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Add the 64-bit ``fingerprint`` of every whole text as a long; a null text counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_slices(texts)
        found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets, offsets[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return in_small_batches(docs).withColumn("fingerprint", F.arrow_udf(of, "bigint")(F.col(text)))


def close_pairs(queries: np.ndarray, query_block: np.ndarray, members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) at most ``radius`` bits apart.

    ``members`` is (blocks x 64) fingerprints; query i is compared with block
    ``query_block[i]``.  Plane k holds bit k of a block's 64 members in one
    word.  The distances are counted in ``counter``, bit by bit with carries, until all
    of a block's exceed the radius.
    """
    planes = np.stack([np.packbits((members >> np.uint64(k)) & np.uint64(1) != 0, axis=1, bitorder="little").view(np.uint64)[:, 0] for k in range(BITS)])
    ask, block = np.arange(len(queries)), query_block
    far = np.zeros(len(queries), np.uint64)
    counter = [np.zeros(len(queries), np.uint64) for _ in range((radius + 1).bit_length())]
    for k in range(BITS):
        carry = planes[k][block] ^ (np.uint64(0) - ((queries[ask] >> np.uint64(k)) & np.uint64(1)))
        for bit, old in enumerate(counter):
            counter[bit], carry = old ^ carry, old & carry
        beyond = ~np.uint64(0)
        for bit, now in enumerate(counter):
            beyond = beyond & (now if (radius + 1) >> bit & 1 else ~now)
        far |= beyond
        if k % 8 == 7:
            open_ = far != ~np.uint64(0)
            ask, block, far, counter = ask[open_], block[open_], far[open_], [c[open_] for c in counter]
    row, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return ask[row], block[row] * BITS + lane


def _links_within(left: pa.Array, right: pa.Array, radius: int) -> list[list[dict]]:
    """For each pair of blocks, links that join all of its close fingerprints (not every pair)."""
    out = []
    for near, other in zip(left.to_pylist(), right.to_pylist(), strict=True):
        both = near + other
        prints = np.array([m["fingerprint"] for m in both], np.int64).view(np.uint64)
        held = np.arange(len(near), len(both)) if other else np.arange(len(both))
        blocks = -(-len(held) // BITS)
        members = np.resize(prints[held], (blocks, BITS))  # the last block is filled up with repeats
        queries = np.repeat(np.arange(len(near)), blocks)
        a, b = close_pairs(prints[queries], np.tile(np.arange(blocks), len(near)), members, radius)
        lowest = smallest_connected(len(both), queries[a], held[b % len(held)])
        out.append([{"a": both[i]["id"], "b": both[k]["id"]} for i, k in enumerate(lowest) if i != k])
    return out


def group_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Group ids whose fingerprints are linked by steps of at most ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with an ``id``.  The
    bits are cut into radius + 2 parts; two fingerprints within the radius
    agree in at least two of them.  Returns node, component for linked ids.
    """
    parts = radius + 2
    edges = [BITS * k // parts for k in range(parts + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(parts), 2)]
    keys = [F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m))) for n, m in enumerate(masks)]
    members = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("_bucket"))

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array(_links_within(left, right, radius), kind)

    found = paired_blocks(members, "id", MOST_IN_BLOCK).select(F.explode(F.arrow_udf(compare, "array<struct<a:bigint,b:bigint>>")("left", "right")).alias("l"))
    return connected_components(found.select("l.a", "l.b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Class of every text: columns ``key``, ``fingerprint`` (hex) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links.  Every row is
    answered, repeated ones too.  Null and empty texts share fingerprint 0.  A row with a null key joins
    its text's class but links no others; alone, its class is null.
    """
    work_root(docs.sparkSession)
    prints = add_fingerprints(docs.select(key, text), shingle, text).drop(text).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("id"))
    groups = group_fingerprints(distinct.where("id IS NOT NULL"), radius)
    classes = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
