"""Text quality by nearest-neighbour voting in a latent semantic space.

The terms of a text are its words, hashed into a fixed number of places, patterns of three
neighbouring character kinds (lower case, upper case, digit, separator, ...) and words that repeat
one, two or three places later.  Words show what a text is about; the others show shouting, symbol noise, tables and loops in any
language.  Weighted term frequencies of a bounded sample of labelled texts are
reduced by a singular value decomposition.  Every text of a table is then
compared with all labelled vectors by exact cosine, in blocks, and its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.sampling import sample_per_class
from wardbook.llm.text_bytes import blocks_of_bytes, in_small_batches, utf8_slices

KINDS = 16
LAGS = (1, 2, 3)
SHAPES = KINDS**3 + len(LAGS)
WORDS = 2048  # places for hashed words
TERMS = SHAPES + WORDS
WORD_WEIGHT = 0.5  # of a word against a shape
# Upper case becomes lower case, and marks become blanks.
PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def _kinds() -> np.ndarray:
    """A character kind for each byte: letters, digits, blanks, single marks and groups of marks."""
    kind = np.zeros(256, np.uint16)
    groups = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",;:", b"!?", b"|", b"*#", b"$%&@", b"'\"()[]{}<>", b"-_/\\=+~^`"]
    for k, group in enumerate(groups, 1):
        kind[list(group)] = k
    kind[128:] = len(groups) + 1
    return kind


def term_counts(texts: pa.Array):
    """How often each term occurs in each whole text: yields a row of TERMS counts per text."""
    kinds = _kinds()
    data, offsets = utf8_slices(texts)
    for first, last in blocks_of_bytes(offsets, 4_000_000):
        start = offsets[first]
        own = kinds[data[start : offsets[last]]]
        codes = np.zeros(len(own), np.uint16)
        codes[: max(0, len(own) - 2)] = own[:-2] * KINDS**2 + own[1:-1] * KINDS + own[2:]
        for i in range(first, last):
            a, b = offsets[i], offsets[i + 1]
            row = np.bincount(codes[a - start : max(a, b - 2) - start], minlength=TERMS)
            whole = data[a:b].tobytes()
            words = whole.translate(PLAIN).split()
            row[SHAPES:] = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % WORDS, minlength=WORDS)
            words = whole.split()
            for k, lag in enumerate(LAGS):
                row[KINDS**3 + k] = sum(map(eq, words, words[lag:]))
            yield row


@dataclass
class LabelledSpace:
    """Labelled vectors in the latent space, and how to bring a text's term counts there."""

    terms: np.ndarray  # the terms seen in the sample
    weights: np.ndarray  # inverse document frequency of each
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of length 1
    labels: np.ndarray  # 0.0 or 1.0

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of rows of term counts; a text without known terms gets the zero vector."""
        return _unit(self.weigh(counts) @ self.axes)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """Roots of the terms' shares, words and shapes apart, times their weights."""
        shares = np.empty(counts.shape, np.float32)
        for part in (slice(SHAPES), slice(SHAPES, None)):
            shares[:, part] = counts[:, part] / np.maximum(counts[:, part].sum(axis=1, keepdims=True), 1)
        return np.sqrt(shares[:, self.terms]) * self.weights

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """The mean label of the nearest labelled vectors, weighted by cosine similarity."""
        cosines = np.maximum(vectors @ self.vectors.T, 0)
        k = min(neighbours, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(cosines, near, axis=1).astype(np.float64)
        total = weight.sum(axis=1)
        votes = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-9, votes, self.labels.mean()), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def leading_axes(rows: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration: columns of length 1."""
    count = min(count, *rows.shape)
    axes = np.random.default_rng(3).normal(size=(rows.shape[1], min(2 * count, *rows.shape))).astype(np.float32)
    for _ in range(turns):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turned = np.linalg.svd(rows @ axes, full_matrices=False)
    return np.ascontiguousarray((axes @ turned.T)[:, :count])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, dimensions: int = 32, text: str = "text", key: str = "doc_id") -> LabelledSpace | None:
    """Build the space from at most ``per_class`` texts of each label; None without labels.

    ``labels`` has a row (key, label) with label 0 or 1 for documents that may be learned from.
    Terms are counted where the texts lie; only counts reach the caller.
    """
    def sparse(texts: pa.Array) -> pa.Array:
        found = [(at := np.flatnonzero(row), row[at]) for row in term_counts(texts)]
        terms = pa.array([at for at, _ in found], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([terms, pa.array([n for _, n in found], pa.list_(pa.int64()))], ["term", "n"])

    sample = sample_per_class(in_small_batches(docs).where(F.col(text).isNotNull()), labels.where("label IN (0, 1)"), per_class, key)
    rows = sample.select("_class", key, F.arrow_udf(sparse, "term array<bigint>, n array<bigint>")(F.col(text)).alias("_terms")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r[0], r[1]))
    counts = np.zeros((len(rows), TERMS), np.float32)
    for row, (_, _, terms) in zip(counts, rows, strict=True):
        row[terms["term"]] = terms["n"]
    seen = (counts > 0).sum(axis=0)
    terms = np.flatnonzero(seen)
    weights = (1 + np.log(len(rows) / seen[terms])).astype(np.float32) * np.where(terms < SHAPES, 1, WORD_WEIGHT).astype(np.float32)
    labels = np.array([r[0] for r in rows], np.float64)
    space = LabelledSpace(terms, weights, np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), labels)
    space.axes = leading_axes(_unit(space.weigh(counts)), dimensions)
    space.vectors = space.place(counts)
    return space


def rate(docs: DataFrame, space: LabelledSpace | None, neighbours: int = 15, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are scored.  A null or empty text has no neighbours and gets
    the sample's share of label 1; without any labels every score is 0.5.
    Columns of these two names are replaced.
    """
    if space is None:
        return docs.withColumns({"score": F.lit(0.5), "predicted": F.lit(int(threshold <= 0.5))})

    def score(texts: pa.Array) -> pa.Array:
        out, block = [], []
        for row in term_counts(texts):
            block.append(row)
            if len(block) == 200:
                out.append(space.vote(space.place(np.array(block)), neighbours))
                block = []
        if block:
            out.append(space.vote(space.place(np.array(block)), neighbours))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    rated = in_small_batches(docs).withColumn("score", F.arrow_udf(score, "double")(F.col(text)))
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
