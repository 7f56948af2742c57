"""Mix a corpus to target weights with soft domain membership.

A classifier fitted on a labelled table gives every document its probability of
belonging to each domain.  A document's rate says how often it enters the
mixture.  The rates are found by projected-gradient least squares: the tokens
expected from each domain, summed over all documents, should meet the target
totals, and no rate may fall below a bound (zero at least).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.sampling import sample_per_class
from wardbook.llm.text_bytes import blocks_of_bytes, in_small_batches, utf8_slices
from wardbook.session import work_root

FEATURES = 2048


def letter_patterns(texts: pa.Array):
    """For each whole text: its number of words, and how often each hashed run of three bytes occurs."""
    data, offsets = utf8_slices(texts)
    for first, last in blocks_of_bytes(offsets, 4_000_000):
        start = offsets[first]
        own = data[start : offsets[last]].astype(np.uint16)
        codes = np.zeros(len(own), np.uint16)
        codes[: max(0, len(own) - 2)] = (own[:-2] * 40503 + own[1:-1] * 30011 + own[2:] * 12289) >> 5
        blank = own <= 32
        begins = ~blank
        begins[1:] &= blank[:-1]
        words = np.concatenate([[0], np.cumsum(begins)])
        for i in range(first, last):
            a, b = offsets[i] - start, offsets[i + 1] - start
            joined = int(a > 0 and b > a and not blank[a - 1] and not blank[a])  # the text before has no blank at its end
            yield int(words[b] - words[a]) + joined, np.bincount(codes[a : max(a, b - 2)], minlength=FEATURES)


def _scaled(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / max(1, counts.sum()))


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray  # (FEATURES + 1) x domains; the last row is the bias

    def posterior(self, counts: np.ndarray) -> np.ndarray:
        scores = _scaled(counts) @ self.weights[:-1] + self.weights[-1]
        e = np.exp(scores - scores.max())
        return e / e.sum()


def fit_domains(docs: DataFrame, labels: DataFrame, per_domain: int = 500, steps: int = 300, text: str = "text", key: str = "doc_id") -> DomainModel | None:
    """Softmax regression on at most ``per_domain`` labelled texts of each domain; None without any.

    ``labels`` has a row (key, label) with the domain of each document that may be learned from.
    """
    def patterns(texts: pa.Array) -> pa.Array:
        return pa.array([_scaled(counts).astype(np.float32).tobytes() for _, counts in letter_patterns(texts)], pa.binary())

    sample = sample_per_class(in_small_batches(docs).where(F.length(text) > 0), labels, per_domain, key)
    rows = sample.select("_class", key, F.arrow_udf(patterns, "binary")(F.col(text))).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r[0], r[1]))
    domains = sorted({r[0] for r in rows})
    x = np.column_stack([np.array([np.frombuffer(r[2], np.float32) for r in rows]), np.ones(len(rows), np.float32)])
    y = np.array([domains.index(r[0]) for r in rows])
    truth = np.eye(len(domains), dtype=np.float32)[y] / np.bincount(y)[y][:, None] / len(domains)
    weights, speed = np.zeros((x.shape[1], len(domains)), np.float32), 0.0
    for _ in range(steps):
        e = np.exp((scores := x @ weights) - scores.max(axis=1, keepdims=True))
        speed = 0.9 * speed - 4.0 * (x.T @ (e / e.sum(axis=1, keepdims=True) * truth.sum(axis=1, keepdims=True) - truth) + 1e-5 * weights)
        weights = weights + speed
    return DomainModel(domains, weights)


def add_posteriors(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add ``_mix``: the text's tokens (words) and its probability of each domain."""
    def of(texts: pa.Array) -> pa.Array:
        found = [(words, model.posterior(counts)) for words, counts in letter_patterns(texts)]
        shares = pa.array([p for _, p in found], pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array([w for w, _ in found], pa.int64()), shares], ["tokens", "posterior"])

    return in_small_batches(docs).withColumn("_mix", F.arrow_udf(of, "tokens bigint, posterior array<double>")(F.col(text)))


def _rate(steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given gradient steps, each projected onto the bound."""
    def after(rate: Column, step: list[float]) -> Column:
        change = reduce(lambda a, b: a + b, [F.col("_mix.posterior")[k] * float(s) for k, s in enumerate(step)])
        return F.greatest(rate + change, F.lit(float(least)))

    return reduce(after, steps, F.lit(0.0))


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0, rounds: int = 12, tolerance: float = 1e-4) -> list[list[float]]:
    """Gradient steps after which the expected domain totals are as near the target weights as they get.

    ``members`` holds ``_mix``.  The whole mixture is as large as it must be for
    the most over-represented domain to stay in full.  Only sums per domain
    reach the caller.  The gradient is scaled by the domains' second moments, so that
    without the bound the first step would be the last.
    """
    p, n, k = F.col("_mix.posterior"), F.col("_mix.tokens"), len(targets)
    moments = members.agg(*[F.sum(n * p[i]) for i in range(k)], *[F.sum(n * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
    if moments[0] is None or not any(moments[:k]):
        return [[1.0] * k]
    have, square = np.array(moments[:k]), np.array(moments[k:]).reshape(k, k)
    weight = np.array(targets) / sum(targets)
    goal = weight * np.max(have[weight > 0] / weight[weight > 0])
    back = np.linalg.pinv(square, rcond=1e-9)
    steps, best = [(back @ goal).tolist()], None
    for _ in range(rounds):
        got = np.array(members.select(F.col("_mix"), _rate(steps, least).alias("_r")).agg(*[F.sum(F.col("_r") * n * p[i]) for i in range(k)]).first())
        error = float(np.abs(goal - got).sum() / goal.sum())
        if best is None or error < best[0] - tolerance:
            best = error, list(steps)
        else:
            break
        if error < tolerance:
            break
        steps.append((back @ (goal - got)).tolist())
    return best[1]


def mix(docs: DataFrame, model: DomainModel | None, targets: dict[str, float], least: float = 0.0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``tokens``, ``posterior`` (by domain), ``rate`` and ``copies`` to every document.

    ``copies`` is the rate rounded up or down by a fixed draw from the key, so
    that its mean is the rate.  With ``least`` = 1 no document is lost and thin
    domains repeat.  Domains without a target have target weight 0.  Null and
    empty texts have no tokens, and a rate like any other text.  Without a model, or if no
    known domain has a target, every rate is 1.  Columns of these four names are replaced.
    """
    wanted = [float(targets.get(d, 0.0)) for d in model.domains] if model else []
    if not any(wanted):
        return docs.withColumns({"tokens": F.lit(None).cast("long"), "posterior": F.lit(None).cast("map<string,double>"), "rate": F.lit(1.0), "copies": F.lit(1)})
    work_root(docs.sparkSession)
    members = add_posteriors(docs.select(text), model, text).select("_mix").checkpoint()
    steps = fit_rates(members, wanted, least)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return add_posteriors(docs, model, text).withColumns({
        "tokens": F.col("_mix.tokens"),
        "posterior": F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("_mix.posterior")),
        "rate": _rate(steps, least),
    }).withColumn("copies", F.floor(F.col("rate") + draw).cast("int")).drop("_mix")


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every row as often as its ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(0))))).where("copies > 0").drop("_copy")
