"""Language identification with a small byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes.  Each byte becomes a
short vector, filters of several widths slide over them, each filter's largest
answer in a window is kept (max pooling), and a softmax layer turns these into
language probabilities.  It is trained in numpy on a bounded sample of labelled
texts and applied to every window of every text, in batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.sampling import sample_per_class
from wardbook.llm.text_bytes import blocks_of_bytes, in_small_batches, utf8_slices

WINDOW = 240  # bytes; a multiple of every filter width
WIDTHS = (2, 3, 5)
FILTERS = 16  # per width
BYTE_DIMS = 8
# First letter and number of letters of a part of Unicode: Latin, Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, Hiragana, Chinese, Korean.
ALPHABETS = [(0x61, 26), (0x3B1, 25), (0x430, 32), (0x5D0, 27), (0x627, 36), (0x905, 53), (0xE01, 46), (0x3042, 80), (0x4E00, 5000), (0xAC00, 5000)]  # first letter, letters
UNKNOWN = "und"


@dataclass
class ByteNet:
    """Weights of the network; ``languages`` names the softmax outputs."""

    languages: list[str]
    embed: np.ndarray  # 256 x BYTE_DIMS, the row of the padding byte 0 stays zero
    filters: list[np.ndarray]  # per width: (width * BYTE_DIMS) x FILTERS
    bias: np.ndarray  # one per filter
    out: np.ndarray  # all filters x languages
    out_bias: np.ndarray
    _steps: dict = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, languages: list[str], seed: int) -> "ByteNet":
        rng = np.random.default_rng(seed)
        embed = rng.normal(0, 0.5, (256, BYTE_DIMS)).astype(np.float32)
        embed[0] = 0
        filters = [rng.normal(0, (w * BYTE_DIMS) ** -0.5, (w * BYTE_DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        out = rng.normal(0, n**-0.5, (n, len(languages))).astype(np.float32)
        return cls(languages, embed, filters, np.zeros(n, np.float32), out, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest answer in each window, and at which byte if ``where``.

        Filters of width w are applied as w matrix products, one for each
        remainder of the start position, so nothing is copied for overlaps.
        """
        n = len(windows)
        flat = np.zeros(windows.size + max(WIDTHS), np.uint8)
        flat[: windows.size] = windows.reshape(-1)
        vectors = np.take(self.embed, flat, axis=0, mode="clip")
        best, at = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            top, place = None, None
            for shift in range(width):
                answers = vectors[shift : shift + windows.size].reshape(-1, width * BYTE_DIMS) @ weights
                # beyond shift 0, the last filter place of a window would reach into the next one
                answers = answers.reshape(n, WINDOW // width, FILTERS)[:, : WINDOW // width - (shift > 0)]
                high = _max_over_places(answers)
                if where:
                    arg = answers.argmax(axis=1) * width + shift
                    place = arg if top is None else np.where(high > top, arg, place)
                top = high if top is None else np.maximum(top, high)
            best.append(top)
            at.append(place)
        return np.concatenate(best, axis=1), np.concatenate(at, axis=1) if where else None

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled, _ = self.pooled(windows)
        return _softmax(np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias)

    def learn(self, windows: np.ndarray, classes: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on the cross-entropy of a batch."""
        n = len(windows)
        pooled, at = self.pooled(windows, where=True)
        hidden = np.maximum(pooled + self.bias, 0)
        error = _softmax(hidden @ self.out + self.out_bias)
        error[np.arange(n), classes] -= 1
        error /= n
        back = (error @ self.out.T) * (hidden > 0)
        embed_gradient = np.zeros_like(self.embed)
        for k, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            seen = windows[np.arange(n)[:, None, None], at[:, own, None] + np.arange(width)]
            patches = self.embed[seen].reshape(n, FILTERS, width * BYTE_DIMS)
            to_bytes = (back[:, own, None] * weights.T).reshape(-1, BYTE_DIMS)
            flat = seen.reshape(-1)
            for dim in range(BYTE_DIMS):
                embed_gradient[:, dim] += np.bincount(flat, to_bytes[:, dim], 256)
            self._adam(f"filter{k}", weights, np.einsum("nf,nfd->df", back[:, own], patches), rate)
        embed_gradient[0] = 0
        self._adam("out", self.out, hidden.T @ error, rate)
        self._adam("out_bias", self.out_bias, error.sum(axis=0), rate)
        self._adam("bias", self.bias, back.sum(axis=0), rate)
        self._adam("embed", self.embed, embed_gradient, rate)

    def _adam(self, name: str, weights: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        t, mean, square = self._steps.get(name, (0, 0.0, 0.0))
        t, mean, square = t + 1, 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        self._steps[name] = t, mean, square
        weights -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)


def _max_over_places(answers: np.ndarray) -> np.ndarray:
    """The maximum over axis 1, by folding its halves onto each other: much faster than max() on short rows."""
    while (places := answers.shape[1]) > 1:
        answers = np.maximum(answers[:, : (places + 1) // 2], answers[:, places // 2 :])
    return answers[:, 0]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the given texts, zero-padded at each text's end, and how many each text has."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    starts = np.concatenate([[0], np.cumsum(counts)]) * WINDOW
    out = np.zeros(int(starts[-1]), np.uint8)
    for i in np.flatnonzero(counts):
        out[starts[i] : starts[i] + lengths[i]] = data[offsets[i] : offsets[i + 1]]
    return out.reshape(-1, WINDOW), counts


def sample_labelled(docs: DataFrame, per_language: int, pieces: int, text: str = "text", language: str = "lang", key: str = "doc_id") -> list[tuple[str, str]]:
    """At most ``per_language`` texts of each language, as ``pieces`` window-long parts each.

    Rows are picked by a hash of the key, so the sample does not depend on row order.
    """
    known = docs.where(F.length(text) > 0)
    sample = sample_per_class(known.select(key, text), known.select(key, F.col(language).alias("label")), per_language, key)
    span = F.greatest(F.length(text) - WINDOW, F.lit(0))
    parts = [F.substring(F.col(text), (1 + span * (i / max(1, pieces - 1))).cast("int"), F.lit(WINDOW)) for i in range(pieces)]
    rows = sample.select("_class", F.array_distinct(F.array(*parts)).alias("_parts")).collect()
    return sorted((r[0], part) for r in rows for part in r[1] if part)


def strangers(examples: list[tuple[str, str]], seed: int = 11) -> list[tuple[str, str]]:
    """A text of no learned language for each example, labelled 'und', so that a network can learn to reject.

    Each letter of the example becomes another one throughout, of the same or of another alphabet.
    """
    rng, out = np.random.default_rng(seed), []
    for k, (_, part) in enumerate(examples):
        letters = sorted({c for c in part.lower() if c.isalpha()})
        first, size = ALPHABETS[k // 2 % len(ALPHABETS)] if k % 2 else ALPHABETS[0]
        drawn = [chr(first + n) for n in rng.permutation(max(size, len(letters)))]
        cipher = dict(zip(letters, drawn))
        cipher |= {c.upper(): new.upper() for c, new in cipher.items()}
        out.append((UNKNOWN, "".join(cipher.get(c, c) for c in part)))
    return out


def train(examples: list[tuple[str, str]], steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 7) -> ByteNet | None:
    """Fit the network to (language, text part) pairs; None if there are none.

    Languages are drawn equally often, and some parts are shortened so that
    short texts are recognised too.
    """
    if not examples:
        return None
    languages = sorted({language for language, _ in examples})
    data = np.zeros((len(examples), WINDOW), np.uint8)
    for row, (_, part) in zip(data, examples, strict=True):
        own = np.frombuffer(part.encode()[:WINDOW], np.uint8)
        row[: len(own)] = own
    classes = np.array([languages.index(language) for language, _ in examples])
    members = [np.flatnonzero(classes == c) for c in range(len(languages))]
    net, rng = ByteNet.fresh(languages, seed), np.random.default_rng(seed)
    if len(languages) == 1:
        return net
    for step in range(steps):
        drawn = rng.integers(0, len(languages), batch)
        rows = np.array([members[c][rng.integers(len(members[c]))] for c in drawn])
        windows = data[rows]
        for k in np.flatnonzero(rng.random(batch) < 0.3):
            windows[k, int(rng.integers(20, WINDOW)) :] = 0
        net.learn(windows, drawn, rate * (1 - 0.9 * step / steps))
    net._steps.clear()
    return net


def identify(docs: DataFrame, net: ByteNet | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    The probabilities of a text's windows are averaged, weighted by their
    bytes.  A text that is null or has no letter gets 'und' and score 0, and so does every
    text if there was nothing to learn from.  Columns of these two names are replaced.
    """
    languages = net.languages if net else []

    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_slices(texts)
        sums = np.zeros((len(texts), len(languages)), np.float64)
        for first, last in blocks_of_bytes(offsets, 400_000):
            windows, counts = cut_windows(data, offsets[first : last + 1])
            rows = np.repeat(np.arange(first, last), counts)
            for k in range(0, len(windows), 2000):
                part = windows[k : k + 2000]
                weight = (part != 0).sum(axis=1)[:, None]
                np.add.at(sums, rows[k : k + 2000], net.probabilities(part) * weight)
        total = sums.sum(axis=1)
        best = sums.argmax(axis=1)
        score = np.where(total > 0, sums[np.arange(len(sums)), best] / np.maximum(total, 1e-12), 0.0)
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(np.clip(score, 0, 1))], ["best", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    kind = T.StructType([T.StructField("best", T.IntegerType()), T.StructField("score", T.DoubleType())])
    answers = in_small_batches(docs).withColumns({"_said": F.arrow_udf(predict, kind)(F.col(text)), "_letter": has_letter})
    name = F.element_at(F.array(*map(F.lit, languages)), F.col("_said.best") + 1)
    return answers.withColumns({
        "lang_pred": F.when(F.col("_letter"), name).otherwise(UNKNOWN),
        "score": F.when(F.col("_letter"), F.col("_said.score")).otherwise(0.0),
    }).drop("_said", "_letter")
