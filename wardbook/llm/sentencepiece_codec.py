"""Encode and decode text with a SentencePiece BPE model by suffix-array matching.

Texts fall apart into words, and words wherever no piece holds the two characters
side by side.  The distinct parts of a batch are joined into one text with a suffix array.
Every vocabulary piece is looked up in it by binary search, which gives all
places where the piece occurs.  Each place is an edge over the text; edges are
sorted by position and relaxed from left to right.  Byte-pair encoding has one
property that makes this exact: a row of pieces is the encoding of a text if and only if
each two neighbours are the encoding of their own joined text.  So
one piece per position survives, whose neighbours fit.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.text_bytes import blocks_of_bytes, in_small_batches, utf8_slices

SPACE = "▁"
LONGEST = 16
BYTES_AT_ONCE = 2_000_000  # of text whose new words are collected
WORDS_KEPT = 200_000  # with their pieces, for the texts that follow
LETTERS_AT_ONCE = 400_000  # of distinct words in one suffix array
PAIRS_KEPT = 1 << 20  # pairs of pieces of which is remembered whether they fit together; a power of two
NEVER = np.float64(np.inf)


class PieceTable:
    """The vocabulary of a model file, with what is needed to tell which pieces can stand together.

    Works for BPE models with byte fallback, an identity normaliser and a leading space, as many
    published language models use.  Anything else is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        spec = pb.ModelProto.FromString(model)
        norm, trainer = spec.normalizer_spec, spec.trainer_spec
        if trainer.model_type != 2 or not trainer.byte_fallback or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only BPE models with byte fallback, identity normaliser and leading space are supported")
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == 1}
        self.bytes_at = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == 6}
        self.text = [b"" if p.type in (2, 3) else bytes([int(p.piece[1:-1], 16)]) if p.type == 6 else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.space = normal[SPACE]
        runs = {len(p): i for p, i in normal.items() if not p.strip(SPACE)}
        self.spaces = _joined_spaces(runs)
        rank = {p: -spec.pieces[i].score for p, i in normal.items() if i == self.space or i not in runs.values()}
        inner = {c for p in rank if len(p) > 1 for c in p}
        letters = sorted({*inner, *(p for p in rank if len(p) == 1)})
        # Letters without an id of their own get one beyond the vocabulary; they are written as bytes.
        self.size = len(spec.pieces)
        self.beyond = [c for c in letters if c not in normal]
        ids = normal | {c: self.size + 1 + k for k, c in enumerate(self.beyond)}
        self.unknown = self.size  # any other character
        # Numbers of characters, from 2 on in the order of the letters; 1 for any other.
        self.code_of = np.ones(max(map(ord, letters)) + 2, np.int32)
        self.code_of[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)

        self.count = total = self.size + 1 + len(self.beyond)
        self.born = np.full(total, -1.0)  # when the piece comes to be: its rank, -1 for letters
        self.halves = np.full((2, total), -1, np.int64)  # what it is joined from
        joins: dict[int, float] = {}
        usable = []
        for piece, when in rank.items():
            own = ids[piece]
            if len(piece) > 1:
                for k in range(1, len(piece)):
                    if (a := ids.get(piece[:k])) is not None and (b := ids.get(piece[k:])) is not None:
                        joins[a * total + b] = when
                last = _last_join(piece, rank)
                if last is None:
                    continue  # never the outcome of joining its letters
                self.born[own], self.halves[:, own] = when, (ids[last[0]], ids[last[1]])
            usable.append((piece, own))
        usable += [(c, ids[c]) for c in self.beyond]
        keys = np.array(sorted(joins), np.int64)
        self.join_keys = np.append(keys, np.iinfo(np.int64).max)
        self.join_ranks = np.append([joins[int(k)] for k in keys], NEVER)
        self.piece_ids = np.array([i for _, i in usable], np.int64)
        self.lengths = np.ones(total, np.int64)
        self.lengths[self.piece_ids] = [len(p) for p, _ in usable]
        self.spelled = np.zeros((len(usable), LONGEST), np.int32)
        for row, (piece, _) in zip(self.spelled, usable, strict=True):
            row[: len(piece)] = self.code_of[[ord(c) for c in piece]]
        self.beside = np.zeros(PAIRS_KEPT, bool)
        for piece in rank:
            codes = self.code_of[[ord(c) for c in piece]]
            self.beside[_pair_place(codes[:-1], codes[1:])] = True
        self.lines_apart = "\n" not in inner
        self.index = None
        self.pairs = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"index": None, "pairs": None}  # what is remembered stays where it is

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fit_together``, with a memory: each pair has one place in it, which it may lose to another pair."""
        if self.pairs is None:
            self.pairs = np.full(PAIRS_KEPT, -1, np.int64)  # twice the pair's number, plus 1 if it fits
        pair = left * self.count + right
        place = (pair * 0x9E3779B97F4A7C1 >> 20) & (PAIRS_KEPT - 1)
        seen = self.pairs[place]
        new = np.flatnonzero(seen >> 1 != pair)
        if len(new):
            seen[new] = 2 * pair[new] + self.fit_together(left[new], right[new])
            self.pairs[place[new]] = seen[new]
        return (seen & 1).astype(bool)

    def fit_together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether byte-pair encoding of each two pieces' joined text keeps the border between them.

        Both pieces are taken apart again, the youngest join first.  The border
        falls if the parts next to it could have been joined while both existed.
        """
        fits = np.ones(len(left), bool)
        at = np.arange(len(left))
        left_end, right_end = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            key = left * self.count + right
            found = np.searchsorted(self.join_keys, key)
            join = np.where(self.join_keys[found] == key, self.join_ranks[found], NEVER)
            # Of equal ranks the place further left is joined first.
            broken = (join < left_end) & (join <= right_end) & (join < NEVER)
            fits[at[broken]] = False
            left_born, right_born = self.born[left], self.born[right]
            go = ~broken & ((left_born >= 0) | (right_born >= 0))
            at, left, right, left_end, right_end, left_born, right_born = (x[go] for x in (at, left, right, left_end, right_end, left_born, right_born))
            undo_left = left_born > right_born
            left_end, right_end = np.where(undo_left, left_born, left_end), np.where(undo_left, right_end, right_born)
            left, right = np.where(undo_left, self.halves[1, left], left), np.where(undo_left, right, self.halves[0, right])
        return fits

    def letter_codes(self, points: np.ndarray) -> np.ndarray:
        return self.code_of[np.minimum(points, len(self.code_of) - 1)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and how many each word has.  Parts that words share are matched once."""
        points = _code_points(words)
        codes = self.letter_codes(points)
        ends = np.flatnonzero(points == ord(" "))
        # Some pairs share a place, so a few cuts are missed, which does no harm.
        cuts = ~self.beside[_pair_place(codes[:-1], codes[1:])]
        cuts[ends[:-1]] = cuts[ends - 1] = False
        cuts = np.flatnonzero(cuts) + 1
        parts = pc.split_pattern(pa.array([_text(np.insert(points, cuts, ord(" "))[:-1])], pa.large_string()), " ").flatten().dictionary_encode()
        ids, bounds = self.match(_strings(parts.dictionary))
        part = parts.indices.to_numpy()
        size = np.diff(bounds)[part]
        last = np.searchsorted(cuts, ends) + np.arange(1, len(words) + 1)
        return ids[_places(bounds[part], size)], np.diff(np.concatenate([[0], np.cumsum(size)])[last], prepend=0)

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and the bounds between words."""
        points = _code_points(words)
        codes = self.letter_codes(points)
        ends = np.flatnonzero(points == ord(" "))
        codes[ends] = 0
        order = suffix_array(codes)
        low, high = occurrences(codes, order, self.spelled)
        counts = high - low
        piece = np.repeat(self.piece_ids, counts)
        start = order[np.arange(counts.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)]
        strange = np.flatnonzero(codes == 1)
        piece, start = np.append(piece, np.full(len(strange), self.unknown)), np.append(start, strange)

        begins = np.concatenate([[0], ends[:-1] + 1])
        offset = np.arange(len(codes)) - np.repeat(begins, ends + 1 - begins)
        by = _order(offset[start])
        piece, start = piece[by], start[by]
        steps = np.searchsorted(offset[start], np.arange(int(offset.max(initial=0)) + 1))
        reached = np.full(len(codes) + 1, -1, np.int64)  # the last piece of each prefix
        for a, b in zip(steps, [*steps[1:], len(start)]):
            own, at = piece[a:b], start[a:b]
            if a:
                keep = self.fit(reached[at], own)
                own, at = own[keep], at[keep]
            reached[at + self.lengths[own]] = own

        # From each word's end, go back over the pieces that lead there.
        chosen = np.full(len(codes), -1, np.int64)
        at, first = ends[ends > begins], begins[ends > begins]
        while len(at):
            own = reached[at]
            at = at - self.lengths[own]
            chosen[at] = own
            at, first = at[at > first], first[at > first]
        at = np.flatnonzero(chosen >= 0)
        return self._as_bytes(np.searchsorted(ends, at), chosen[at], points[at], len(words))

    def _as_bytes(self, word: np.ndarray, own: np.ndarray, points: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Write pieces beyond the vocabulary as the bytes of their character."""
        strange = own >= self.size
        if strange.any():
            spelled = [[self.bytes_at[b] for b in chr(c).encode("utf-8", "replace")] for c in points[strange]]
            times = np.ones(len(own), np.int64)
            times[strange] = [len(s) for s in spelled]
            own, word, strange = np.repeat(own, times), np.repeat(word, times), np.repeat(strange, times)
            own[strange] = [b for s in spelled for b in s]
        return own, np.searchsorted(word, np.arange(words + 1))

    def join_spaces(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join single spaces in a row into the longest runs, from the left, but none across the bounds between texts."""
        single = np.flatnonzero(ids == self.space)
        opens = np.zeros(len(ids) + 1, bool)
        opens[bounds] = True
        first = np.flatnonzero((np.diff(single, prepend=-2) > 1) | opens[single])
        if len(first) == len(single):
            return ids, bounds
        length, most = np.diff(first, append=len(single)), self.spaces.shape[1]
        before = np.arange(len(single)) - np.repeat(first, length)
        ids[single] = self.spaces[np.minimum(np.repeat(length, length) - before // most * most, most), before % most]
        kept = ids >= 0
        return ids[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the bounds between texts; null and empty texts have none."""
        texts = texts.fill_null("").cast(pa.large_string())
        # Each word but those that open a line has a space before it.
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n") if self.lines_apart else texts, " ")
        words = split.flatten().dictionary_encode()
        number = words.indices.to_numpy()
        place = self.look_up(_strings(words.dictionary), np.bincount(number, minlength=len(words.dictionary)))[number]
        size = self.size_of[place]
        last = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
        size[last[:-1][pc.equal(texts, "").to_numpy(zero_copy_only=False)]] = 0
        first = np.cumsum(self.size_of) - self.size_of
        return self.join_spaces(self.flat[_places(first[place], size)], np.concatenate([[0], np.cumsum(size)])[last])

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of every text; None stays None, an empty text has no pieces."""
        ids, bounds = self.encode_texts(pa.array(texts, pa.string()))
        return [None if text is None else ids[a:b] for text, a, b in zip(texts, bounds, bounds[1:])]

    def look_up(self, words: list[str], uses: np.ndarray) -> np.ndarray:
        """Places of distinct ``words``, which are used so many times.

        Words are remembered from call to call; beyond a limit, those used most stay.
        """
        if self.index is None:
            self.index, self.flat, self.size_of, self.uses = defaultdict(count().__next__), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        elif len(self.index) > WORDS_KEPT:
            self.forget_rare_words(WORDS_KEPT // 2)
        known = len(self.index)
        place = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        self.uses = np.append(self.uses, np.zeros(len(self.index) - known, np.int64))
        self.uses[place] += uses
        new = [word if self.lines_apart and word[:1] == "\n" else SPACE + word for word in islice(self.index, known, None)]
        parts, sizes = [self.flat], [self.size_of]
        for a, b in blocks_of_bytes(np.cumsum([0, *map(len, new)]), LETTERS_AT_ONCE):
            ids, size = self.encode_words(new[a:b])
            parts.append(ids.astype(np.int32))
            sizes.append(size)
        self.flat, self.size_of = np.concatenate(parts), np.concatenate(sizes)
        return place

    def forget_rare_words(self, most: int) -> None:
        """Keep words that were used more than once, at most ``most`` of them, and their pieces."""
        often = np.flatnonzero(self.uses > 1)
        if len(often) > most:
            often = np.sort(often[np.argpartition(-self.uses[often], most)[:most]])
        words = [*self.index]
        self.index = defaultdict(count(len(often)).__next__, zip(map(words.__getitem__, often.tolist()), range(len(often))))
        first, size = (np.cumsum(self.size_of) - self.size_of)[often], self.size_of[often]
        self.flat = self.flat[_places(first, size)]
        self.size_of, self.uses = size, self.uses[often] // 2  # old uses count less and less

    def decode(self, ids) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _code_points(words: list[str]) -> np.ndarray:
    """The characters of all words, with a space after each word."""
    return np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32)


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist


def _pair_place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) * 4099 + right) & (PAIRS_KEPT - 1)


def _text(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


def _places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places from each first one on, ``size`` of them, one row after another."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def _joined_spaces(runs: dict[int, int]) -> np.ndarray:
    """Row n has the pieces of n spaces, then -1.  ``runs`` has the piece of each length.

    Runs have the lowest score of all: they are joined last, from the left.  The last row is the longest run that comes to be.
    """
    rows, most = [], 1
    for n in range(1, max(runs) + 1):
        parts = [1] * n
        while (k := next((k for k in range(len(parts) - 1) if parts[k] + parts[k + 1] in runs), None)) is not None:
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        rows.append([runs[length] for length in parts])
        most = n if len(parts) == 1 else most
    return np.array([[-1] * most, *([*row, *[-1] * most][:most] for row in rows[:most])], np.int32)


def _last_join(piece: str, rank: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that byte-pair encoding joins last when it makes this piece, if it does."""
    parts, last = list(piece), None
    while len(parts) > 1:
        best = min((rank.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if best[0] == NEVER:
            return None
        k = best[1]
        last = parts[k], parts[k + 1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return last


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Places of a text in the order of the next LONGEST codes from there, by doubling the compared length."""
    rank, span = codes.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[: max(0, len(rank) - span)] = rank[span:]
        key = rank * (int(rank.max(initial=0)) + 1) + ahead
        order = _order(key)
        span *= 2
        if span >= LONGEST:
            return order
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in sorted order.  Key and place are sorted as one number where both fit, which is much faster."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def occurrences(codes: np.ndarray, order: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each zero-padded row of ``pieces``, the range of ``order`` whose suffixes begin with it.

    Codes are written with their high byte first, so that rows of them can be compared as byte strings.
    """
    kind = np.dtype(">u2" if max(codes.max(initial=0), pieces.max(initial=0)) < 0xFFFF else ">u4")
    padded = np.concatenate([codes, np.zeros(LONGEST, codes.dtype)]).astype(kind)
    text = f"S{LONGEST * kind.itemsize}"
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, LONGEST)[order].view(text).ravel()
    lowest = pieces.astype(kind)
    highest = np.where(pieces > 0, lowest, np.iinfo(kind).max).astype(kind)
    return np.searchsorted(suffixes, lowest.view(text).ravel()), np.searchsorted(suffixes, highest.view(text).ravel(), side="right")


def load_pieces(path: str) -> PieceTable:
    """Read a model file where the job is submitted; executors get the table with the job."""
    with open(path, "rb") as f:
        return PieceTable(f.read())


def encode(docs: DataFrame, pieces: PieceTable, text: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of every whole text; null for a null text.  A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def ids(texts: pa.Array) -> pa.Array:
        table = shared.value  # the same for all tasks of a Python worker, with the words that it remembers
        parts, bounds = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first, last in blocks_of_bytes(utf8_slices(texts)[1], BYTES_AT_ONCE):
            own, ends = table.encode_texts(texts[first:last])
            parts.append(own)
            bounds.append(ends[1:] + bounds[-1][-1])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(bounds), pa.int32()), pa.array(np.concatenate(parts)), mask=texts.is_null())

    return in_small_batches(docs).withColumn("ids", F.arrow_udf(ids, "array<int>")(F.col(text)))


def decode(encoded: DataFrame, pieces: PieceTable, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for; null for null ids.  A column named ``to`` is replaced."""
    table = pa.array(pieces.text, pa.large_binary())

    def texts(rows: pa.Array) -> pa.Array:
        return join_pieces(rows, table)

    return in_small_batches(encoded).withColumn(to, F.arrow_udf(texts, "string")(F.col(ids)))


def join_pieces(rows: pa.Array, table: pa.Array) -> pa.Array:
    """The text of each row of piece ids, without the space before it; bytes that are no UTF-8 become U+FFFD."""
    bounds = np.cumsum([0, *rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
    _, offsets, data = table.take(rows.flatten()).buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds] if bounds[-1] else bounds
    data = np.frombuffer(data, np.uint8) if ends[-1] else np.zeros(0, np.uint8)
    begins = ends[:-1][ends[:-1] < ends[1:]]
    spaces = begins[data[begins] == ord(" ")]
    data, ends = np.delete(data, spaces), ends - np.searchsorted(spaces, ends)
    whole = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    try:
        whole = whole.cast(pa.string())
    except pa.ArrowInvalid:
        whole = pa.array([text.decode("utf-8", "replace") for text in whole.to_pylist()], pa.string())
    return pc.if_else(rows.is_valid(), whole, None) if rows.null_count else whole
