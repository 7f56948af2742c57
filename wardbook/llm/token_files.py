"""Store documents as token ids in word-aligned blocks, and read them back.

Ids are packed by the Simple-8b scheme: the top four bits of each 64-bit word
select how many ids share its other 60 bits, and in how many bits each.  An id that
needs more than 60 bits is an escape: its word holds a place in the block's list
of wide ids.  A block holds whole documents and the offsets between them, so all
of its words are decoded at once, and any document can be cut out afterwards.

A stored corpus is a folder of two Parquet tables, so it can lie in any storage that
Spark reaches, and a failed task leaves nothing half written:

``blocks``  part, start (ids of the part before the block), keys, offsets (between
            documents, in ids), words (little-endian, 8 bytes each), wide (likewise)
``parts``   part, start (ids of the corpus before the part), n_ids

Parts, and the blocks in them, follow the order of the keys.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wardbook.llm.text_bytes import blocks_of_bytes, in_small_batches, utf8_slices

# Bits of each id in a word, by selector; selector 0 marks an escape.
WIDTHS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD = 60
COUNTS = np.array([1, *(PAYLOAD // width for width in WIDTHS[1:])])  # ids in a word, by selector
TEXT_IN_BLOCK = 1 << 22  # bytes of text that one block takes, unless a single document is longer
WORDS_KEPT = 800_000  # words whose ids a Python worker remembers
WORDS_AT_ONCE = 100  # new words that the tokenizer gets in one text
BETWEEN = "|"  # stands between them there


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words and the wide ids of a block; ``ids`` are whole numbers from 0 to 2**63 - 1."""
    ids = np.asarray(ids, np.int64)
    n = len(ids)
    # From 2**53 on this may be one bit too many, which costs room but no id.
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    selector = np.zeros(n, np.uint8)
    # The most bits of any id in the next so many, for as many as each selector packs.
    most, seen = np.concatenate([bits, np.zeros(PAYLOAD, np.uint8)]), 1
    for s in range(len(WIDTHS) - 1, 0, -1):  # wider ones first, so the fullest that fits remains
        further = int(COUNTS[s]) - seen
        most, seen = np.maximum(most[: len(most) - further], most[further:]), seen + further
        np.copyto(selector, s, where=most[:n] <= WIDTHS[s])
    first = _stops(COUNTS[selector])
    chosen = selector[first]
    words = np.zeros(len(first), np.uint64)
    padded = np.concatenate([ids, np.zeros(PAYLOAD, np.int64)]).astype(np.uint64)
    for s in np.unique(chosen).tolist():
        mine = np.flatnonzero(chosen == s)
        if s == 0:
            words[mine] = np.arange(len(mine))
            continue
        for k in range(PAYLOAD // WIDTHS[s]):
            words[mine] |= padded[first[mine] + k] << np.uint64(k * WIDTHS[s])
        words[mine] |= np.uint64(s << PAYLOAD)
    return words, ids[first[chosen == 0]]


def _stops(steps: np.ndarray) -> np.ndarray:
    """Where one comes by, from place 0 on, if place i leads to i + steps[i].

    Strides of two, four, ... steps are worked out for all places at once, so only long ones are taken one by one.
    """
    n = len(steps)
    strides = [np.append(np.minimum(np.arange(n) + steps, n), n)]
    for _ in range(5):
        strides.append(strides[-1][strides[-1]])
    at, stops = 0, []
    long = strides.pop()
    while at < n:
        stops.append(at)
        at = int(long[at])
    stops = np.array(stops, np.int64)
    for stride in reversed(strides):
        stops = np.stack([stops, stride[stops]], axis=1).ravel()
    return stops[stops < n]


def unpack(words: np.ndarray, wide: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` put into a block."""
    selector = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.int64)
    for s in np.unique(selector).tolist():
        mine = np.flatnonzero(selector == s)
        if s == 0:
            ids[first[mine]] = wide[words[mine].astype(np.int64)]
            continue
        mask = np.uint64((1 << WIDTHS[s]) - 1)
        for k in range(PAYLOAD // WIDTHS[s]):
            ids[first[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[s])) & mask
    return ids[:n]


class WordIds:
    """Ids of single words by a tokenizer, given as the text of its JSON file.

    Words stay known from block to block.  Once there are more than ``WORDS_KEPT``,
    only those of the latest block do, which has the frequent ones.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        mark = self.encode([BETWEEN])[0]
        self.between = mark[0] if len(mark) == 1 else -1  # without an id of its own, it separates nothing
        self.place: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next place
        self.ids, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        """Places of ``words``; the ids of place p are ``ids[bounds[p]:bounds[p + 1]]``."""
        if len(self.place) > WORDS_KEPT:
            known = [word for word in words if word in self.place]
            kept = np.array([self.place[word] for word in known], np.int64)
            sizes = np.diff(self.bounds)[kept]
            self.ids = self.ids[runs(self.bounds[kept], sizes)]
            self.bounds = np.concatenate([[0], np.cumsum(sizes)])
            self.place = defaultdict(count(len(known)).__next__, zip(known, range(len(known))))
        before = len(self.place)
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        if len(self.place) > before:
            ids, sizes = self.encode_words([*islice(self.place, before, None)])
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        return places

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [each.ids for each in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        A text of many words takes the tokenizer less time than as many texts.  Where a word
        has the id of the sign between them, the words of its text are encoded one by one.
        """
        parts, sizes = [], []
        groups = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        for group, found in zip(groups, self.encode([f" {BETWEEN} ".join(group) for group in groups])):
            ids = np.array(found, np.int64)
            marks = np.flatnonzero(ids == self.between)
            if len(marks) == len(group) - 1:
                parts.append(np.delete(ids, marks))
                sizes.append(np.diff(marks, prepend=-1, append=len(ids)) - 1)
            else:
                single = self.encode(group)
                parts.append(np.fromiter(chain.from_iterable(single), np.int64))
                sizes.append(np.array([len(own) for own in single], np.int64))
        return np.concatenate(parts), np.concatenate(sizes)


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The memory of this Python worker, which the tasks that it runs one after another share."""
    return WordIds(tokenizer)


def runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each begin on, ``sizes`` of them, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_texts(texts: pa.Array, memory: WordIds, end_id: int, alike: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts, each followed by ``end_id``, and the offsets between the texts.

    Every distinct word is encoded once (see :func:`write_corpus` for what this asks of the tokenizer).
    """
    lines = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "\n", " ")
    if alike:
        lines = pc.ascii_lower(pc.replace_substring_regex(lines, r"(\pL)([^\s\pL\pN\pM'<|>])", r"\1 \2"))
    split = pc.split_pattern(lines, " ")
    words = split.flatten().dictionary_encode()
    place = memory.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
    sizes = np.diff(memory.bounds)[place]
    ids = memory.ids[runs(memory.bounds[place], sizes)]
    last_word = np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
    closes = np.concatenate([[0], np.cumsum(sizes)])[last_word]
    offsets = np.concatenate([[0], closes + np.arange(1, len(texts) + 1)])
    return np.insert(ids, closes, end_id), offsets


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", alike: bool = False) -> None:
    """Encode ``text`` and store the ids under ``folder`` in ascending order of ``key``.

    ``tokenizer`` is a JSON file of the tokenizers library whose tokens never
    span white space.  With ``alike``, it also has to fold case and to cut signs off letters (other than ' < | >, which contractions and special tokens have);
    "Word" and "word." then share the work of encoding "word".  A null or empty text is stored as ``end_id`` alone.  Rows with a null
    key come first; rows with the same key are kept, ordered by text.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, start, part = word_ids(shared.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            keys, texts = batch.columns
            for a, b in blocks_of_bytes(utf8_slices(texts)[1], TEXT_IN_BLOCK):
                ids, offsets = encode_texts(texts.slice(a, b - a), memory, end_id, alike)
                words, wide = pack(ids)
                row = [[part], [start], [keys.slice(a, b - a).to_pylist()], [offsets], [words.tobytes()], [wide.tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(value, kind) for value, kind in zip(row, kinds, strict=True)], names)
                start += len(ids)

    kind = docs.schema[key].dataType
    schema = T.StructType().add("part", T.LongType()).add("start", T.LongType()).add("keys", T.ArrayType(kind)).add("offsets", T.ArrayType(T.LongType()))
    schema = schema.add("words", T.BinaryType()).add("wide", T.BinaryType())
    names = schema.fieldNames()
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(field.dataType) for field in schema]
    ordered = in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(blocks, schema).write.parquet(f"{folder}/blocks")
    # One row for each part, whatever the number of documents.
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(F.element_at("offsets", -1)).alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids").write.parquet(f"{folder}/parts")


def _read(spark: SparkSession, folder: str, key: str, name: str, kind: str, answer: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    """Decode all blocks: key, start and n_tokens of each document, and what ``answer`` makes of the block's ids and offsets."""

    def documents(words: pa.Array, wide: pa.Array, offsets: pa.Array) -> pa.Array:
        out = []
        for w, big, bounds in zip(words, wide, offsets, strict=True):
            bounds = bounds.values.to_numpy()
            ids = unpack(np.frombuffer(w.as_buffer(), np.uint64), np.frombuffer(big.as_buffer(), np.int64), bounds[-1])
            out.append(answer(ids, bounds))
        sizes = np.concatenate([[0], np.cumsum([len(values) for values in out])])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.concat_arrays(out))

    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = spark.read.parquet(f"{folder}/parts").select("part", F.col("start").alias("_part_start"))
    answers = blocks.join(parts, "part").withColumn("_answer", F.arrow_udf(documents, f"array<{kind}>")("words", "wide", "offsets"))
    each = answers.select("_part_start", "start", "offsets", F.posexplode(F.arrays_zip("keys", "_answer")).alias("_i", "_doc"))
    begin, end = F.get("offsets", F.col("_i")), F.get("offsets", F.col("_i") + 1)
    return each.select(F.col("_doc.keys").alias(key), (F.col("_part_start") + F.col("start") + begin).alias("start"), (end - begin).alias("n_tokens"), F.col("_doc._answer").alias(name))


def read_corpus(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every stored document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""

    def cut(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    return _read(spark, folder, key, "ids", "array<bigint>", cut)


def read_checksums(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Like :func:`read_corpus`, with ``ids_crc32`` instead of the ids: the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""

    def check(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        narrow = ids.astype("<u4")
        return pa.array([zlib.crc32(narrow[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())

    return _read(spark, folder, key, "ids_crc32", "bigint", check)
