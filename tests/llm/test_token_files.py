"""Token files: exact round trips of the coding and of whole tables."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardbook.llm import token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**63 - 1)), max_size=300))
def test_packed_ids_come_back(ids):
    words, wide = token_files.pack(np.array(ids, np.int64))
    assert token_files.unpack(words, wide, len(ids)).tolist() == ids


def test_small_ids_share_words():
    words, wide = token_files.pack(np.ones(600, np.int64))
    assert len(words) == 10 and len(wide) == 0


# Made-up texts: odd spacing, capitals, stops within words, control strings of tokenizers and letters with accents.
TEXTS = ["", None, " ", "Word word. WORD, wo.rd\n\nNew\tline", "it's a.'s don't,", "<|endoftext|> <|startoftext|>x", "Ünïcode İstanbul ΟΔΟΣ é.  x y\x1cz", "a" * 5000, "x. " * 40000, "😀.a,,b..c 12.5,3"]


@pytest.mark.parametrize("alike", [False, True])
def test_stored_documents_equal_direct_encoding(spark, scratch_dir, alike):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(MODEL)
    rows = [(7 * i % 31, text, "kept out") for i, text in enumerate(TEXTS * 3)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(5)
    folder = f"{scratch_dir}/tokens"
    token_files.write_corpus(table, folder, MODEL, end_id=2, alike=alike)
    found = token_files.read_corpus(spark, folder).orderBy("start").collect()
    checks = {(r.start, r.ids_crc32) for r in token_files.read_checksums(spark, folder).collect()}
    at = 0
    for row, (key, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (key, at, len(ids), ids)
        assert (at, zlib.crc32(np.array(ids, "<u4"))) in checks
        at += len(ids)


def test_null_and_repeated_keys_are_kept(spark, scratch_dir):
    table = spark.createDataFrame([(None, "b"), (None, "a"), (1, "b"), (1, "a"), (1, "a")], "doc_id bigint, text string")
    token_files.write_corpus(table, f"{scratch_dir}/tokens", MODEL, end_id=2)
    found = token_files.read_corpus(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 1, 1]
    assert [r.start for r in found] == [0, 2, 4, 6, 8] and found[2].ids == found[3].ids != found[4].ids


def test_empty_table(spark, scratch_dir):
    token_files.write_corpus(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch_dir}/tokens", MODEL, end_id=2)
    assert token_files.read_corpus(spark, f"{scratch_dir}/tokens").count() == 0


def test_forgetting_rare_words_changes_no_id(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "WORDS_KEPT", 3)
    with open(MODEL, encoding="utf-8") as file:
        memory = token_files.WordIds(file.read())
    once = [token_files.encode_texts(pa.array([text]), memory, 2)[0].tolist() for text in ("a b c d e", "c x y", "a c z", "a b c d e")]
    assert once[0] == once[3] and len(memory.place) <= 8


def test_new_words_reach_the_tokenizer_in_few_texts(monkeypatch):
    """The ids are those of each word alone, also where a word has the sign between words; words already known are not encoded again."""
    with open(MODEL, encoding="utf-8") as file:
        text = file.read()
    memory, given = token_files.WordIds(text), []
    encode = memory.encode
    monkeypatch.setattr(memory, "encode", lambda texts: given.extend(texts) or encode(texts))
    plain = [f"word{i}" for i in range(1000)]
    odd = ["", "|", "a|b", "<|endoftext|>", "\t", "don't", "́x", "12-7"]
    for words, most in ((plain, 10), (plain, 0), (odd, 1 + len(odd))):
        given.clear()
        places = memory.look_up(words)
        assert len(given) <= most
        assert [memory.ids[memory.bounds[p] : memory.bounds[p + 1]].tolist() for p in places] == encode(words)
    assert token_files.word_ids(text) is token_files.word_ids(text)
