"""Text operators on small made-up texts, odd rows included."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from wardbook.llm import html_text, language_id, mixing, quality, sentencepiece_codec, simhash, text_bytes

ENGLISH = "the old man walked along the river and thought about the weather of that day "
GERMAN = "der alte Mann ging am Fluss entlang und dachte über das Wetter dieses Tages nach "
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, " ".join((ENGLISH if k % 2 else GERMAN).split()[k % 5 :] * (1 + k % 4)), "en" if k % 2 else "de", "x") for k in range(60)]
    odd = [(100, None, "en", None), (101, "", None, None), (102, "12 345 --", "de", None), (103, ENGLISH * 4000, None, None), (103, ENGLISH * 4000, None, None), (None, "the river", None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_languages_of_whole_texts(spark, docs):
    net = language_id.train(language_id.sample_labelled(docs.where("doc_id < 40"), 20, pieces=2), steps=150)
    found = [(r.doc_id, r.lang, r.lang_pred, r.score) for r in language_id.identify(docs, net).collect()]
    assert len(found) == 66
    assert all(lang == said for key, lang, said, _ in found if key is not None and key < 60)
    assert {said for key, _, said, _ in found if key in (100, 101, 102)} == {"und"}
    assert {said for key, _, said, _ in found if key == 103} == {"en"}
    assert all(0 <= score <= 1 for *_, score in found)


def test_nothing_to_learn_from(spark, docs):
    empty = docs.limit(0)
    assert language_id.train(language_id.sample_labelled(empty, 20, pieces=2)) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    assert quality.fit(empty, spark.createDataFrame([], "doc_id long, label int")) is None
    assert {r.score for r in quality.rate(docs, None).collect()} == {0.5}
    assert {r.copies for r in mixing.mix(docs, None, {"en": 1.0}).collect()} == {1}
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_votes(spark):
    good = [(k, " ".join(ENGLISH.split()[k % 7 :]), None, None) for k in range(0, 40)]
    poor = [(k, " ".join(w.upper() + "!!" for w in ENGLISH.split()[k % 7 :]), None, None) for k in range(40, 80)]
    docs = spark.createDataFrame([*good, *poor, (90, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(80) if k % 2], "doc_id long, label int")
    found = {r.doc_id: (r.score, r.predicted) for r in quality.rate(docs, quality.fit(docs, labels)).collect()}
    assert all(found[k][1] == int(k < 40) for k in range(80))
    assert 0 <= found[90][0] <= 1


def test_spam_is_told_by_its_words(spark):
    # Both kinds of text are made up for the test; they differ in their words only.
    good, spam = "river weather garden letter winter village bridge morning".split(), "casino jackpot bonus credit lottery discount viagra voucher".split()
    texts = [" ".join(words[(k * j + j // 3) % 8] for j in range(1, 60)) + "." for k in range(1, 41) for words in (good, spam)]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(50)], "doc_id long, label int")
    assert all(r.predicted == 1 - r.doc_id % 2 for r in quality.rate(docs, quality.fit(docs, labels)).collect())


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs):
    more = spark.createDataFrame([(200 + k, ENGLISH * 30 + f"ending {k}", None, None) for k in range(30)], SCHEMA)
    rows = docs.unionByName(more).collect()
    found = simhash.near_duplicates(docs.unionByName(more), shingle=3, radius=2).collect()
    prints = [slow_fingerprint(r.text) for r in rows]
    assert sorted(f"{p:016x}" for p in prints) == sorted(r.fingerprint for r in found)
    group = {p: {p} for p in prints}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                joined = group[a] | group[b]
                for member in joined:
                    group[member] = joined
    smallest = {p: min((r.doc_id for r, q in zip(rows, prints) if q in group[p] and r.doc_id is not None), default=None) for p in group}
    assert all(r.component_id == smallest[int(r.fingerprint, 16)] for r in found)


def test_mixture_meets_its_targets(spark, docs):
    labels = docs.where("doc_id < 60").select("doc_id", F.col("lang").alias("label"))
    model = mixing.fit_domains(docs, labels)
    known = docs.where("doc_id < 60 AND (lang = 'en' OR doc_id < 20)")
    mixed = mixing.mix(known, model, {"en": 0.5, "de": 0.5}, least=1.0).cache()
    tokens = {r[0]: r[1] for r in mixed.groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens"))).collect()}
    assert abs(tokens["en"] / tokens["de"] - 1) < 0.1
    assert mixed.agg(F.min("rate"), F.min("copies")).first() == (1.0, 1)
    assert mixed.where(F.size(F.split("text", " ")) != F.col("tokens")).count() == 0
    assert mixing.repeat_by_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, library = sentencepiece_codec.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "   two  spaces ", "a\n\n\tb", "x\x00y", "日本語 🎉 мир", "aaaa" * 40, "1234.5 don't", "Über Étage " * 9, " " * 50]
    rows = docs.unionByName(spark.createDataFrame([(300 + k, t, None, None) for k, t in enumerate(texts)], SCHEMA))
    for r in sentencepiece_codec.decode(sentencepiece_codec.encode(rows, pieces), pieces).collect():
        assert r.decoded == r.text
        assert r.ids == (None if r.text is None else library.encode(r.text))


def test_long_pieces_and_forgotten_words(monkeypatch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, library = sentencepiece_codec.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    longest = [p.decode() for p in pieces.text if len(p.decode("utf-8", "replace")) >= 14]
    monkeypatch.setattr(sentencepiece_codec, "WORDS_KEPT", 20)
    for k in range(0, len(longest), 15):
        text = ENGLISH + "".join(longest[k : k + 15]) + GERMAN
        assert pieces.encode_batch([text, None, text])[2].tolist() == library.encode(text)
        assert len(pieces.index) < 20 + 60


def test_parts_of_words_are_matched_once(monkeypatch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, library = sentencepiece_codec.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    matched, match = [], pieces.match
    monkeypatch.setattr(pieces, "match", lambda parts: matched.extend(parts) or match(parts))
    text = "river river, river. river; river\nriver river\u00e9\u65e5"
    for _ in range(2):
        assert pieces.encode_batch([text])[0].tolist() == library.encode(text)
    assert matched.count("\u2581river") == 1


def test_short_texts_and_any_number_of_spaces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert sentencepiece_codec.load_pieces(path).encode_batch(["a"])[0].tolist() == library.encode("a")
    texts = [text for n in range(1, 50) for text in (" " * n, "a" + " " * n + "b", "a" + " " * n + "\n" + " " * n, " " * n + "\u65e5")]
    assert [ids.tolist() for ids in sentencepiece_codec.load_pieces(path).encode_batch(texts)] == library.encode(texts)


def test_pieces_that_are_no_text():
    table = pa.array([b"", b" a", b"\xc3", b"\xa9", b" "], pa.large_binary())
    rows = pa.array([[1, 1], None, [], [2, 3], [1, 2], [0, 4, 4], [3], [0]], pa.list_(pa.int32()))
    assert sentencepiece_codec.join_pieces(rows, table).to_pylist() == ["a a", None, "", "\u00e9", "a\ufffd", " ", "\ufffd", ""]
    assert sentencepiece_codec.join_pieces(rows[1:4], table).to_pylist() == [None, "", "\u00e9"]
    assert sentencepiece_codec.join_pieces(rows[:0], table).to_pylist() == []


def test_main_text_of_a_page(spark):
    # The page is made up for the test.
    page = """<html><head><title>T</title></head><body><ul class="menu"><li><a href=a>Home</a></li></ul><article><h1>On rivers &amp; lakes</h1>
    <p>Rivers run   to the sea, and lakes stay where they are.</p><p>Short.</p><div class="comments"><p>I do not agree with any of this at all.</p></div>
    </article><div id="cookie-notice">We use cookies.</div><footer>Imprint</footer></body>"""
    found = html_text.extract(spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>only</nav>")], "page_id int, html string")).orderBy("page_id").collect()
    assert found[0].text == "On rivers & lakes\nRivers run to the sea, and lakes stay where they are.\nShort."
    assert [(r.text, r.n_chars) for r in found[1:]] == [("", 0)] * 3


PROSE = "Rivers run to the sea, and lakes stay where they are for many years."


def test_layouts_around_an_article_do_not_hide_it():
    # The pages are made up for the test.
    article = f"<article><h1>On rivers</h1><p>{PROSE}</p><p>{PROSE}</p></article>"
    side = f'<div class="sidebar"><p>{PROSE}</p></div>'
    whole = f"On rivers\n{PROSE}\n{PROSE}"
    assert html_text.main_text(f'<body><div class="content has-sidebar">{article}{side}</div><p>Imprint</p>') == whole
    assert html_text.main_text(f'<body><form><div id="social">{article}</div>{side}</form>') == whole
    assert html_text.main_text(f'<body><form><p>{PROSE}</p><p>{PROSE}</p></form>') == f"{PROSE}\n{PROSE}"
    # A short article stays the article beside long comments.
    assert html_text.main_text(f'<body><article><p>Short.</p></article><div class="comments"><p>{PROSE * 9}</p></div>') == "Short."


def test_articles_keep_what_is_around_their_longest_part():
    # The pages are made up for the test.
    menu = '<ul class="menu"><li><a href=a>Home</a></li></ul>'
    body = f'<h1>On rivers</h1><div class="body"><p>{PROSE * 3}</p><p>{PROSE}</p></div><p>By A. Writer</p>'
    whole = f"On rivers\n{PROSE * 3}\n{PROSE}\nBy A. Writer"
    assert html_text.main_text(f"<body>{menu}<article>{body}</article><p>Imprint</p>") == whole
    sections = f"<h1>On rivers</h1><div><h2>One</h2><p>{PROSE * 8}</p></div><div><h2>Two</h2><p>{PROSE}</p></div>"
    whole = f"On rivers\nOne\n{PROSE * 8}\nTwo\n{PROSE}"
    assert html_text.main_text(f"<body>{menu}<main>{sections}</main>") == whole
    assert html_text.main_text(f"<body>{menu}<div>{sections}</div>") == whole


def test_articles_are_found_without_their_tag():
    # The pages are made up for the test.
    menu = '<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul>'
    links = "<ul><li><a href=c>First source</a></li><li><a href=d>Second source</a></li></ul>"
    body = f'<header><h1>On rivers</h1></header><p>{PROSE}</p>{links}<div class="related-work"><p>{PROSE * 2}</p></div><p>End.</p>'
    whole = f"On rivers\n{PROSE}\nFirst source\nSecond source\n{PROSE * 2}\nEnd."
    for tag in ("article", "div"):
        page = f'<body><header><h2>The Site</h2>{menu}</header>{menu}<div class="ad">{PROSE}</div><{tag}>{body}</{tag}><footer>Imprint</footer></body>'
        assert html_text.main_text(page) == whole
        short = f'<body>{menu}<div class="ad">{PROSE}</div><{tag}><h1>Rivers</h1><p>Run.</p></{tag}></body>'
        assert html_text.main_text(short) == "Rivers\nRun."


def test_malformed_and_deep_pages():
    # The pages are made up for the test.
    for odd in ("<![foo bar]>", "<![CDATA[ x ]]", "<!-- open", f"&#{'9' * 5000};", "</p></div>", "<", "<!", "<a href='"):
        assert PROSE in html_text.main_text(f"<body><div><h1>On rivers</h1><p>{PROSE}</p>{odd}")
    assert html_text.main_text(f"<p>&#{'0' * 5000}65; river</p>") == "A river"
    assert html_text.main_text("<div>" * 50_000 + PROSE) == PROSE
    assert html_text.main_text(f"<div><p>{PROSE}</p>" * 20_000).count("\n") == 19_999


def test_each_batch_gives_back_freed_memory(monkeypatch):
    import pyarrow as pa

    returned = []

    class Pool:
        def release_unused(self):
            returned.append(True)

    monkeypatch.setattr(text_bytes.pa, "default_memory_pool", Pool)
    data, offsets = text_bytes.utf8_slices(pa.array(["ab", None, "c"]))
    assert returned and data[: offsets[-1]].tobytes() == b"abc" and offsets.tolist() == [0, 2, 2, 3]
