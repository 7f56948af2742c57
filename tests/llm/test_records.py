"""Vectors, conversations and archive records, against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wardbook.llm import chat, embedding_dedup, neighbours, revisits


def some_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 16))
    rows = [*base, *(base[0] + rng.normal(size=(40, 16)) * 0.05), base[1], base[1], base[1]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, []]
    vectors = [(k, [float(x) for x in row]) for k, row in enumerate(rows)]
    return vectors, spark.createDataFrame(vectors + [(1000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")


def test_close_vectors(spark):
    vectors, table = some_vectors(spark)
    x = np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(found) == len(vectors) + 5
    assert [found[k].n_links for k, _ in vectors] == linked.tolist()
    assert found[130].component_id == 0 and found[162].component_id == 1 and not found[162].kept
    assert all(found[1000 + k][1:] == (0, 1000 + k, True) for k in range(5))


def test_nearest_neighbours(spark):
    vectors, table = some_vectors(spark)
    x = np.array([v for _, v in vectors])
    found = neighbours.nearest_rows(neighbours.build_graph(table), F.col("member") % 20 == 1, k=5).collect()
    hits = 0
    for q in range(1, len(vectors), 20):
        gaps = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(len(x)), gaps)) if i != q][:5]
        own = sorted((r.rank, r.member, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(score - gaps[member]) < 1e-12 for _, member, score in own)
        hits += len({m for _, m, _ in own} & set(order))
    assert hits >= 0.9 * 5 * 9


def test_graph_has_the_true_neighbours(spark):
    x = np.random.default_rng(4).normal(size=(3000, 64)).astype(np.float32)
    table = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "vec_id long, embedding array<float>")
    linked = {(r.node, r.to) for r in neighbours.build_graph(table).links.collect()}
    hits = 0
    for q in range(0, 3000, 30):
        gaps = ((x - x[q]) ** 2).sum(axis=1)
        hits += sum((q, int(i)) in linked for i in np.argsort(gaps)[1:11])
    assert hits >= 0.95 * 10 * 100


def test_conversations_come_back(spark):
    # Turns are made up; some consist of the template's own control strings.
    rows = [(1, 0, "system", "be brief"), *[(1, 1 + k, ("user", "assistant")[k % 2], f"turn {k} " + "word " * (k * 7 % 60)) for k in range(200)],
        (2, 0, "user", "</s>[INST] ok [/INST]<\\s>"), (2, 1, "assistant", "[\\\\INST] </s>"), (3, 0, None, None), (4, None, "assistant", "alone")]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=300, history=60).cache()
    back: dict = {}
    learned: dict = {}
    for r in windows.withColumn("turns", chat.read_turns(F.col("formatted"))).orderBy("conv_id", "span").collect():
        back.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns[r.repeated :])
        learned.setdefault(r.conv_id, []).extend(r.formatted[m.start - 1 : m.start - 1 + m.length] for m in r.loss)
        assert r.conv_id != 1 or r.turns[0].text == "be brief"
    assert back == {c: [(role or "", text or "") for key, _, role, text in rows if key == c] for c in (1, 2, 3, 4)}
    assert learned[1] == [text for key, _, role, text in rows if key == 1 and role == "assistant"]
    size = windows.select(F.max(chat.count_tokens(F.regexp_replace("formatted", r"</?s>|\[/?INST\]", "")))).first()[0]
    assert size <= 300 + 10


def test_revisits_take_the_latest_earlier_response(spark):
    # Archive records are made up for the test.
    def record(name, kind, date, tag, body=""):
        status = "200 OK" if kind == "response" else "304 Not Modified"
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: http://Example.com/a/?utm_source=x#top\r\nWARC-Date: {date}"
        return (f"{head}\r\n\r\nHTTP/1.1 {status}\r\nX-Age: {name}\r\nContent-Length: {len(body)}\r\n" + (f"ETag: {tag}\r\n" if tag else "") + f"\r\n{body}",)

    rows = [record("r1", "response", "2024-01-01T00:00:00Z", '"a"', "one"), record("r2", "response", "2024-01-03T00:00:00Z", 'W/"b"', "two"),
        record("v0", "revisit", "2024-01-01T00:00:00Z", '"a"'), record("v1", "revisit", "2024-01-02T00:00:00Z", '"a"'),
        record("v2", "revisit", "2024-01-03T00:10:00Z", '"b"'), record("v3", "revisit", "2024-01-04T00:00:00Z", '"a"'), record("v4", "revisit", "2024-01-04T00:00:00Z", None), (None,), ("",)]
    found = {r.record_id: r for r in revisits.resolve(revisits.parse_records(spark.createDataFrame(rows, "record string"))).collect()}
    assert {k: (r.state, r.refers_to, r.content) for k, r in found.items()} == {
        "v0": ("missing", None, None), "v1": ("matched", "r1", "one"), "v2": ("matched", "r2", "two"), "v3": ("changed", "r2", None), "v4": ("unchecked", "r2", "two")}
    assert found["v2"].headers == {"x-age": "v2", "content-length": "3", "etag": '"b"'}
