"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

WORDS = {
    "en": "the old man walked along the river and thought about weather that had turned cold during night while others slept in their small house".split(),
    "de": "der alte Mann ging am Fluss entlang und dachte über das Wetter nach welches nachts kalt geworden war während andere noch schliefen".split(),
    "fr": "le vieil homme marchait près de la rivière et pensait au temps qui était devenu froid pendant que les autres dormaient encore".split(),
    "es": "el hombre viejo caminaba junto al río y pensaba en el tiempo que se había vuelto frío mientras los otros dormían todavía".split(),
}
RUSSIAN = "старик шёл вдоль реки и думал о погоде того дня, которая ночью стала холодной и дождливой"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def text(lang: str, k: int) -> str:
    return " ".join(random.Random(k).choices(WORDS[lang], k=40)).capitalize() + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "own") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def clean():
    return [(k, text(lang, k), lang) for k in range(120) for lang in [list(WORDS)[k % 4]]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    marks = [(k, 1, 0) for k in range(120)] + [(k, 0, 0) for k in range(500, 540)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_foreign_and_wordless_documents_go(spark, clean, folder):
    odd = [(200, None, "en"), (201, "", "de"), (202, "12 -- 7", None), (203, RUSSIAN, None), (0, clean[0][1], "en")]
    docs = table(spark, clean + odd)
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == sorted([0, *range(120)])
    assert {r.score for r in kept.collect()} == {"own"}


def test_poor_documents_go(spark, clean, folder):
    poor = [(500 + k, "BUY!!! $$$ " * (20 + k) + "|||| ####", "en") for k in range(40)]
    docs = table(spark, clean + poor + [(0, clean[0][1], "en")])
    kept = pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([0, *range(120)])
    assert {r.score for r in kept.collect()} == {"own"}


def test_one_of_each_group_stays(spark, clean, folder):
    odd = [(300, clean[5][1], "de"), (5, clean[5][1], "de"), (301, None, None), (302, "", None), (None, "no id", None)]
    kept = pipeline.keep_one_of_each_group(spark, table(spark, clean + odd), folder)
    assert ids(kept) == [*range(120), 301]


def test_mixing_loses_nothing(spark, clean, folder):
    docs = table(spark, clean + [(400, None, None), (401, "", None)])
    mixed = pipeline.mix_languages(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert set(ids(mixed)) == {*range(120), 400, 401}


def test_every_document_is_encoded(spark, clean, folder):
    found = {r.doc_id: r for r in pipeline.encode(spark, table(spark, clean + [(400, None, None), (401, "", None)]), folder).collect()}
    assert len(found) == 122
    assert all(r.same_text for r in found.values())
    assert found[400].ids is None and found[401].ids == []


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_tables(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).count() == 0
