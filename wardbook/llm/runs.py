"""Run the corpus operators on a folder of tables, one function for each job.

Every function takes (spark, folder), where ``folder`` holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``, and answers
whole tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import embedding_dedup, html_text, language_id, mixing, neighbours, quality, sentencepiece_codec, simhash, token_files
from wardbook.session import work_root

LANGUAGE_SAMPLE = 400  # texts per language that the identifier learns from
QUALITY_SAMPLE = 1500  # texts per label that the quality classifier learns from
DOMAIN_SAMPLE = 500  # texts per domain that the mixing classifier learns from
TARGET_WEIGHTS = {"en": 0.61, "de": 0.13, "fr": 0.13, "es": 0.13}
PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
END_ID = 2  # closes each document in stored token ids


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by its id's checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def language_model(docs: DataFrame, reject: bool = False) -> language_id.ByteNet | None:
    """Learned from the labelled documents outside the test fold; with ``reject``, 'und' is an answer for texts of other languages."""
    known = docs.select("doc_id", "text", "lang").where(~held_out(4, 2))
    examples = language_id.sample_labelled(known, LANGUAGE_SAMPLE, pieces=3)
    return language_id.train(examples + language_id.strangers(examples) if reject else examples)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def quality_space(docs: DataFrame, labels: DataFrame) -> quality.LabelledSpace | None:
    """Learned from the labelled documents outside the test fold."""
    marks = labels.where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs.select("doc_id", "text"), marks.join(docs.select("doc_id"), "doc_id", "left_semi"), QUALITY_SAMPLE)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by the votes of its nearest labelled neighbours."""
    docs = table(spark, folder, "documents")
    rated = quality.rate(docs.select("doc_id", "text"), quality_space(docs, table(spark, folder, "labels")))
    return rated.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: three-word shingles, at most two bits apart."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=2)


def domain_model(docs: DataFrame, labels: DataFrame) -> mixing.DomainModel | None:
    """Languages are the domains; documents marked as good are their examples."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    domains = docs.select("doc_id", F.col("lang").alias("label")).join(good, "doc_id", "left_semi")
    return mixing.fit_domains(docs.select("doc_id", "text"), domains, DOMAIN_SAMPLE)


def mix_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture with the target language weights."""
    docs = table(spark, folder, "documents")
    model = domain_model(docs, table(spark, folder, "labels"))
    return mixing.mix(docs.select("doc_id", "text"), model, TARGET_WEIGHTS, least=1.0).drop("text")


def encode_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text again."""
    return encode_documents(table(spark, folder, "documents"), model)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Piece ids of ``docs``; ``model`` is a file, by default the 32k model in the folder TOKENIZER_DIR."""
    pieces = sentencepiece_codec.load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = sentencepiece_codec.encode(docs.select("doc_id", "text"), pieces)
    decoded = sentencepiece_codec.decode(encoded, pieces)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def store_token_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Store the token ids of all documents in a new folder, and read back where each one lies and its checksum.

    ``model`` is a tokenizer's JSON file, by default the 49k word model in the folder TOKENIZER_DIR.
    """
    stored = f"{work_root(spark)}/wardbook/token-ids/{uuid.uuid4().hex}"
    tokenizer = model or os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL)
    token_files.write_corpus(table(spark, folder, "documents"), stored, tokenizer, END_ID, alike=True)
    return token_files.read_checksums(spark, stored)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    graph = neighbours.build_graph(table(spark, folder, "embeddings"))
    found = neighbours.nearest_rows(graph, F.col("member") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("member").alias("vec_id"), "score")


def group_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every embedding, at a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"), threshold=0.9)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
