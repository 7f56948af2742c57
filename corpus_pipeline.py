"""Turn raw documents into training data: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and works on all that the one before kept.
An empty table stays empty.  Further columns of the documents are kept up to the last stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import language_id, mixing, quality, runs, simhash
from wardbook.session import work_root


SURELY_FOREIGN = 0.8  # probability from which a text counts as one of no learned language


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in languages that no labelled document has, and those without any letter (null and empty texts too).

    If no document has a language label, all texts with letters stay.
    """
    own = docs.select(F.struct("*").alias("row"), "text")
    model = runs.language_model(docs, reject=True)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = F.col("lang_pred") != language_id.UNKNOWN
    unsure = F.col("score").between(1e-9, SURELY_FOREIGN)  # a text without letters has the score 0
    return language_id.identify(own, model).where(known | unsure).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble those marked as poor.  Without any labels, all stay."""
    space = runs.quality_space(docs, runs.table(spark, folder, "labels"))
    rated = quality.rate(docs.select(F.struct("*").alias("row"), "text"), space)
    return rated.where("predicted = 1").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with nearly the same text, keep the one with the smallest id.

    Rows that repeat an id are one document.  Null and empty texts are alike.  A row without an id is dropped, since nothing can refer to it.
    """
    classes = simhash.near_duplicates(docs, shingle=3, radius=2)
    kept = classes.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of thin languages until the mixture has the target weights; lose none, null and empty texts included."""
    model = runs.domain_model(docs, runs.table(spark, folder, "labels"))
    mixed = mixing.mix(docs, model, runs.TARGET_WEIGHTS, least=1.0)
    return mixing.repeat_by_copies(mixed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document of the mixture; a null text has null ids, an empty one none."""
    return runs.encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_languages),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the shared folder and read again."""
    docs = runs.table(spark, folder, "documents")
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
