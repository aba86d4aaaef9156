"""From raw documents to training tokens: each stage works on all that the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import bpe, decontaminate, langid, secrets, simhash
from plancast.llm.corpus import held_out, read_documents, without_ids
from plancast.session import shared_dir

#: Least mean probability of a document's language.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, null and empty ones among them, and those whose language stays unclear.

    Without any labelled document no language can be told, and all are dropped.
    """
    net = langid.train(docs.where(~held_out(F.col("doc_id"), 4)))
    found = langid.predict(docs, net)
    unclear = (F.col("lang_pred") == langid.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)
    return without_ids(docs, found.where(unclear))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each near-duplicate class; rows that repeat an id stay or go together."""
    return without_ids(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item; null and empty texts contain none."""
    return without_ids(docs, decontaminate.find_leaks(docs, decontaminate.read_items(spark, sf_dir)))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark and keeps every document; ``n_chars`` follows the text where it is a column."""
    clean = secrets.redact(docs, secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with the decoded text; null and empty texts have no tokens."""
    return bpe.encode_decode(docs, bpe.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("secrets", hide_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written to the shared folder and read again."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
