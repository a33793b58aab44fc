"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwatch.llm import (boilerplate, language_id, mixing, near_duplicates, packing, repetition,
                           secret_scan, token_files, toxicity, vector_search)
from fundwatch.llm.storage import new_folder, stored

# Weights of the languages in a mixed corpus.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.5, "es": 0.1, "fr": 0.2}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that many sources share, and how many lines went."""
    cleaned = boilerplate.remove_boilerplate(table(spark, root, "documents"))
    return cleaned.select("doc_id", "source", "n_removed", "text")


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_rules(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = vector_search.whole_numbers(table(spark, root, "embeddings"))
    return vector_search.top_products(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, found through a new ledger."""
    scanned = secret_scan.scan_secrets(table(spark, root, "documents"),
                                       new_folder(spark, "secret-ledger"))
    return secret_scan.finding_digests(scanned)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), 80, words=4)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document, read back from its token files."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), folder,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.token_index(spark, folder)


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in windows of 1,024 tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should occur for the languages to reach their weights in tokens."""
    docs = table(spark, root, "documents")
    known, rates = languages_and_rates(docs, table(spark, root, "labels"), ["doc_id"])
    return mixing.with_rates(known, rates).select("doc_id", "n_tokens", "posterior", "rate", "copies")


def languages_and_rates(docs: DataFrame, labels: DataFrame, columns: list[str]
                        ) -> tuple[DataFrame, mixing.Rates]:
    """``columns`` of ``docs`` with each text's languages and tokens, and the rates to mix them by.

    Rates are at least 1, so that no document is lost; languages are learnt from labelled rows.
    """
    labelled = docs.join(labels.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.col("lang").alias("domain"))
    domains = mixing.learn_domains(docs, labelled, tuple(sorted(LANGUAGE_TARGETS)))
    known = mixing.with_domains(docs, domains, tokenizer_file("byte_bpe_50k.json"))
    known = stored(known.select(*dict.fromkeys([*columns, "n_tokens", "posterior"])), "languages")
    return known, mixing.fit_rates(known, domains, LANGUAGE_TARGETS, lowest=1.0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = table(spark, root, "documents")
    model = language_id.learn(docs.where(~language_id.held_out()))
    return language_id.with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "rejected")
