"""Training corpus from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes (spark, docs, root) and returns a DataFrame, which ``run`` writes to the shared
checkpoint folder and hands to the next stage. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwatch.llm import boilerplate, jobs, mixing, near_duplicates, packing, toxicity
from fundwatch.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train(docs, jobs.table(spark, root, "labels"))
    return toxicity.toxicity_scores(docs, model).where("score < 0.5").select(*docs.columns)


def _without_repeated_lines(docs: DataFrame, passage_words: int | None) -> DataFrame:
    """``docs`` without repeated lines; those left without any line go."""
    cleaned = boilerplate.remove_boilerplate(docs, passage_words=passage_words)
    some_text = F.col("n_removed").eqNullSafe(0) | F.col("text").rlike(r"\S")
    return cleaned.where(some_text).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many sources share; those left without any line go.

    Passages that few sources share stay until near duplicates are gone: a copy that had lost
    them would no longer be found, and the rest of it would stay.
    """
    return _without_repeated_lines(docs, passage_words=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, without passages of earlier ones.

    Rows without a doc_id all stay as they are, since nothing tells which of them is the first. Of
    rows that share both doc_id and text, one stays.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates.near_duplicates(named).where("kept").select("doc_id")
    firsts = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    unlike = stored(firsts.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns),
                    "unlike-docs")
    return _without_repeated_lines(unlike, boilerplate.PASSAGE_WORDS)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of the languages ask, each at least once."""
    known, rates = jobs.languages_and_rates(docs, jobs.table(spark, root, "labels"), docs.columns)
    return mixing.mix(known, rates, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents in windows of 1,024 tokens, with their ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=50256,
                                  special_strings=False, keep_words=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents table below ``root``."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
