"""Removal of lines that many sites share, such as licence notes, and of repeated passages.

Every line is named by a hash of its trimmed text. One HyperLogLog sketch of its sites for each
line merges by aggregation, so a line that a third of all documents hold costs no more than any
other. Where an estimate lies too near the threshold to decide, the line's distinct sites are
counted exactly. A long line is a passage that hardly recurs by chance, so two documents that have
it are enough, on whatever sites; its least and greatest doc_id tell exactly. Such lines stay in the
first document that has them and go from all others: nothing is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import stored

FEWEST_SITES = 5
PASSAGE_WORDS = 50  # a line of more words is a passage
SKETCH_BITS = 12
# Four standard errors of a sketch with 2**12 registers.
UNSURE = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(text: Column | str = "text") -> Column:
    return F.split(text, "\n")


def _occurrences(docs: DataFrame, passage_words: int | None = None) -> DataFrame:
    """(doc_id, version, site, place, line, passage) of every line that isn't blank.

    version and line are hashes of the text and of the line.
    """
    passage = F.lit(False) if passage_words is None else (
        F.regexp_count("line", F.lit(r"\S+")) > passage_words)
    # The text's hash comes first: beside the lines it would be worked out for each of them.
    return (docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("source").alias("site"), "text")
            .select("doc_id", "version", "site", F.posexplode(_lines()).alias("place", "line"))
            .select("doc_id", "version", "site", "place", F.trim("line").alias("line"))
            .where("line != ''").withColumn("passage", passage)
            .withColumn("line", F.xxhash64("line")))


def widespread_lines(docs: DataFrame, fewest_sites: int = FEWEST_SITES,
                     passage_words: int | None = PASSAGE_WORDS) -> DataFrame:
    """(line, first_doc) of lines on at least ``fewest_sites`` sites; a null site counts as none.

    Lines of more than ``passage_words`` words, parted by white space, need only be in two
    documents; with None they count like all others.
    """
    rows = _occurrences(docs, passage_words)
    repeated = F.coalesce(F.max("passage") & (F.min("doc_id") < F.max("doc_id")), F.lit(False))
    spread = stored(rows.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("first_doc"), repeated.alias("repeated")).where(F.col("repeated") | (
            F.col("sites") >= int(fewest_sites * (1 - UNSURE)))), "line-spread")
    sure = F.col("repeated") | (F.col("sites") > fewest_sites * (1 + UNSURE))
    exact = (rows.join(spread.where(~sure).select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.lit(1)).groupBy("line").agg(F.count("site").alias("n"))
             .where(F.col("n") >= fewest_sites))
    return stored(spread.where(sure).select("line", "first_doc").unionByName(
        spread.join(exact, "line").select("line", "first_doc")), "widespread-lines")


def remove_boilerplate(docs: DataFrame, fewest_sites: int = FEWEST_SITES,
                       passage_words: int | None = PASSAGE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) without repeated widespread lines and passages.

    Such a line stays in the document with the least doc_id that has it, as often as it
    occurs there. Adds ``n_removed``; other columns stay, an existing n_removed is replaced. Null
    and empty texts stay as they are, and so does the order of the lines that are kept. Rows that
    repeat a doc_id count as one document, but each loses only lines that it has itself.
    """
    lines = widespread_lines(docs, fewest_sites, passage_words)
    hits = stored(_occurrences(docs).join(lines, "line").where(F.col("doc_id") != F.col("first_doc"))
                  .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("gone")),
                  "repeated-lines")
    # One byte for each line up to the last that goes, so that telling a line takes one look.
    marks = F.transform("gone", lambda place, k: F.concat(F.repeat(F.lit("0"), place - F.coalesce(
        F.get("gone", k - 1), F.lit(-1)) - 1), F.lit("1")))
    marks = F.array_join(marks, "").cast("binary")
    hits = hits.select("doc_id", "version", marks.alias("marks"), F.size("gone").alias("n_gone"))
    kept = F.array_join(F.filter(_lines(), lambda _, k: F.substring("marks", k + 1, 1) != F.lit(b"1")), "\n")
    return (docs.drop("n_removed", "marks", "n_gone", "version")
            .withColumn("version", F.xxhash64("text")).join(hits, ["doc_id", "version"], "left")
            .withColumn("text", F.when(F.col("marks").isNull(), F.col("text")).otherwise(kept))
            .withColumn("n_removed", F.coalesce("n_gone", F.lit(0)).cast("long"))
            .drop("marks", "n_gone", "version"))
