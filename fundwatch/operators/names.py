"""Match abbreviated fund names with registered ones, by their words and initials."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwatch.operators.registry import by_digits, fund_codes

# Words that abbreviations leave out.
FILLERS = ["DE", "DA", "DO", "DAS", "DOS", "E", "EM"]
# A word serves to find candidates unless this many times more names have it than the rarest one.
COMMON = 20
# Letters by which words are looked up; the whole word is compared afterwards.
KEY = 3

_MARKED = [c for c in map(chr, range(0xC0, 0x180)) if len(unicodedata.normalize("NFD", c)) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _MARKED]


def name_words(name: Column | str) -> Column:
    """The words of a name in capitals without accents, fillers left out; none for null."""
    plain = F.upper(F.translate(name, "".join(_MARKED), "".join(_PLAIN)))
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.isin(FILLERS))
    return F.coalesce(words, F.array().cast("array<string>"))


def _initials(words: Column) -> Column:
    return F.array_join(F.transform(words, lambda w: F.left(w, F.lit(1))), "")


def _alike(a: Column, b: Column) -> Column:
    """1 for equal texts, falling to 0 with the share of letters to change."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))


def name_candidates(short: DataFrame, names: DataFrame) -> DataFrame:
    """(short_name, tax_id, fit) for each registered fund whose name has a word that begins with one of
    the short name's.

    ``short`` holds distinct short_name, ``names`` tax_id and fund_name. The fit, from 0 to 1, is half
    how much of the registered word is there, half how well the other letters of the short name agree
    with the initials of the words before it, or of those after it. Words that many more names have
    than the rarest one, such as the word for fund, bring no candidates of their own.
    """
    asked = short.withColumn("words", name_words("short_name")).select(
        "short_name", "words", F.posexplode("words").alias("at", "word"))
    listed = names.withColumn("listed", name_words("fund_name")).select(
        "tax_id", "listed", F.posexplode("listed").alias("place", "begun"))
    keys = F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(KEY)), lambda n: F.left(F.col("begun"), n)))).alias("key")

    def begins(words: DataFrame, others: DataFrame) -> DataFrame:
        return words.withColumn("key", F.left("word", F.lit(KEY))).join(
            others.select("*", keys), "key").where(F.startswith("begun", "word"))

    # How many names a word finds is counted over the distinct words, before any name is paired.
    vocabulary = listed.groupBy("begun").agg(F.count("*").alias("n"))
    found = begins(asked.select("word").distinct(), vocabulary).groupBy("word").agg(F.sum("n").alias("names"))
    rarest = F.min("names").over(Window.partitionBy("short_name"))
    telling = asked.join(found, "word").withColumn("rarest", rarest).where(
        F.col("names") <= COMMON * F.col("rarest"))

    rest = F.array_join(F.filter("words", lambda w, i: i != F.col("at")), "")
    before = _initials(F.slice("listed", F.lit(1), F.col("place")))
    after = F.left(_initials(F.slice("listed", F.col("place") + 2, F.size("listed"))), F.length("rest"))
    fit = (F.length("word") / F.length("begun")
           + F.greatest(_alike(F.col("rest"), before), _alike(F.col("rest"), after))) / 2
    return (begins(telling.withColumn("rest", rest), listed)
            .groupBy("short_name", "tax_id").agg(F.max(fit).alias("fit")))


def fund_name_matches(book: DataFrame, register: DataFrame, accounts: DataFrame) -> DataFrame:
    """The registered fund behind each code and short name in the client book.

    ``known_tax_id`` comes from the code; ``suggested_tax_id`` from the names alone, hidden funds
    included (ties: least tax id), and null where no name fits. ``certainty`` is the fit of the best
    name less half that of the next fund's; it is 0 without a suggestion.
    """
    pairs = book.select(F.col("codigofundosinacor").alias("fund_code"),
                        F.col("nm_abreviado").alias("short_name")).distinct()
    known = by_digits(fund_codes(register, accounts)).groupBy("fund_id").agg(
        F.min("tax_id").alias("known_tax_id"))
    names = by_digits(register).where("tax_id IS NOT NULL").select("tax_id", "fund_name").distinct()
    order = Window.partitionBy("short_name").orderBy(F.desc("fit"), "tax_id")
    best = (name_candidates(pairs.select("short_name").distinct(), names)
            .withColumn("next_fit", F.coalesce(F.lead("fit").over(order), F.lit(0.0)))
            .withColumn("place", F.row_number().over(order)).where("place = 1")
            .select("short_name", F.col("tax_id").alias("suggested_tax_id"),
                    (F.col("fit") - F.col("next_fit") / 2).alias("certainty")))
    return (pairs.withColumn("fund_id", F.col("fund_code").cast("string"))
            .join(known, "fund_id", "left").join(best, "short_name", "left")
            .select("fund_code", "short_name", "known_tax_id", "suggested_tax_id",
                    F.coalesce("certainty", F.lit(0.0)).alias("certainty")))
