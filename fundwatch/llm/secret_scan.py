"""Secret scans that read each distinct text once for each version of a rule.

Texts are addressed by the SHA-256 of their content. A ledger, a folder of Parquet files, keeps
what every (content, rule version) pair has yielded. A scan looks only at pairs that the ledger
lacks, adds them, and joins all findings back to every path and version that holds the content.
Raise a rule's version whenever its pattern changes; other rules' entries stay valid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundwatch.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
FINDING = "struct<rule:string,start:long,end:long>"
MATCHES = "array<struct<rule:string,nth:int,gap:int,length:int,passes:boolean>>"
LEDGER = f"blob binary, rules array<string>, findings array<{FINDING}>"


def _matches(text: Column, rule: Rule) -> Column:
    """Leftmost matches of one rule that don't overlap: their number, length and distance from the
    match before, in code points."""
    gaps = F.transform(F.split(text, rule.pattern), F.length)
    whole, measured = (F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)
                       for group in (0, rule.group))
    found = F.arrays_zip(gaps.alias("gap"), whole.alias("length"), measured.alias("measured"))
    matches = F.transform(found, lambda m, k: F.struct(
        F.lit(rule.name).alias("rule"), k.alias("nth"), m["gap"].alias("gap"),
        m["length"].alias("length"), (m["measured"] >= rule.least).alias("passes")))
    # The last gap is the text after the last match.
    return F.filter(matches, lambda m: m["length"].isNotNull())


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in ``folder``; empty where none has been written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_unseen(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of ``versions`` that the ledger lacks, under the rules it lacks for them."""
    names = F.array(*[F.lit(r.name) for r in rules])
    blobs = _addressed(versions).select("blob", "text").dropDuplicates(["blob"])
    seen = (read_ledger(versions.sparkSession, folder).select("blob", F.explode("rules").alias("r"))
            .groupBy("blob").agg(F.collect_set("r").alias("seen")))
    due = blobs.join(seen, "blob", "left").select(
        "blob", "text", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
        .alias("rules")).where(F.size("rules") > 0)
    none = F.array().cast(MATCHES)
    matches = F.concat(*[
        F.when(F.array_contains("rules", r.name) & F.col("text").rlike(r.pattern),
               _matches(F.col("text"), r)).otherwise(none) for r in rules])
    # Stored, so that texts are read once. A match's place is the sum of all before it, which a window
    # gives in one pass however many a text has.
    read = stored(due.select("blob", "rules", matches.alias("matches")), "secret-matches")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "rule").orderBy("nth"))
    found = (read.select("blob", F.inline("matches")).withColumn("end", end).where("passes")
             .groupBy("blob").agg(F.collect_list(F.struct(
                 "rule", (F.col("end") - F.col("length")).alias("start"), "end")).alias("findings")))
    findings = F.coalesce("findings", F.array().cast(f"array<{FINDING}>")).alias("findings")
    read.select("blob", "rules").join(found, "blob", "left").select("blob", "rules", findings).write.mode(
        "append").parquet(folder)


def scan_secrets(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` with ``findings`` in its ``text``: (kind, start, end).

    ``folder`` holds the ledger and is extended by what it lacks. Other columns stay, but for one
    named findings, which is replaced, and blob, which must not exist. Null texts count as empty.
    Findings go by start, then in the order of ``rules``; places count code points, end exclusive.
    """
    scan_unseen(versions, folder, rules)
    names, kinds = [r.name for r in rules], [r.kind for r in rules]
    hits = (read_ledger(versions.sparkSession, folder).select("blob", F.inline("findings"))
            .where(F.col("rule").isin(names)).groupBy("blob")
            .agg(F.sort_array(F.collect_set(F.struct(
                "start", F.array_position(F.array(*map(F.lit, names)), F.col("rule")).alias("nth"),
                "end"))).alias("hits")))
    # Stored, so that the join below can split a text that very many paths share.
    hits = stored(hits, "secret-findings")
    findings = F.transform("hits", lambda h: F.struct(
        F.get(F.array(*map(F.lit, kinds)), (h["nth"] - 1).cast("int")).alias("kind"),
        h["start"].alias("start"), h["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    joined = _addressed(versions.drop("findings")).join(hits, "blob", "left")
    return joined.withColumn("findings", F.coalesce(findings, none)).drop("blob", "hits")


def _addressed(versions: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return versions.withColumns({"text": text, "blob": F.unhex(F.sha2(text, 256))})


def finding_digests(scanned: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")
                    ) -> DataFrame:
    """Per document: findings of each ``base`` kind, a digest of their spans, and all spans."""

    def spans(findings: Column | str) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", f["kind"], f["start"], f["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return scanned.select("doc_id", *counts, F.sha2(spans(of(*base)), 256).alias("base_sha256"),
                          spans("findings").alias("spans"))
