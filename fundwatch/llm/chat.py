"""Chat formatting from a declarative template, with the loss marked segment by segment.

``TEMPLATE`` says which role may follow which, what surrounds a turn, and whose text a model
learns. A finite-state machine walks each conversation's roles along it. Control strings inside
texts are escaped by a backslash after their first character; texts that already hold such
escapes gain one backslash more, so unescaping restores every text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Turn marks (``{role}`` is filled in), strings to escape, learnt roles, allowed order."""

    before: str = "<|{role}|>\n"
    after: str = "<|end|>\n"
    control: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learnt: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})


TEMPLATE = Template()


def _escapes(template: Template) -> list[tuple[str, str]]:
    """For each first character of a control string: its pattern, and that of what may follow."""
    return [(re.escape(first), "|".join(re.escape(c[1:]) for c in template.control
                                        if c[0] == first))
            for first in sorted({c[0] for c in template.control})]


def escape(text: Column, template: Template = TEMPLATE) -> Column:
    """``text`` without control strings."""
    for first, rest in _escapes(template):
        text = F.regexp_replace(text, rf"({first}\\*)(?={rest})", r"$1\\")
    return text


def unescape(text: Column, template: Template = TEMPLATE) -> Column:
    """The text that ``escape`` was given."""
    for first, rest in reversed(_escapes(template)):
        text = F.regexp_replace(text, rf"({first}\\*)\\(?={rest})", "$1")
    return text


def format_chats(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns go in order of turn, then role and text where a turn repeats; null turns come first.
    A null text or role counts as empty. Returns conv_id, ``segments`` (text, loss) whose texts
    joined are the formatted conversation, ``valid`` and ``first_wrong``, the place of the first
    turn that the template doesn't allow there, if any. Wrongly ordered conversations are
    formatted too, for the caller to drop or mend.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    ).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    steps = F.array(*[F.lit(f"{a}>{b}") for a, after in template.next_roles.items()
                      for b in after])
    # State: the role before, the number of turns so far, the place of the first wrong turn.
    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"),
                     F.lit(None).cast("int").alias("wrong"))
    walk = F.aggregate("turns", start, lambda s, t: F.struct(
        t["role"].alias("role"), (s["n"] + 1).alias("n"),
        F.coalesce(s["wrong"], F.when(~F.array_contains(
            steps, F.concat(s["role"], F.lit(">"), t["role"])), s["n"])).alias("wrong")))
    before, behind = template.before.split("{role}")

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        return F.array(
            part(F.concat(F.lit(before), escape(t["role"], template), F.lit(behind)), F.lit(False)),
            part(escape(t["text"], template), t["role"].isin(*template.learnt)),
            part(F.lit(template.after), F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        walk["wrong"].alias("first_wrong")).withColumn(
                            "valid", F.col("first_wrong").isNull())


def formatted(segments: Column | str = "segments") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_chat(text: Column, template: Template = TEMPLATE) -> Column:
    """Turns (role, text) read back from a formatted conversation."""
    before, behind = template.before.split("{role}")
    frame = len(before) + len(template.after)
    inner = F.substring(text, F.lit(len(before) + 1), F.length(text) - frame)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, behind, 1)
        rest = F.substring(part, F.length(role) + len(behind) + 1, F.length(part))
        return F.struct(unescape(role, template).alias("role"),
                        unescape(rest, template).alias("text"))

    return F.transform(F.split(inner, re.escape(template.after + before)), turn)


def chat_digests(chats: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Counts and digests of ``format_chats`` results, read back from the formatted texts.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed after each),
    loss_chars and loss_sha256 (unescaped text under the loss mask), formatted_chars, valid and
    first_wrong.
    """
    read = chats.select("*", formatted().alias("whole")).withColumn(
        "turns", parse_chat(F.col("whole"), template)).withColumn("learnt", F.array_join(F.transform(
            F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"), "valid", "first_wrong")
