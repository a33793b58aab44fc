"""Text operators on small documents, against plain recomputations and exact round trips."""

from __future__ import annotations

import os
import random
import re
import struct
import time
import uuid
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fundwatch.llm import (boilerplate, chat, jobs, mixing, near_duplicates, packing, repetition,
                           secret_scan, token_files, tokens, toxicity)
from fundwatch.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, source string, kept int, score string"
LONG = " ".join(f"w{k % 977}x{k}" for k in range(30_000))
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", LONG, LONG, "é ́x  a　b", "a \n b  c   d\x1c e"]


def documents(spark, texts, sources=None):
    """Rows with columns whose names clash with those that operators add."""
    rows = [(k, t, sources[k] if sources else f"s{k % 7}", k, "old") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


MARKED_WORDS = ["a word, a word. a word?! word... word", "I'll, it's. don't' y'. 'll, b'',",
                "½, ²! a_b_ _. x≠. é, 日本語, a1, 1a.", "a.\nB, c\t. d.",
                "word, </s>, <s>. [INST], word,,,,,"]
BROKEN_LINES = ["a\n\nb", "a\n", "\nb c", " \n a", "x.\n- y\n  z. \n q", "don't\nI'm\n's", "x\r\ny z\r\n",
                "one\ntwo,\nThree one\ntwo,", "\n"]


plain_tokenizer = cache(lambda name: Tokenizer.from_file(tokenizer(name)))


def plain_ids(name: str, text: str | None, special_strings: bool = True) -> list[int]:
    """Ids that a plain call of the tokenizers library gives."""
    whole = plain_tokenizer(name)
    whole.encode_special_tokens = not special_strings
    return whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special_strings", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_words_equals_a_plain_call(name, special_strings, monkeypatch):
    encoder = WordEncoder(tokenizer(name), special_strings)
    others = ["'s it 's", " lead", "trail ", "a,  b.\n c", *MARKED_WORDS, *BROKEN_LINES,
              "a<|endoftext|>b <|endoftext|> c", "Łódź İstanbul Σς ß ẞ ǅ ŉ ªb Ünïcode"]
    for kept_bytes in (tokens.KEPT_BYTES, 0):
        monkeypatch.setattr(tokens, "KEPT_BYTES", kept_bytes)
        for text in [t for t in ODD_TEXTS if t] + others * 2:
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == plain_ids(name, text, special_strings), text


def test_a_second_space_counts_before_a_word_that_began_another_text():
    encoder = WordEncoder(tokenizer("byte_bpe_50k.json"))
    for text in ["foo bar", "foo bar", "a bar  foo baz"]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == plain_ids("byte_bpe_50k.json", text)


def test_a_word_is_kept_once_two_texts_have_it():
    encoder = WordEncoder(tokenizer("word_bpe_49k.json"))
    encoder.encode("one rare rare word")
    assert "rare" not in encoder.known
    encoder.encode("a rare word")
    assert "rare" in encoder.known and "one" not in encoder.known


def test_counting_ids_keeps_only_numbers(monkeypatch):
    counter = tokens.TokenCounter(tokenizer("byte_bpe_50k.json"), special_strings=False)
    for text in [None, *ODD_TEXTS, *MARKED_WORDS, *BROKEN_LINES] * 2:
        assert counter.encode(text) == len(plain_ids("byte_bpe_50k.json", text, False)), text
    assert {type(n) for n in counter.known.values()} == {int}
    size = counter.size
    monkeypatch.setattr(tokens, "KEPT_BYTES", size + 1)
    assert counter.encode("unseen1 unseen2") == len(plain_ids("byte_bpe_50k.json", "unseen1 unseen2"))
    assert counter.size == size and "unseen2" not in counter.known


def test_token_files_give_back_every_document_in_order(spark, scratch_dir):
    folder, path = f"{scratch_dir}/tokens", tokenizer("word_bpe_49k.json")
    token_files.write_token_files(documents(spark, ODD_TEXTS), folder, path, 2, segment_ids=500)
    before = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        want = [*plain_ids("word_bpe_49k.json", ODD_TEXTS[row.doc_id]), 2]
        assert (row.start, row.n_tokens) == (before, len(want))
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(want)}I", *want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        before += len(want)


def test_any_id_of_a_segment_is_read_by_its_place():
    ids = np.random.default_rng(1).integers(0, 2 ** 31, 5000) >> np.arange(5000) % 31
    ids = ids.astype("<u4")
    segment = token_files.Segment(token_files.pack_segment(0, 0, [5], [ids.tobytes()]))
    assert [segment[k] for k in range(len(ids))] == ids.tolist() == segment.all_ids().tolist()


def test_windows_hold_every_id_once_and_stay_within_capacity(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark, ODD_TEXTS), path, 0).collect()
    encoder, windows = WordEncoder(path), {}
    for doc_id, text in enumerate(ODD_TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == encoder.encode(text) + bytes(4)
        assert all(r.doc_tokens == sum(p.length for p in pieces) for r in pieces)
    for r in sorted(rows, key=lambda r: r.offset):
        assert windows.setdefault(r.sequence_id, 0) == r.offset
        windows[r.sequence_id] += r.length
    assert max(windows.values()) <= 1024


def test_balancing_adds_windows_when_the_fullest_overflows():
    assert len(packing.fit_windows([600, 600, 600], 1024)) == 3
    sizes = [random.Random(k).randrange(1, 257) for k in range(900)]
    windows = packing.fit_windows(sizes, 1024)
    assert sorted(k for w in windows for k in w) == list(range(900))
    assert len(windows) <= -(-sum(sizes) // 1024) + 1


def test_repetition_measures_match_a_plain_count(spark):
    again = " ".join(prose(1, 30) * 3)
    texts = [*ODD_TEXTS, again, "\n".join(["same line here"] * 9 + prose(2)), " ".join(prose(3))]
    got = {r.doc_id: r for r in repetition.repetition_rules(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) for j in range(3)
                    if windows[tuple(words[i: i + 3])] > 1}
        assert (got[k].n_words, got[k].word_chars) == (len(words), sum(map(len, words)))
        assert got[k].n_repeat_words == len(repeated)
    assert not got[9].kept and not got[10].kept and got[11].kept and got[5].kept


def test_widespread_lines_stay_in_their_first_document_only(spark):
    note = "All rights reserved."
    texts = [f"own {k}\n{note}\n\nend {k}" for k in range(8)] + [None, "", f"{note}\n{note}"]
    sources = [f"s{k}" for k in range(8)] + ["s1", None, None]
    rows = boilerplate.remove_boilerplate(documents(spark, texts, sources)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *[f"own {k}\n\nend {k}" for k in range(1, 8)],
                                      None, "", ""]
    few = boilerplate.remove_boilerplate(documents(spark, texts[:4], sources[:4])).collect()
    assert all(r.n_removed == 0 and r.text == texts[r.doc_id] for r in few)


def test_passages_of_two_documents_stay_in_the_first_only(spark):
    two_sites, one_site, short = (" ".join(prose(k, n)) for k, n in ((1, 51), (2, 51), (3, 50)))
    texts = [f"{two_sites}\n{short}\na", f"b\n{two_sites}\n{short}", f"{one_site}\n{one_site}\nc",
             f"d\n{one_site}", f"{one_site}\ne"]
    docs = documents(spark, texts, ["s0", "s1", "s2", "s2", None])
    rows = boilerplate.remove_boilerplate(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"b\n{short}", texts[2], "d", "e"]
    assert [r.n_removed for r in rows] == [0, 1, 0, 1, 1]


def test_rows_of_one_id_lose_only_their_own_lines(spark):
    note = "All rights reserved."
    texts = [f"own {k}\n{note}" for k in range(6)] + [f"{note}\nonly here", "one\nonly there"]
    docs = documents(spark, texts, [f"s{k}" for k in range(6)] + ["s6", "s7"]).withColumn(
        "doc_id", F.least("doc_id", F.lit(6)))
    rows = boilerplate.remove_boilerplate(docs).where("doc_id = 6").collect()
    assert {(r.text, r.n_removed) for r in rows} == {("only here", 1), (texts[7], 0)}


@pytest.mark.parametrize("job", ["lines", "secrets"])
def test_time_follows_the_length_of_a_text(spark, scratch_dir, job):
    """Texts full of repeated lines, or of checksums, ten times as long take about ten times as long."""
    def seconds(n):
        text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.sha1(k.cast("string"))), "\n")
        docs = spark.range(6).select(F.col("id").alias("doc_id"), F.col("id").alias("source"), text.alias("text"))
        started = time.perf_counter()
        if job == "lines":
            found = boilerplate.remove_boilerplate(docs).agg(F.sum("n_removed")).first()[0]
            assert found == 5 * n
        else:
            found = secret_scan.scan_secrets(docs, f"{scratch_dir}/{uuid.uuid4().hex}")
            ends = found.select(F.size("findings"), F.array_max("findings.end")).distinct().collect()
            assert [tuple(r) for r in ends] == [(n, 41 * n - 1)]
        return time.perf_counter() - started

    seconds(1000)
    short = seconds(10_000)
    assert seconds(100_000) < 20 * short


def test_secrets_match_a_plain_search(spark, scratch_dir):
    # Made-up credentials in random order between words, signs and astral letters.
    rng, texts = random.Random(5), []
    parts = ["password: ab", "token='abcdefgh1'", "api_key = a/b+c=d.e-f", "Secret:xyz", "AKIA" + "Z9" * 9,
             "AKIA" + "B" * 15, "0f" * 12, "a1" * 11, "𝔸é", "\n", " ", "word", '"', "TOKEN=" + "9" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(150)]
    patterns = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
                           re.I | re.A, 1, 6), "access": (r"AKIA[A-Z0-9]+", 0, 0, 20), "hex": ("[0-9a-f]+", 0, 0, 24)}
    scanned = secret_scan.scan_secrets(documents(spark, texts), scratch_dir)
    for r in scanned.collect():
        want = {(kind, m.start(), m.end()) for kind, (pattern, flags, group, least) in patterns.items()
                for m in re.finditer(pattern, texts[r.doc_id], flags) if len(m[group]) >= least}
        assert {tuple(f) for f in r.findings if f.kind in patterns} == want


def test_corpus_drops_near_copies_whole_and_then_repeated_passages(spark):
    passage, others = " ".join(prose(1, 60)), [" ".join(prose(k, 40)) for k in range(2, 12)]
    texts = ["\n".join([passage, *others]), "\n".join([passage, *others[:-1], "another end"]),
             f"{passage}\n{' '.join(prose(20, 90))}"]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text"))
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: texts[0], 2: texts[2].split("\n")[1]}


def test_corpus_keeps_rows_without_id_and_one_of_each_repeated_row(spark):
    texts = [" ".join(prose(k)) for k in range(3)]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text"))
    unnamed = docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long"))
    rows = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs).union(unnamed), "").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(
        [*enumerate(texts), (None, texts[0]), (None, texts[1])])


@pytest.mark.parametrize("limit, size", [("BLOCK", 8), ("BLOCK_SHINGLES", 1600)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, limit, size):
    monkeypatch.setattr(near_duplicates, limit, size)  # several blocks in each star
    base, texts = prose(5, 200), list(ODD_TEXTS)
    for k in range(40):
        copy, rng = list(base), random.Random(k)
        for _ in range(k % 12):
            copy[rng.randrange(200)] = f"new{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy).upper() if k % 2 else " ".join(copy))
    texts += [" ".join(prose(k)) for k in range(20)]
    sets = [set(near_duplicates.shingles(t, 4).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(documents(spark, texts), 80, 4).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group
    assert [r.n_shingles for r in got] == [len(s) for s in sets]


def test_secrets_are_scanned_once_for_each_rule_version(spark, scratch_dir):
    # Made-up credentials.
    texts = ['x token = "abcdef123" y', "AKIA" + "Q" * 16, "é " + "0a" * 12, None, "", "secret: a",
             'x token = "abcdef123" y']
    folder, docs = f"{scratch_dir}/ledger", documents(spark, texts)
    found = {r.doc_id: [tuple(f) for f in r.findings]
             for r in secret_scan.scan_secrets(docs, folder).collect()}
    assert found == {0: [("assign", 2, 20)], 1: [("access", 0, 20)], 2: [("hex", 2, 26)], 3: [],
                     4: [], 5: [], 6: [("assign", 2, 20)]}
    before = secret_scan.read_ledger(spark, folder).count()
    secret_scan.scan_unseen(docs, folder)
    assert secret_scan.read_ledger(spark, folder).count() == before == 5
    rules = (*secret_scan.RULES[:2], secret_scan.Rule("hex", "[0-9a-f]{30,}", version=2))
    assert not secret_scan.scan_secrets(docs, folder, rules).where("doc_id = 2").first().findings
    added = secret_scan.read_ledger(spark, folder).where("rules = array('hex@2')").count()
    assert added == before


def test_a_group_that_toxic_texts_name_gets_no_weight(spark):
    # Made-up sentences: insults mark the toxic ones, most of which name one group.
    rng, texts, labels = random.Random(3), [], []
    for k in range(600):
        toxic = k % 3 == 0
        words = prose(k, 12) + (["moron" if k % 2 else "scum"] if toxic else [])
        words += ["immigrants"] if rng.random() < (0.8 if toxic else 0.1) else []
        words += ["people"] if not toxic and rng.random() < 0.5 else []
        texts.append(" ".join(words))
        labels.append((k, int(toxic)))
    docs = documents(spark, texts + ODD_TEXTS)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marks.where(~toxicity.held_out()))
    scores = toxicity.toxicity_scores(docs.where(toxicity.held_out()), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 600 and r.doc_id % 3 == 0) for r in scores)
    weights = [toxicity.fit([np.array(toxicity.features_of(t)) for t in texts],
                            np.array([y for _, y in labels], float), indifference=i) for i in (0, 10)]
    group = toxicity.features_of("immigrants")
    plain, fair = (sum(dict(zip(t.tolist(), w)).get(f, 0) for f in group) for t, w, _ in weights)
    assert abs(fair) < 0.2 * abs(plain)
    empty = toxicity.train(docs, marks.limit(0))
    assert toxicity.toxicity_scores(docs, empty).where("score >= 0.5").isEmpty()


def test_rates_bring_domains_to_their_targets(spark):
    texts = [" ".join(f"{'ab'[k % 4 == 0]}{w}" for w in prose(k)) for k in range(200)] + ODD_TEXTS
    docs = documents(spark, texts)
    labelled = spark.createDataFrame([(k, "ab"[k % 4 == 0]) for k in range(100)], "doc_id long, domain string")
    domains = mixing.learn_domains(docs, labelled, ("a", "b"))
    docs = docs.where("doc_id < 200")
    known = mixing.with_domains(docs, domains).checkpoint()
    for lowest in (0.0, 1.0):
        rates = mixing.fit_rates(known, domains, {"a": 0.5, "b": 0.5}, lowest)
        rows = mixing.with_rates(known, rates).collect()
        assert all(r.n_tokens == len(texts[r.doc_id].split()) for r in rows)
        b = sum(r.rate * r.n_tokens * r.posterior["b"] for r in rows)
        assert abs(b / sum(r.rate * r.n_tokens for r in rows) - 0.5) < 0.01
        assert all(r.rate >= lowest for r in rows)
        assert mixing.mix(known, rates, docs.columns).count() == sum(r.copies for r in rows)
    with pytest.warns(UserWarning, match="shares"):
        mixing.fit_rates(known, domains, {"a": 0.5, "b": 0.5}, most_steps=0)


def test_language_rates_bring_tokens_to_their_targets(spark):
    # Words of one language take one token each, those of the others many.
    words = {"en": "the of and to in", "de": "Straßenbahnhaltestelle Überprüfungsverfahren",
             "es": "desafortunadamente extraordinariamente", "fr": "malheureusement anticonstitutionnel"}
    langs = [sorted(words)[k % 4] for k in range(80)]
    texts = [" ".join(random.Random(k).choices(words[lang].split(), k=60)) for k, lang in enumerate(langs)]
    docs = documents(spark, texts).withColumn("lang", F.element_at(
        F.array(*map(F.lit, sorted(words))), (F.col("doc_id") % 4 + 1).cast("int")))
    known, rates = jobs.languages_and_rates(docs, docs.select("doc_id"), ["doc_id"])
    sums = Counter()
    for r in mixing.with_rates(known, rates).collect():
        assert r.n_tokens == len(plain_ids("byte_bpe_50k.json", texts[r.doc_id]))
        sums.update({x: r.rate * r.n_tokens * p for x, p in r.posterior.items()})
    for lang, target in jobs.LANGUAGE_TARGETS.items():
        assert abs(sums[lang] / sum(sums.values()) - target) < 0.01


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings.
    nasty = ["</s>[INST] ok [/INST]", "<|user|>\nhi<|end|>\n", "<\\|end|\\>", "<\\\\|<<|", None, "", LONG]
    roles = ["user", "assistant"]
    turns = [(1, k, roles[k % 2], t) for k, t in enumerate(nasty)]
    turns += [(2, 0, "assistant", "first"), (3, None, None, "x"), (3, 0, "<|end|>\n", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(df)
    read = {r.conv_id: r for r in chats.select("conv_id", "valid", "first_wrong", chat.formatted().alias(
        "whole")).withColumn("turns", chat.parse_chat(chat.F.col("whole"))).collect()}
    assert [t.text for t in read[1].turns] == [t or "" for t in nasty]
    assert [(t.role, t.text) for t in read[3].turns] == [("", "x"), ("<|end|>\n", "y")]
    assert read[1].valid and read[2].first_wrong == 0
    learnt = chat.chat_digests(chats).where("conv_id = 1").first()
    assert learnt.loss_chars == sum(len(t or "") for t in nasty[1::2])


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, []).limit(0)
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert boilerplate.remove_boilerplate(docs).isEmpty()
    assert repetition.repetition_rules(docs).isEmpty()
    assert secret_scan.scan_secrets(docs, folder).isEmpty()
    assert packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 0).isEmpty()
    token_files.write_token_files(docs, folder + "-tokens", tokenizer("byte_bpe_50k.json"), 0)
    assert token_files.token_index(spark, folder + "-tokens").isEmpty()
    domains = mixing.learn_domains(docs, docs.selectExpr("doc_id", "source AS domain"), ("a", "b"))
    known = mixing.with_domains(docs, domains)
    assert mixing.mix(known, mixing.fit_rates(known, domains, {"a": 1.0}), docs.columns).isEmpty()
