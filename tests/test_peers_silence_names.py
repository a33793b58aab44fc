"""Peers of stale funds, silence alerts and fund name matches on hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from fundwatch.operators import names, peers, silence
from fundwatch.sources.schemas import FUND_ACCOUNT, FUND_POS, FUND_REGISTER, QUOTE_FEED
from fundwatch.streaming import quotes as streams

UTC = dt.timezone.utc
START = dt.date(2024, 1, 1)


def _feed(spark, rows):
    """Share prices from (fund, days since START, value, arrival in hours since START)."""
    begin = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [(fund, "@VCOTA", START + dt.timedelta(days=day), None if value is None else Decimal(value),
          begin + dt.timedelta(hours=hours)) for fund, day, value, hours in rows], QUOTE_FEED.schema)


def _silences(rows, days=7):
    """All silences, by going through the arrival times one by one."""
    newest, open_, found = {}, {}, []
    for now in sorted({r[3] for r in rows}):
        for fund, day, value, hours in rows:
            if hours == now and value is not None and day * 24 <= hours:
                newest[fund] = max(day, newest.get(fund, day))
        for fund, day in newest.items():
            behind = max(newest.values()) - day > days
            if behind and fund not in open_:
                open_[fund] = (now, day)
            elif not behind and fund in open_:
                found.append((str(fund), *open_.pop(fund), now))
    return sorted(found + [(str(f), *begun, None) for f, begun in open_.items()], key=str)


def _read(spark, out):
    def hours(t):
        return None if t is None else int((t.astimezone(UTC) - dt.datetime(2024, 1, 1, tzinfo=UTC))
                                          .total_seconds() // 3600)

    return sorted([(r.fund_id, hours(r.alerted_at), (r.last_quote - START).days, hours(r.ended_at))
                   for r in silence.read_silences(spark, out).collect()], key=str)


def _random_rows(seed):
    rng, rows = random.Random(seed), []
    for day in range(60):
        for fund in range(5):
            if rng.random() < (0.9, 0.3, 0.1, 0.06, 0.03)[fund]:
                late = rng.choice([0, 0, 0, 3, 12])
                rows.append((fund, day, rng.choice([1, 1, 1, None]), (day + late) * 24 + rng.choice([1, 20])))
    rows += [(1, 70, 5, 40 * 24)]  # dated after its arrival
    return sorted(rows + rows[::7], key=lambda r: r[3])


def test_silences_do_not_depend_on_batches_and_survive_reruns(spark, scratch_dir):
    rows = _random_rows(3)
    times = sorted({r[3] for r in rows})
    want = _silences(rows)
    assert any(r[3] is None for r in want) and sum(r[3] is not None for r in want) >= 3
    for parts in (1, 4):
        out = f"{scratch_dir}/{parts}"
        for batch in range(parts):
            mine = set(times[batch * len(times) // parts: (batch + 1) * len(times) // parts])
            feed = _feed(spark, [r for r in rows if r[3] in mine])
            for _ in range(2):  # each batch runs again, as after a failure before its commit
                silence.record_silences(feed, batch, out)
        assert _read(spark, out) == want


def test_silence_stream_resumes_with_new_files(spark, scratch_dir):
    folder, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"

    def run():
        streams.stream_silence_alerts(streams.quote_stream(spark, folder), out, f"{out}/_checkpoint")
        return _read(spark, out)

    first = [(1, 0, 1, 1), (2, 0, 1, 1), (2, 7, 1, 7 * 24)]
    _feed(spark, first).coalesce(1).write.parquet(folder)
    assert run() == []  # seven days behind is still in time
    second = [(2, 8, 1, 8 * 24), (1, 0, 1, 9 * 24)]
    _feed(spark, second).coalesce(1).write.mode("append").parquet(folder)
    assert run() == [("1", 8 * 24, 0, None)]
    third = [(2, 20, 1, 20 * 24), (1, 9, 1, 21 * 24), (1, 13, 1, 22 * 24)]  # only the last catches up
    _feed(spark, third).coalesce(1).write.mode("append").parquet(folder)
    assert run() == [("1", 8 * 24, 0, 22 * 24)] == _silences(first + second + third)
    assert run() == [("1", 8 * 24, 0, 22 * 24)]


def test_correlations_use_shared_days_only():
    rng = np.random.default_rng(1)
    moves = rng.normal(size=(6, 50))
    moves[rng.random(moves.shape) < 0.2] = np.nan
    moves[3] = np.where(np.isnan(moves[3]), np.nan, 0.1)   # never varies
    moves[4, 20:] = np.nan                                 # too few days
    got = peers.correlations(moves[0], moves[1:], shared=25)
    for row, score in zip(moves[1:], got):
        both = ~np.isnan(moves[0]) & ~np.isnan(row)
        if both.sum() < 25 or np.ptp(row[both]) == 0:
            assert np.isnan(score)
        else:
            assert score == pytest.approx(np.corrcoef(moves[0][both], row[both])[0, 1], abs=1e-12)
    assert np.isnan(got).sum() == 2
    assert len(peers.correlations(moves[0], moves[:0], shared=1)) == 0


def test_peers_are_the_same_in_blocks_of_any_size(spark, monkeypatch):
    rng, rows = random.Random(5), []
    for fund in range(9):
        price = 100
        for day in range(25 if fund < 2 else 29 if fund == 2 else 30):
            price = price if fund == 8 else price + rng.choice([-2, -1, 1, 2])
            rows.append((fund, day, price, day * 24 + 20))
    rows += [(20, day, value, at) for fund, day, value, at in rows if fund == 5]  # moves as fund 5 does
    feed = _feed(spark, rows)

    def found():
        best = peers.stale_fund_peers(feed, "2024-01-30", peers=3, shared=20).collect()
        return sorted((r.fund_id, r.rank, r.peer_id, round(r.correlation, 9), round(r.implied_value, 6))
                      for r in best)

    whole = found()
    assert [(r[0], r[1]) for r in whole] == [(f, k) for f in "01" for k in (1, 2, 3)]
    assert "8" not in {r[2] for r in whole}
    for fund in "01":  # of two equal peers the smaller code comes first
        order = [r[2] for r in whole if r[0] == fund]
        assert "20" not in order or order.index("20") == order.index("5") + 1
    monkeypatch.setattr(peers, "BLOCK", 2)
    assert found() == whole
    assert peers.stale_fund_peers(feed.limit(0), "2024-01-30").isEmpty()


def test_names_match_by_words_and_initials(spark):
    register = spark.createDataFrame(
        [("1", "FUNDO DE INVESTIMENTO EM AÇÕES LUMÍ NORTE", 1, 1), ("2", "Fundo de Investimento Cambial Lumi", 0, 0),
         ("3.0", "FUNDO DE INVESTIMENTO IMOBILIÁRIO SERRANO  ", 1, 0), ("4", None, 1, 1), ("5", "", 1, 1),
         ("6", "SERRA Fundo De Investimento Multimercado II", 1, 1)], FUND_REGISTER.schema)
    accounts = spark.createDataFrame([("3.0", 777), ("1", None), (None, 9)], FUND_ACCOUNT.schema)
    book = spark.createDataFrame(
        [(1, None, code, name, Decimal(1), None, None, None) for code, name in
         [(77, "FII SERRAN"), (77, "FII SERRAN"), (None, "fia lumi "), (5, "FIC LUMÍ"), (None, "FIM SERRA"),
          (None, "XYZ"), (None, ""), (8, None)]], FUND_POS.schema)
    got = {(r.fund_code, r.short_name): r for r in names.fund_name_matches(book, register, accounts).collect()}
    assert len(got) == 7
    assert {k: (r.known_tax_id, r.suggested_tax_id) for k, r in got.items()} == {
        (77, "FII SERRAN"): ("30", "30"), (None, "fia lumi "): (None, "1"), (5, "FIC LUMÍ"): (None, "2"),
        (None, "FIM SERRA"): (None, "6"), (None, "XYZ"): (None, None), (None, ""): (None, None),
        (8, None): (None, None)}
    assert all(0 <= r.certainty <= 1 and (r.certainty > 0) == (r.suggested_tax_id is not None)
               for r in got.values())
