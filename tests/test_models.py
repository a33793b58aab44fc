"""Quote models: the anomaly profile against a brute-force computation, and the stop-risk
model's accuracy on snapshots it was not trained on."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from fundwatch.operators import models
from fundwatch.operators.quotes import quote_changes_between
from fundwatch.plans import analytics, quotes
from fundwatch.sources.readers import read_table
from fundwatch.sources.schemas import QUOTE_FEED
from tests.conftest import data_root


def _lower_median(xs):
    s = sorted(xs)
    return s[math.ceil(0.5 * len(s)) - 1]


def test_change_profiles_match_brute_force(spark):
    feed = read_table(spark, data_root("sf0.01"), "quote_feed")
    changes = quote_changes_between(feed, None, dt.date(2024, 5, 27), require_previous=True)
    got = {r.fund_id: (r.history_days, r.median_pct, r.mad_pct)
           for r in models.change_profiles(changes).collect()}
    by_fund: dict = {}
    for r in changes.where("change_pct IS NOT NULL").select("fund_id", "change_pct").collect():
        by_fund.setdefault(r.fund_id, []).append(r.change_pct)
    assert got.keys() == by_fund.keys()
    for fund, xs in by_fund.items():
        med = _lower_median(xs)
        mad = _lower_median([abs(x - med) for x in xs])
        assert got[fund] == (len(xs), med, mad), fund


def test_anomaly_scores_cover_the_window(spark):
    root = data_root("sf0.01")
    scored = analytics.quote_anomaly_model(spark, root)
    window = quotes.quote_changes(spark, root)
    rows = scored.collect()
    assert rows and all(r.is_anomaly == (r.robust_z is not None and abs(r.robust_z) >= 3.5)
                        for r in rows)
    assert len(rows) == window.count()


def test_stop_model_ranks_held_out_snapshots(spark):
    feed = read_table(spark, data_root("sf0.1"), "quote_feed")
    train_dates = models.weekly_snapshots(dt.date(2023, 1, 6), dt.date(2023, 12, 29))
    test_dates = models.weekly_snapshots(dt.date(2024, 1, 5), dt.date(2024, 6, 14))
    model = models.fit_stop_model(models.stop_features(feed, train_dates))
    held_out = model.transform(models.stop_features(feed, test_dates)).persist()
    auc, by_recency = (BinaryClassificationEvaluator(labelCol="stopped", rawPredictionCol=c)
                       .evaluate(held_out) for c in ("rawPrediction", "days_since_last"))
    assert auc >= 0.8, auc
    assert auc > by_recency
    assert held_out.where("days_since_last >= 7").count() == 0
    cutoff = models.best_cutoff(models.stop_probability(model, models.stop_features(feed, train_dates)))
    flagged, caught = 0, 0
    for row in held_out.select("probability", "stopped").collect():
        if row.probability[1] >= cutoff:
            flagged, caught = flagged + 1, caught + row.stopped
    late = held_out.where("days_since_last >= 3").agg({"*": "count", "stopped": "sum"}).first()
    stops, n = held_out.where("stopped = 1").count(), held_out.count()
    figures = f"{caught} of {flagged} flagged stop, {stops} of {n} in all; three days late: {late}"
    print(figures)
    assert 0 < flagged < n / 20 and caught / flagged > 20 * stops / n, figures


def test_cutoff_balances_missed_stops_and_false_flags(spark):
    rows = [(0.06, 1.0), (0.05, 1.0), (0.045, 0.0), (0.04, 1.0)] + [(0.01, 0.0)] * 20 + [(0.01, 1.0)]
    scored = spark.createDataFrame(rows, "stop_probability double, stopped double")
    assert models.best_cutoff(scored) == 0.04
    assert models.best_cutoff(scored.where("stopped = 0")) == 1.0
    assert models.best_cutoff(scored.limit(0)) == 1.0


def test_stop_features_see_only_what_had_arrived(spark):
    def quote(fund, day, received, value=1):
        return (fund, "@VCOTA", dt.date.fromisoformat(day), Decimal(value),
                dt.datetime.fromisoformat(received).replace(tzinfo=dt.timezone.utc))

    feed = spark.createDataFrame([
        quote(1, "2024-03-07", "2024-03-07T20:00:00"),
        quote(1, "2024-03-08", "2024-03-09T08:00:00"),  # arrives after the snapshot
        quote(1, "2024-03-11", "2024-03-11T20:00:00"),
        quote(2, "2024-03-08", "2024-03-08T20:00:00"),
        quote(3, "2024-03-01", "2024-03-01T20:00:00"),  # silent before the snapshot's week
    ], QUOTE_FEED.schema)
    features = models.stop_features(feed, [dt.date(2024, 3, 8)])
    assert {(r.fund_id, r.days_since_last, r.quotes_12w, r.stopped)
            for r in features.collect()} == {(1, 1.0, 1.0, 0.0), (2, 0.0, 1.0, 1.0)}


def test_stop_features_read_only_the_dates_they_need(spark):
    feed = read_table(spark, data_root("sf0.01"), "quote_feed")
    plan = models.stop_features(feed, [dt.date(2024, 3, 8)])._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(quote_date,2023-12-16)" in plan
    assert "LessThanOrEqual(quote_date,2024-03-15)" in plan
