"""Quote models: per-fund normal movement, and the risk that a fund stops publishing.

Both learn from the whole current feed with distributed aggregations (and,
for the stop risk, Spark ML's logistic regression) and score the as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.functions.dates import as_date, trailing_month
from fundwatch.functions.labels import breaches
from fundwatch.operators.feed import current_feed, share_prices, winning_row
from fundwatch.operators.quotes import quote_changes, quote_changes_between

# Scale factor of the modified z-score: 0.6745 (x - median) / MAD is comparable
# to a standard score for normally distributed changes.
MAD_SCALE = 0.6745


def change_profiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per fund: number of daily changes, their median and median absolute deviation.

    Quantile sketches merge map-side, so a fund with a long history is
    summarised without gathering its rows in one task.
    """
    x = changes.where(F.col("change_pct").isNotNull())
    med = x.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.percentile_approx("change_pct", 0.5, accuracy).alias("median_pct"))
    dev = (x.join(med.select("fund_id", "median_pct"), "fund_id")
           .groupBy("fund_id")
           .agg(F.percentile_approx(F.abs(F.col("change_pct") - F.col("median_pct")), 0.5,
                                    accuracy).alias("mad_pct")))
    return med.join(dev, "fund_id")


def quote_anomalies(feed: DataFrame, as_of, threshold: float = 3.5, min_history: int = 20,
                    pct=3) -> DataFrame:
    """Trailing-month quote changes scored against each fund's own normal movement.

    The profile is learnt from the day-over-day changes before the window
    (quotes whose previous calendar day was quoted, so gaps do not add
    artificial flat changes). A change is
    anomalous when its modified z-score reaches ``threshold`` and the fund
    has at least ``min_history`` changes to learn from; ``fixed_alert``
    shows the fixed-threshold rule for comparison.
    """
    start, _ = trailing_month(as_of)
    history = quote_changes_between(feed, None, start - dt.timedelta(days=1),
                                    require_previous=True)
    profiles = change_profiles(history)
    window = quote_changes(feed, as_of)
    scored = window.join(profiles, "fund_id", "left")
    usable = (F.col("history_days") >= min_history) & (F.col("mad_pct") > 0)
    z = F.when(usable & F.col("change_pct").isNotNull(),
               F.lit(MAD_SCALE) * (F.col("change_pct") - F.col("median_pct")) / F.col("mad_pct"))
    return scored.select(
        "fund_id", "quote_date", "value", "prev_value", "change_pct", "change_label",
        F.coalesce("history_days", F.lit(0)).alias("history_days"), "median_pct", "mad_pct",
        z.alias("robust_z"), F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("is_anomaly"),
        breaches("value", "prev_value", pct).alias("fixed_alert"))


FEATURES = ["days_since_last", "quotes_4w", "quotes_12w", "mean_lag_hours"]
# Days of deliveries that describe a fund at a snapshot.
HISTORY_DAYS = 84


def stop_features(feed: DataFrame, snapshot_dates: list[dt.date],
                  horizon_days: int = 7) -> DataFrame:
    """Delivery-history features and the stop label per (fund, snapshot date).

    A snapshot holds the funds that still published in its week, as seen from the rows received
    by its end (UTC): funds already silent are no prediction. The features describe the 12 weeks
    up to it (recency, counts, arrival lag in hours after the quote date's UTC midnight);
    ``stopped`` is 1 when the fund has no quote in the ``horizon_days`` after it. Only the dates
    that the snapshots need are read. The snapshot dates are a short literal list: each row is
    tagged with the snapshots it informs (an array filter, no join), and the tagged rows are
    aggregated per (fund, snapshot), which combines map-side.
    """
    snapshots = sorted(set(snapshot_dates))
    rows = share_prices(feed, snapshots[0] - dt.timedelta(days=HISTORY_DAYS - 1),
                        snapshots[-1] + dt.timedelta(days=horizon_days))
    dates = F.array(*[F.lit(d) for d in snapshots])
    q = F.col("quote_date")
    received = F.floor(F.unix_seconds("received_at") / 86400)
    informs = F.filter(dates, lambda d: (q <= d) & (q > F.date_sub(d, HISTORY_DAYS))
                       & (received <= F.unix_date(d)))
    past = (rows.select("fund_id", "quote_date", "value", "received_at",
                        F.explode(informs).alias("as_of"))
            .groupBy("fund_id", "as_of", "quote_date").agg(F.max(winning_row()).alias("row"))
            .where(F.col("row.value").isNotNull()))
    lag = (F.unix_seconds("row.received_at") - F.unix_date("quote_date").cast("long") * 86400) / 3600
    recent4 = F.col("quote_date") > F.date_sub("as_of", 28)
    feats = past.groupBy("fund_id", "as_of").agg(
        F.datediff(F.col("as_of"), F.max("quote_date")).cast("double").alias("days_since_last"),
        F.count(F.when(recent4, 1)).cast("double").alias("quotes_4w"),
        F.count(F.lit(1)).cast("double").alias("quotes_12w"),
        F.coalesce(F.avg(F.when(recent4, lag)), F.lit(0.0)).alias("mean_lag_hours"))
    feats = feats.where(F.col("days_since_last") < 7)
    follows = F.filter(dates, lambda d: (q > d) & (q <= F.date_add(d, horizon_days)))
    published = (current_feed(rows).where(F.col("value").isNotNull())
                 .select("fund_id", F.explode(follows).alias("as_of")).distinct()
                 .withColumn("published", F.lit(1)))
    labelled = feats.join(published, ["fund_id", "as_of"], "left")
    return labelled.withColumn("stopped", F.when(F.col("published").isNull(), 1.0)
                               .otherwise(0.0)).drop("published")


def weekly_snapshots(first: dt.date, last: dt.date) -> list[dt.date]:
    """The Fridays between ``first`` and ``last``."""
    d = first + dt.timedelta(days=(4 - first.weekday()) % 7)
    out = []
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def fit_stop_model(training: DataFrame):
    """Logistic regression of ``stopped`` on the delivery features (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="stopped", maxIter=50,
                                 regParam=0.01)]
    return Pipeline(stages=stages).fit(training)


def stop_probability(model, rows: DataFrame) -> DataFrame:
    """Rows with ``stop_probability`` (probability of class 1) from a fitted model."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("stop_probability",
                             vector_to_array("probability")[1]).drop("raw", "features",
                                                                      "rawPrediction",
                                                                      "probability",
                                                                      "prediction")


def best_cutoff(scored: DataFrame, steps: int = 1000) -> float:
    """The probability from which on a flag catches stops best, by the F1 score on ``scored`` rows.

    Stops are rare, so their probabilities stay far below a half. Rows are counted by probability in
    ``steps`` steps; only those counts reach the driver. Without any stop there is no cutoff: 1.
    """
    counts = scored.groupBy(F.floor(F.col("stop_probability") * steps).alias("step")).agg(
        F.count("*").alias("n"), F.sum("stopped").alias("stops")).orderBy(F.desc("step")).collect()
    total, flagged, caught, best = sum(r.stops for r in counts), 0, 0.0, (0.0, 1.0)
    for r in counts:
        flagged, caught = flagged + r.n, caught + r.stops
        best = max(best, (2 * caught / (flagged + total), r.step / steps))
    return best[1]


def stale_risk(feed: DataFrame, as_of, training_weeks: int = 52, horizon_days: int = 7,
               cutoff: float | None = None) -> DataFrame:
    """Probability that each active fund publishes no quote in the week after ``as_of``.

    Trained on weekly snapshots of the ``training_weeks`` before ``as_of``
    whose horizon has fully elapsed, then applied to the as-of date. Funds are flagged from ``cutoff``
    on, by default the one that flags best on the training snapshots.
    """
    end = as_date(as_of)
    last_train = end - dt.timedelta(days=horizon_days + 1)
    snaps = weekly_snapshots(last_train - dt.timedelta(weeks=training_weeks), last_train)
    training = stop_features(feed, snaps, horizon_days)
    model = fit_stop_model(training)
    if cutoff is None:
        cutoff = best_cutoff(stop_probability(model, training))
    current = stop_features(feed, [end], horizon_days).drop("stopped")
    scored = stop_probability(model, current)
    return scored.select(F.col("fund_id").cast("string").alias("fund_id"), "as_of", *FEATURES,
                         "stop_probability",
                         (F.col("stop_probability") >= cutoff).alias("predicted_stop"))
