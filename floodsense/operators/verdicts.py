"""Analyst verdicts on (client, minute) windows: latest labels, conflicts, rule scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _latest_order():
    """Order of verdicts: decided later wins, then the greater verdict_id."""
    return F.struct("decided_at", "verdict_id")


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """Per (ip, window_start): the latest decided verdict (ties: greatest verdict_id).

    Windows whose latest verdict is undecided (null) are left out.
    """
    latest = verdicts.groupBy("ip", "window_start").agg(
        F.max_by("is_attack", _latest_order()).alias("is_attack")
    )
    return latest.where(F.col("is_attack").isNotNull())


def verdict_conflicts(verdicts: DataFrame) -> DataFrame:
    """Windows reviewed more than once, with the vote split and the latest verdict."""
    return (
        verdicts.groupBy("ip", "window_start")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("is_attack")).alias("attack_votes"),
            F.count_if(~F.col("is_attack")).alias("benign_votes"),
            F.count_if(F.col("is_attack").isNull()).alias("undecided"),
            F.max_by("is_attack", _latest_order()).alias("latest"),
        )
        .where(F.col("reviews") >= 2)
    )


def rule_precision(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of alerts against labelled windows."""
    predicted = alerts.select("ip", F.col("start").alias("window_start"), F.lit(True).alias("alert"))
    scored = labels.join(predicted, ["ip", "window_start"], "left").select(
        F.col("is_attack").alias("actual"), F.coalesce("alert", F.lit(False)).alias("pred")
    )
    counts = scored.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("pred") & F.col("actual")).alias("tp"),
        F.count_if(F.col("pred") & ~F.col("actual")).alias("fp"),
        F.count_if(~F.col("pred") & F.col("actual")).alias("fn"),
        F.count_if(~F.col("pred") & ~F.col("actual")).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "labelled",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def threshold_scores(minute_counts: DataFrame, labels: DataFrame, thresholds) -> DataFrame:
    """Confusion counts, precision and recall of the count rule at several thresholds.

    Each labelled window gets its request count (0 when the client sent no
    timed request in it); the rule predicts an attack when the count is above
    the threshold.  The labels are few, so every threshold is scored from one
    join of labels with counts.
    """
    counts = minute_counts.select("ip", F.col("start").alias("window_start"), "count")
    scored = labels.join(counts, ["ip", "window_start"], "left").select(
        F.col("is_attack").alias("actual"), F.coalesce("count", F.lit(0)).alias("count"),
        F.explode(F.array(*[F.lit(int(t)) for t in sorted(thresholds)])).alias("threshold"),
    )
    pred = F.col("count") > F.col("threshold")
    actual = F.col("actual")
    counted = scored.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(pred & actual).alias("tp"),
        F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"),
        F.count_if(~pred & ~actual).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counted.select(
        F.col("threshold").cast("int").alias("threshold"),
        "labelled", "tp", "fp", "fn", "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def review_queue(alerts: DataFrame, verdicts: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts whose latest verdict does not decide them, with what is known about each client.

    Adds ``attack_verdicts`` and ``benign_verdicts`` of the client for any window, and
    ``stored_windows``: how many distinct windows of the client in the alert table ``stored``
    start before the alert.  For these, stored windows and alerts are put in one order
    per client and counted along it, so no alert meets every stored window.
    """
    decided = latest_labels(verdicts).select("ip", F.col("window_start").alias("start"))
    votes = verdicts.groupBy("ip").agg(
        F.count_if("is_attack").alias("attack_verdicts"), F.count_if(~F.col("is_attack")).alias("benign_verdicts"))
    known = stored.where(F.col("start").isNotNull()).select("ip", "start").distinct()
    open_alerts = alerts.join(decided, ["ip", "start"], "left_anti")
    both = open_alerts.withColumn("known", F.lit(0)).unionByName(known.withColumn("known", F.lit(1)), allowMissingColumns=True)
    earlier = Window.partitionBy("ip").orderBy(F.unix_micros("start")).rangeBetween(Window.unboundedPreceding, -1)
    counted = both.withColumn("stored_windows", F.coalesce(F.sum("known").over(earlier), F.lit(0))).where(F.col("known") == 0)
    filled = [F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("attack_verdicts", "benign_verdicts")]
    return counted.join(votes, "ip", "left").select("start", "end", "ip", "count", *filled, "stored_windows")
