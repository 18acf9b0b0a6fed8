"""Scoring client-minutes as attack or not, learned from analyst verdicts.

Each (ip, minute) with traffic gets features from one aggregation over the
requests: volume, how many different requests and user agents it used, and
its share of 4xx/5xx answers.  Floods hammer one path with one agent;
crawlers walk many paths; retry storms fail with 5xx.  A prior score built
from volume and request diversity is corrected by a ridge regression on what it
misses of the latest verdicts.  The penalty keeps the correction small while
verdicts are few, so one formula holds for any number of them.  Each labelled
window gets the score of a regression on all labels but its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodsense.config import WINDOW_DURATION, shared_root
from floodsense.functions import logline as L

FEATURES = [
    "log_requests", "diversity", "log_agents", "share_5xx", "share_4xx", "prior",
    "log_neighbours", "log_client_minutes",
]


def _agent(value):
    return F.when(F.size(F.split(value, '"')) >= 6, F.split(value, '"').getItem(5))


def window_features(requests: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Per (ip, window start) with a timed request: the classifier's features."""
    status = L.status_code("value")
    agg = (
        requests.where(F.col("event_datetime").isNotNull())
        .groupBy(F.window("event_datetime", duration).start.alias("start"), "ip")
        .agg(
            F.count(F.lit(1)).alias("n"),
            # These sketches stay as small as the few values that most client-minutes have.
            F.hll_sketch_estimate(F.hll_sketch_agg(L.request_text("value"))).alias("n_requests"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_agent(F.col("value")))).alias("n_agents"),
            F.avg(status.startswith("5").cast("double")).alias("share_5xx"),
            F.avg(status.startswith("4").cast("double")).alias("share_4xx"),
        )
    )
    diversity = F.least(F.lit(1.0), F.col("n_requests") / F.col("n"))
    prior = (1.0 - diversity) * (1.0 - F.exp(-F.col("n") / 50.0))
    # Context of the same client: traffic in the minutes around this one
    # (campaigns last, retry storms pass) and how many minutes it is active.
    # A client's partition holds one row per active minute.
    by_client = Window.partitionBy("ip")
    around = by_client.orderBy(F.unix_seconds("start")).rangeBetween(-120, 120)
    agg = agg.withColumns({
        "neighbours": F.sum("n").over(around) - F.col("n"),
        "client_minutes": F.count(F.lit(1)).over(by_client),
    })
    return agg.select(
        "ip",
        "start",
        F.log1p("n").alias("log_requests"),
        diversity.alias("diversity"),
        F.log1p("n_agents").alias("log_agents"),
        F.coalesce("share_5xx", F.lit(0.0)).alias("share_5xx"),
        F.coalesce("share_4xx", F.lit(0.0)).alias("share_4xx"),
        prior.alias("prior"),
        F.log1p("neighbours").alias("log_neighbours"),
        F.log1p("client_minutes").alias("log_client_minutes"),
    )


def _inputs() -> list[Column]:
    return [F.lit(1.0), *[F.col(name) for name in FEATURES]]


def _fit(labelled: DataFrame, penalty: float) -> tuple[list[float], list[list[float]]]:
    """Ridge weights on what the prior misses, and the inverse of the penalised sums of products."""
    x, missed = _inputs(), F.col("label") - F.col("prior")
    products = [F.coalesce(F.sum(a * b), F.lit(0.0)) for a in x for b in [*x, missed]]
    sums = np.array(labelled.agg(*products).first(), float).reshape(len(x), len(x) + 1)
    inverse = np.linalg.inv(sums[:, :-1] + penalty * np.eye(len(x)))
    return (inverse @ sums[:, -1]).tolist(), inverse.tolist()


def _weighted(weights: list[float]) -> Column:
    return sum((value * weight for value, weight in zip(_inputs(), weights)), F.lit(0.0))


def score_windows(requests: DataFrame, labels: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Score in [0, 1] for every (ip, window) with traffic: ip, start, score.

    ``labels`` holds ``ip, window_start, is_attack`` (one decided label per
    window).  Without labels the score ranks windows by the prior alone.
    """
    decided = labels.select("ip", F.col("window_start").alias("start"),
                            F.col("is_attack").cast("double").alias("label"))
    shared_root(requests.sparkSession)
    # The features are computed once, for the sums and for the scores.
    windows = window_features(requests).join(decided, ["ip", "start"], "left").checkpoint()
    weights, inverse = _fit(windows.where(F.col("label").isNotNull()), penalty)
    correction, missed = _weighted(weights), F.col("label") - F.col("prior")
    # A ridge regression tells what it would say without one of its rows from that row's leverage.
    leverage = sum((value * _weighted(row) for value, row in zip(_inputs(), inverse)), F.lit(0.0))
    without_own = missed - (missed - correction) / (1.0 - leverage)
    attack = F.col("prior") + F.coalesce(without_own, correction)
    return windows.select("ip", "start", (1.0 / (1.0 + F.exp(4.0 * (0.5 - attack)))).alias("score"))
