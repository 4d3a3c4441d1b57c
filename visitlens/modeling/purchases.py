"""How likely a session is to buy, judged by a model that never saw its visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.measures import pageviews_per_hit, revenue_or_zero
from visitlens.modeling.boosting import predict, train
from visitlens.modeling.trees import Bins, Model, Settings
from visitlens.operators import encode as EN

NUMBERS = ["visitNumber", "totals_hits", "totals_pageviews", "totals_bounces", "totals_newVisits"]
CATEGORIES = ["channelGrouping", "device_browser", "device_deviceCategory", "device_operatingSystem", "geoNetwork_continent", "geoNetwork_subContinent",
              "geoNetwork_country", "geoNetwork_city", "trafficSource_source", "trafficSource_medium", "trafficSource_campaign", "trafficSource_isTrueDirect"]
FEATURES = [*NUMBERS, *CATEGORIES, "is_mobile", "pageviews_per_hit", "hour", "weekday"]
SETTINGS = Settings(loss="logistic", rate=0.1)
ROUNDS = 100


def visitor_fold(k: int):
    """A fold that all sessions of a visitor share."""
    return F.pmod(F.xxhash64("fullVisitorId"), F.lit(k)).cast("int")


def session_table(sessions: DataFrame, k: int) -> DataFrame:
    """Sessions with features, ``fold`` and ``bought``.  No feature depends on revenue; absent numbers count as 0."""
    coded = EN.encode(sessions, EN.build_dictionary([sessions], CATEGORIES), CATEGORIES)
    start = F.col("visitStartTime")
    table = coded.withColumns({
        "is_mobile": F.col("device_isMobile").cast("int"), "pageviews_per_hit": pageviews_per_hit("totals_pageviews", "totals_hits"),
        "hour": F.floor(F.pmod(start, F.lit(86_400)) / 3_600), "weekday": F.pmod(F.floor(start / 86_400), F.lit(7)),
        "fold": visitor_fold(k), "bought": revenue_or_zero() > 0, "row": F.xxhash64(*sessions.columns),
    })
    return table.select("fullVisitorId", "sessionId", "date", "fold", "bought", "row", F.col("bought").cast("double").alias("label"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def fold_classifiers(table: DataFrame, k: int, rounds: int = ROUNDS, model_dir: str | None = None) -> tuple[dict[str, Model], Bins]:
    """One classifier per fold, learned from all other folds.  All take the same number of
    rounds: choosing it by the fold left out would let its visitors in."""
    return train(table, FEATURES, "label", "row", rounds, "fold", {f"fold_{i}": i for i in range(k)}, patience=rounds, settings=SETTINGS, model_dir=model_dir)


def out_of_fold(table: DataFrame, models: dict[str, Model], bins: Bins) -> DataFrame:
    """Every session with the ``probability`` that the model of its own fold gives."""
    scored = [predict(table.where(F.col("fold") == i), {"probability": m}, bins) for i, m in enumerate(models.values())]
    out = scored[0]
    for more in scored[1:]:
        out = out.unionByName(more)
    return out
