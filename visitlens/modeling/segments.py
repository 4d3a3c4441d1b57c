"""Groups of visitors with similar behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from visitlens.functions.measures import revenue_or_zero

MEASURES = ["sessions", "revenue", "mean_pageviews", "days_inactive"]


def visitor_measures(sessions: DataFrame) -> DataFrame:
    """How often, how much, how deeply and how lately each visitor came."""
    visitors = sessions.groupBy("fullVisitorId").agg(
        F.count("*").alias("sessions"), F.sum(revenue_or_zero()).alias("revenue"),
        F.avg(F.coalesce("totals_pageviews", F.lit(0))).alias("mean_pageviews"), F.max("visitStartTime").alias("last"))
    latest = sessions.agg(F.max("visitStartTime").alias("latest"))  # one row
    return visitors.join(F.broadcast(latest)).select("fullVisitorId", *MEASURES[:3], ((F.col("latest") - F.col("last")) / 86_400.0).alias("days_inactive"))


def fit_segments(visitors: DataFrame, k: int = 6, seed: int = 7) -> PipelineModel:
    """K-means on the logarithms of the measures, each scaled to deviation 1.  A constant
    measure plays no part, and a missing one counts as 0.  The model assigns later visitors too."""
    logs = ", ".join(f"ln(1 + greatest(coalesce({m}, 0), 0)) AS log_{m}" for m in MEASURES)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{m}" for m in MEASURES], outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ]).fit(visitors)


def segment_report(segmented: DataFrame) -> DataFrame:
    """Size and mean measures of each segment."""
    return segmented.groupBy("segment").agg(F.count("*").alias("visitors"), *[F.avg(m).alias(m) for m in MEASURES])
