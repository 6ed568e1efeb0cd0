"""Segment entities by their weekday activity distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.expand import expand
from monthfold.sources.folders import materialize
from monthfold.spec import FactSpec

SHARES_COLUMN = "weekday_shares"


def weekday_shares(compact: DataFrame, spec: FactSpec, min_events: int) -> DataFrame:
    """Return the share of events per weekday, Monday first, for entities with at least ``min_events`` events."""
    count = F.col(spec.count.name)
    shares = (
        F.sum(F.when(F.weekday(spec.date) == day, count).otherwise(0)) / F.sum(count)
        for day in range(7)
    )
    by_entity = expand(compact, spec.only()).groupBy(*spec.keys)
    profiles = by_entity.agg(
        F.array(*shares).alias(SHARES_COLUMN), F.sum(count).alias("_events")
    )
    return profiles.filter(F.col("_events") >= min_events).drop("_events")


def segment_by_weekday(
    compact: DataFrame,
    spec: FactSpec,
    num_segments: int = 4,
    min_events: int = 50,
    num_runs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster weekday shares with k-means and return each entity's segment and its centroid.

    k-means can converge to a poor local optimum, so it runs ``num_runs`` times and the lowest-cost model is used.
    """
    profiles = materialize(weekday_shares(compact, spec, min_events))
    if profiles.isEmpty():
        return profiles.withColumns(
            {"segment": F.lit(0), "segment_centre": F.col(SHARES_COLUMN)}
        )

    features = profiles.withColumn("features", array_to_vector(SHARES_COLUMN))
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=200, tol=1e-3, solver="row"
    )
    models = (kmeans.setSeed(seed + run).fit(features) for run in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = F.array(
        *(F.lit(centroid.tolist()) for centroid in best_model.clusterCenters())
    )
    return (
        best_model.transform(features)
        .drop("features")
        .withColumn("segment_centre", centroids[F.col("segment")])
    )
