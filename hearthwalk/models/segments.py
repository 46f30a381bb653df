"""Client segmentation based on the features of viewed items."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from hearthwalk.operators.features import ITEM_FEATURES
from hearthwalk.operators.joins import task_count
from hearthwalk.sources.scratch import stage_and_measure


def segment_clients(views: DataFrame, seed: int, num_segments: int = 8) -> DataFrame:
    """Cluster clients with k-means and return (client_id, items, segment).

    ``views`` has one row of item features per client and viewed item. A client's profile is the
    mean of those features, standardised across all clients. The model is fitted on the distinct
    profiles, weighted by client count.
    """
    profiles, stats = stage_and_measure(
        views.groupBy("client_id").agg(
            count("*").alias("items"),
            *[avg(name).alias(name) for name in ITEM_FEATURES],
        ),
        clients=count("*"),
        means=array(*map(avg, ITEM_FEATURES)),
        deviations=array(*map(stddev_pop, ITEM_FEATURES)),
    )
    if not stats["clients"]:
        return profiles.select("client_id", "items", lit(0).alias("segment"))

    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            ITEM_FEATURES, stats["means"], stats["deviations"]
        )
    ]
    vector = array_to_vector(array(*standardised))
    distinct_profiles = (
        profiles.groupBy(*ITEM_FEATURES)
        .agg(count("*").alias("clients"))
        .repartition(task_count(profiles, stats["clients"]), *ITEM_FEATURES)
        .sortWithinPartitions(*ITEM_FEATURES)
    )
    # Outliers can compress all other standardised profiles into a tiny region. Use zero tolerance
    # to avoid stopping early, and an extra initialisation step to find clusters in that region.
    kmeans = KMeans(k=num_segments, initSteps=3, maxIter=30, tol=0.0, seed=seed)
    kmeans = kmeans.setWeightCol("clients").setPredictionCol("segment")
    model = kmeans.fit(distinct_profiles.withColumn("features", vector))
    assigned = model.transform(profiles.withColumn("features", vector))
    return assigned.select("client_id", "items", "segment")
