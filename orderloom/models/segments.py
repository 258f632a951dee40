"""User segmentation by product preference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.vectors import vector_mean, squared_distance
from orderloom.operators.clustering import with_cluster
from orderloom.operators.features import user_profiles
from orderloom.operators.history import distinct_pairs
from orderloom.output import Output
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.sources.datasets import TRAIN_ROWS, VECTOR_LINES, Locations
from orderloom.sources.vectors import usable_vectors


@frees_scratch
def user_segments(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    n_segments: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster the training users by the mean vector of their products, using k-means.

    Writes the centroids to ``centres``. ``sq_distance`` is a user's squared distance to their
    centroid, which indicates how typical of the segment they are.
    """
    vectors = usable_vectors(VECTOR_LINES.read(spark, data))
    profiles = materialize(
        user_profiles(distinct_pairs(TRAIN_ROWS.read(spark, data)), vectors)
    )
    assignments = with_cluster(
        profiles, "mean_vector", n_segments, "segment", seed=seed
    )

    # Recompute centroids from the final assignments; the model's own are one iteration behind.
    segment_means = assignments.groupBy("segment").agg(
        F.count("*").alias("n_users"), vector_mean("mean_vector").alias("centre")
    )
    centroids = Output(spark, output).store("centres", segment_means)
    distance = squared_distance("mean_vector", "centre").alias("sq_distance")
    with_centroids = join_lookup(assignments, centroids, "segment")
    return with_centroids.select("user_no", "n_products", "segment", distance)
