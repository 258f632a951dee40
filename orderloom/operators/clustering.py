"""k-means clustering on an array column."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_cluster(
    df: DataFrame,
    vector_col: str,
    k: int,
    output_col: str,
    max_iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_col`` with each vector's cluster ID, from 0 to ``k - 1``."""
    if k == 1 or df.isEmpty():
        return df.withColumn(output_col, F.lit(0))
    points = df.withColumn("_point", array_to_vector(F.col(vector_col)))
    kmeans = KMeans(
        featuresCol="_point", predictionCol=output_col, k=k, maxIter=max_iterations
    )
    return kmeans.setSeed(seed).fit(points).transform(points).drop("_point")
