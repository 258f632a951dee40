"""Learn product embeddings from the training orders and write the product vector file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.functions.text import SEPARATOR
from orderloom.functions.vectors import dot, is_nonzero, vector_mean, l2_normalize
from orderloom.models.factors import DEFAULT_ALS_SETTINGS, FactorModel, ALSSettings
from orderloom.operators.features import user_profiles
from orderloom.operators.history import PAIR_KEY, distinct_pairs
from orderloom.operators.users import distinct_users, filter_by_users
from orderloom.output import Output
from orderloom.plans.joins import join_lookup, join_vectors
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import materialize_if_large
from orderloom.sources.datasets import TEST_ROWS, TRAIN_ROWS, Locations


@frees_scratch
def product_vectors_learn(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    settings: ALSSettings = DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Learn a unit vector per training product, so products that share users have similar vectors.

    Writes ``vector_lines`` in the input format of candidate expansion. Reports users' mean cosine
    similarity to their test products, and to the average product as a baseline. ``n_arbitrary``
    counts products with all-zero factors, whose fallback vectors carry no information.
    """
    writer = Output(spark, output)
    size = settings.n_factors
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    factors = FactorModel.fit(pairs, settings).products

    # The factors of a product that shares no users with other products can decay to zero. Its
    # direction is then undefined, so fall back to a vector hashed from the product code.
    fallback_vector = F.array(
        *(F.hash("product_code", F.lit(i)) + 0.5 for i in range(size))
    )
    nonzero_vector = F.when(is_nonzero("vector"), F.col("vector")).otherwise(
        fallback_vector
    )
    flagged = factors.withColumns(
        {"vector": l2_normalize(nonzero_vector), "is_arbitrary": ~is_nonzero("vector")}
    )
    flagged = materialize(flagged)
    vectors = flagged.drop("is_arbitrary")

    writer.write_lines("vector_lines", format_vector_lines(vectors))
    writer.report(
        n_products=vectors,
        n_arbitrary=flagged.filter("is_arbitrary"),
        **_mean_cosine_similarities(
            vectors, pairs, distinct_pairs(TEST_ROWS.read(spark, data)), size
        ),
    )
    return vectors


def format_vector_lines(vectors: DataFrame) -> DataFrame:
    """Serialize each product's code and ``vector`` elements as a delimited ``line``."""
    elements = F.col("vector").cast("array<string>")
    return vectors.select(
        F.concat_ws(SEPARATOR, "product_code", elements).alias("line")
    )


def _mean_cosine_similarities(
    vectors: DataFrame, pairs: DataFrame, test_pairs: DataFrame, size: int
) -> dict:
    """Return the mean similarity of users' training products to unseen test products and all products."""
    centroid = F.lit(vectors.agg(vector_mean("vector", size)).first()[0]).cast(
        "array<double>"
    )
    histories = filter_by_users(pairs, distinct_users(test_pairs))
    unseen_pairs = test_pairs.join(histories, list(PAIR_KEY), "left_anti")
    eval_pairs = join_lookup(
        unseen_pairs,
        materialize_if_large(user_profiles(histories, vectors, size)),
        "user_no",
    )
    metrics = join_vectors(eval_pairs, vectors, "product_code").agg(
        F.count("*").alias("n_judged"),
        F.avg(dot("mean_vector", "vector", size)).alias("cosine_with_test_product"),
        F.avg(dot("mean_vector", centroid, size)).alias("cosine_with_any_product"),
    )
    return metrics.first().asDict()
