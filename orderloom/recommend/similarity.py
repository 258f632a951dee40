"""Recommendations based on the similarity of product vectors to each user's order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.vectors import dot
from orderloom.operators.expansion import explode_list_members
from orderloom.operators.features import normalize_vectors, user_profiles
from orderloom.operators.history import PAIR_KEY, distinct_pairs
from orderloom.operators.users import filter_by_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import top_k_per_group
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import materialize_if_large
from orderloom.recommend.retrieval import retrieve_top_unseen
from orderloom.sources.candidates import candidate_users, with_user_no
from orderloom.sources.datasets import (
    CANDIDATE_LINES,
    TRAIN_ROWS,
    VECTOR_LINES,
    Locations,
)
from orderloom.sources.vectors import usable_vectors


@frees_scratch
def user_history_vectors(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the mean vector of the distinct products that each training user ordered."""
    vectors = usable_vectors(VECTOR_LINES.read(spark, data))
    return user_profiles(distinct_pairs(TRAIN_ROWS.read(spark, data)), vectors)


@frees_scratch
def candidate_vector_ranking(
    spark: SparkSession, data: Locations, *, k: int = 10
) -> DataFrame:
    """Rank each user's candidates by cosine similarity to the user's mean history vector."""
    lines = CANDIDATE_LINES.read(spark, data)
    vectors = materialize(usable_vectors(VECTOR_LINES.read(spark, data)))
    train = filter_by_users(
        TRAIN_ROWS.read(spark, data), materialize_if_large(candidate_users(lines))
    )
    profiles = user_profiles(distinct_pairs(train), vectors).drop("n_products")
    normalized_profiles = materialize_if_large(
        normalize_vectors(profiles, "mean_vector")
    )

    candidates = explode_list_members(
        join_lookup(with_user_no(lines), normalized_profiles, "user_no")
    )
    scored = join_lookup(
        candidates, normalize_vectors(vectors, "vector"), "product_code"
    ).select("line_id", *PAIR_KEY, dot("mean_vector", "vector").alias("score"))
    # Take the top k per list first: it needs no shuffle and retains each user's overall top k.
    score_order = [F.desc("score"), "product_code"]
    top_per_list = top_k_per_group(scored, ["line_id"], score_order, k)
    deduplicated = top_per_list.groupBy(*PAIR_KEY).agg(F.max("score").alias("score"))
    top_per_user = top_k_per_group(deduplicated, ["user_no"], score_order, k)
    return top_per_user.select("user_no", "rank", "product_code", "score")


@frees_scratch
def approx_nearest_products(
    spark: SparkSession, data: Locations, *, k: int = 10
) -> DataFrame:
    """Retrieve the unseen products with the highest cosine similarity to each training user.

    Searches the whole vector file by cluster, pruning only clusters that cannot improve the top k.
    """
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    vectors = usable_vectors(VECTOR_LINES.read(spark, data))
    profiles = user_profiles(pairs, vectors).withColumnRenamed("mean_vector", "vector")
    return retrieve_top_unseen(
        normalize_vectors(profiles, "vector"),
        normalize_vectors(vectors, "vector"),
        pairs,
        k,
    )
