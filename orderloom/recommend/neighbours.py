"""Item-based collaborative filtering using product co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.history import distinct_pairs, count_users_per_product
from orderloom.operators.users import exclude_users, filter_by_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import top_k_per_group
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import (
    estimate_memory_bound_task_count,
    fits_vector_broadcast,
    materialize_if_large,
)
from orderloom.recommend.cooccurrence import top_neighbours, find_wide_baskets
from orderloom.sources.datasets import TRAIN_ROWS, Locations

N_NEIGHBOURS = 20


@frees_scratch
def co_ordered_products(
    spark: SparkSession, data: Locations, *, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Find each product's top neighbours by the number of training users who ordered both.

    ``cosine`` normalizes the shared user count by the popularity of both products, which
    distinguishes real affinity from chance co-occurrence of two best sellers.
    """
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    popularity = materialize_if_large(count_users_per_product(pairs))
    links = materialize(top_neighbours(pairs, find_wide_baskets(pairs), n_neighbours))
    links = join_lookup(links, popularity, "product_code")
    links = join_lookup(
        links, popularity.toDF("neighbour_code", "n_other"), "neighbour_code"
    )
    cosine = F.col("n_shared") / F.sqrt(
        F.col("n_users").cast("double") * F.col("n_other")
    )
    return links.select(
        "product_code", "rank", "neighbour_code", "n_shared", cosine.alias("cosine")
    )


@frees_scratch
def neighbour_recommendations(
    spark: SparkSession,
    data: Locations,
    *,
    k: int = 10,
    n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Recommend unseen products that often co-occur with each training user's ordered products.

    Each of the user's products votes for its neighbours, weighted by the number of shared users.
    """
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    wide_baskets = find_wide_baskets(pairs)
    product_votes = materialize(
        _build_neighbour_votes(top_neighbours(pairs, wide_baskets, n_neighbours))
    )

    # Repartition regular users' pairs by user before exploding the votes, so the exploded rows
    # need no shuffle. Pairs from wide baskets stay distributed to avoid skew.
    regular_pairs = exclude_users(pairs, wide_baskets)
    n_tasks = estimate_memory_bound_task_count(pairs, n_neighbours + 1)
    if fits_vector_broadcast(product_votes):
        regular_votes = regular_pairs.repartition(n_tasks, "user_no").join(
            F.broadcast(product_votes), "product_code"
        )
    else:
        regular_votes = join_lookup(
            regular_pairs, product_votes, "product_code"
        ).repartition(n_tasks, "user_no")
    wide_votes = join_lookup(
        filter_by_users(pairs, wide_baskets), product_votes, "product_code"
    )
    return _top_k_by_votes(regular_votes, k).unionByName(_top_k_by_votes(wide_votes, k))


def _build_neighbour_votes(neighbours: DataFrame) -> DataFrame:
    """Build each product's ``votes``: one per neighbour, plus a zero self-vote marking it seen."""
    votes = F.collect_list(F.struct(F.col("neighbour_code").alias("code"), "n_shared"))
    self_vote = F.struct(
        F.col("product_code").alias("code"), F.lit(0).cast("bigint").alias("n_shared")
    )
    return neighbours.groupBy("product_code").agg(
        F.array_append(votes, self_vote).alias("votes")
    )


def _top_k_by_votes(user_votes: DataFrame, k: int) -> DataFrame:
    scores = (
        user_votes.select(
            "user_no", F.inline("votes").alias("product_code", "n_shared")
        )
        .groupBy("user_no", "product_code")
        .agg(F.sum("n_shared").alias("score"), (F.min("n_shared") > 0).alias("is_new"))
    )
    top_products = top_k_per_group(
        scores.filter("is_new"), ["user_no"], [F.desc("score"), "product_code"], k
    )
    return top_products.select("user_no", "rank", "product_code", "score")
