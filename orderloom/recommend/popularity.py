"""Popularity baseline for benchmarking trained recommenders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.history import (
    distinct_pairs,
    filter_catalog_orders,
    count_users_per_product,
)
from orderloom.operators.users import distinct_users, filter_by_users
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import rank_globally
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import (
    estimate_memory_bound_task_count,
    materialize_if_large,
)
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import CATALOG_LINES, TEST_ROWS, TRAIN_ROWS, Locations

_RANKS_PER_PAGE = 4096


@frees_scratch
def popular_unseen_products(
    spark: SparkSession, data: Locations, *, k: int = 10
) -> DataFrame:
    """Recommend to each test user the most popular catalogue products they have not ordered."""
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    catalog_pairs = filter_catalog_orders(
        pairs, listed_codes(CATALOG_LINES.read(spark, data))
    )
    return most_popular_unseen(
        distinct_users(TEST_ROWS.read(spark, data)), catalog_pairs, k
    )


def popularity_order() -> list[Column | str]:
    """Return the popularity sort order: user count descending, then product code ascending."""
    return [F.desc_nulls_last("n_users"), "product_code"]


def get_top_product_codes(pairs: DataFrame, n: int) -> list[str]:
    """Return the codes of the ``n`` most popular products."""
    return [
        row.product_code
        for row in count_users_per_product(pairs).orderBy(popularity_order()).take(n)
    ]


def most_popular_unseen(users: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most popular products in ``pairs`` that each user has not ordered."""
    users = materialize_if_large(users)
    product_ranks = materialize_if_large(
        rank_globally(count_users_per_product(pairs), popularity_order(), "place")
    )
    seen_ranks = join_lookup(
        filter_by_users(pairs, users), product_ranks, "product_code"
    )
    unseen_ranks = first_unseen_ranks(users, seen_ranks, k)
    unseen_ranks = unseen_ranks.select(
        "user_no", F.posexplode("places").alias("n_before", "place")
    )
    rank = (F.col("n_before") + 1).alias("rank")
    return join_lookup(unseen_ranks, product_ranks, "place").select(
        "user_no", rank, "product_code", "n_users"
    )


def first_unseen_ranks(users: DataFrame, seen_ranks: DataFrame, k: int) -> DataFrame:
    """Add ``places``: each user's first ``k`` ranks that are not a ``place`` in ``seen_ranks``.

    For a user with m products, the result lies within the first k + m ranks. Only those are
    checked, so the cost is linear in users and pairs. Ranks are processed in pages, which spreads
    a very long order history across many tasks.
    """
    key_cols = users.columns
    n_tasks = estimate_memory_bound_task_count(users, k)
    seen_by_page = seen_ranks.groupBy(*key_cols, _page_index("place").alias("page"))
    seen_by_page = materialize(seen_by_page.agg(F.collect_list("place").alias("taken")))
    pages = (
        users.unionByName(seen_by_page, allowMissingColumns=True)
        .select(*key_cols, F.array_size("taken").alias("n_taken"))
        .repartition(n_tasks, *key_cols)
        .groupBy(*key_cols)
        .agg((F.zeroifnull(F.sum("n_taken")) + k).alias("depth"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), _page_index("depth"))))
        .repartition(n_tasks, *key_cols, "page")
        .join(
            seen_by_page.repartition(n_tasks, *key_cols, "page").hint("merge"),
            [*key_cols, "page"],
            "left",
        )
    )
    page_offset = F.col("page") * _RANKS_PER_PAGE
    candidate_ranks = F.sequence(
        page_offset + 1, F.least("depth", page_offset + _RANKS_PER_PAGE)
    )
    unseen_in_page = F.slice(
        F.array_except(candidate_ranks, F.coalesce("taken", F.array())), 1, k
    )
    by_user = (
        pages.select(*key_cols, unseen_in_page.alias("free"))
        .repartition(n_tasks, *key_cols)
        .groupBy(*key_cols)
    )
    unseen_ranks = F.slice(F.sort_array(F.flatten(F.collect_list("free"))), 1, k)
    return by_user.agg(unseen_ranks.alias("places"))


def _page_index(rank_col: str) -> Column:
    return F.floor((F.col(rank_col) - 1) / _RANKS_PER_PAGE)
