"""Hit rate and NDCG metrics for evaluating recommenders against held-out orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.expansion import explode_list_members
from orderloom.operators.history import (
    PAIR_KEY,
    distinct_pairs,
    identified,
    count_users_per_product,
)
from orderloom.plans.joins import with_shuffle_join_hint, join_lookup
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import summarize
from orderloom.plans.sizing import materialize_if_large
from orderloom.recommend.popularity import popularity_order
from orderloom.sources.candidates import with_user_no
from orderloom.sources.datasets import CANDIDATE_LINES, TEST_ROWS, TRAIN_ROWS, Locations

# Caps the broadcast table of top products. Affects which rows are shuffled, but never their ranks.
MAX_CHART_PRODUCTS = 10_000


@frees_scratch
def candidate_hit_rate(
    spark: SparkSession, data: Locations, *, cutoffs: tuple[int, ...] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute the popularity baseline's hit rate and NDCG on the candidate lists at each cutoff.

    Only lists containing one of their user's test products are evaluated, using the best-ranked
    test product.
    """
    popularity = materialize_if_large(
        count_users_per_product(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    )
    candidate_lines = CANDIDATE_LINES.read(spark, data)
    test_df = TEST_ROWS.read(spark, data)
    top_candidates = materialize(
        _filter_top_candidates(candidate_lines, test_df, popularity)
    )

    # Candidates known to outrank every test product are only counted. The rest are joined and ranked.
    candidates_to_rank = _flag_test_pairs(
        top_candidates.filter("NOT is_ahead").drop("is_ahead"), test_df
    )
    candidates_to_rank = join_lookup(
        candidates_to_rank, popularity, "product_code", "left"
    )

    list_window = Window.partitionBy("line_id").orderBy(*popularity_order())
    best_ranks = (
        candidates_to_rank.withColumn("place", F.row_number().over(list_window))
        .filter("is_test_pair")
        .unionByName(top_candidates.filter("is_ahead"), allowMissingColumns=True)
        .groupBy("line_id")
        .agg((F.count_if("is_ahead") + F.min("place")).alias("place"))
        .filter(F.isnotnull("place"))
    )

    def build_metrics(k: int) -> dict[str, Column]:
        is_hit = F.col("place") <= k
        discounted_gain = F.when(is_hit, 1 / F.log2(F.col("place") + 1)).otherwise(0.0)
        return {**_hit_rate_aggregates(is_hit), "ndcg": F.avg(discounted_gain)}

    return summarize(best_ranks, "k", {k: build_metrics(k) for k in cutoffs})


def hit_rate(recommendations: DataFrame, test_df: DataFrame) -> dict:
    """Compute the hit rate over users with recommendations, where any test product is a hit."""
    flagged_pairs = _flag_test_pairs(recommendations.select(*PAIR_KEY), test_df)
    user_hits = flagged_pairs.groupBy("user_no").agg(
        (F.count("is_test_pair") > 0).alias("is_hit")
    )
    return (
        user_hits.agg(_as_struct(_hit_rate_aggregates(F.col("is_hit"))))
        .first()[0]
        .asDict()
    )


def ranking_hit_rates(
    ranking: DataFrame, test_df: DataFrame, k: int
) -> dict[str, dict]:
    """Compute the hit rate at ``k`` for the ``model`` ranking and the popularity ``baseline``.

    ``ranking`` contains pairs with the model's ``rank`` and the ``baseline_rank``. Only rows that
    match a test pair are used, and users with no such row are excluded.
    """
    test_pairs = materialize_if_large(distinct_pairs(test_df))
    best_ranks = (
        ranking.join(with_shuffle_join_hint(test_pairs), list(PAIR_KEY), "left_semi")
        .groupBy("user_no")
        .agg(F.min("rank").alias("model"), F.min("baseline_rank").alias("baseline"))
    )
    metrics = {
        name: _as_struct(_hit_rate_aggregates(F.col(name) <= k))
        for name in ("model", "baseline")
    }
    return best_ranks.agg(_as_struct(metrics)).first()[0].asDict(recursive=True)


def _filter_top_candidates(
    candidate_lines: DataFrame, test_df: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Keep the candidates that could be one of their user's test products or outrank one.

    A product's score is its user count if it is among the top products, and 0 otherwise. A higher
    score always ranks first, so a candidate scoring below all of its user's test products cannot
    affect their ranks and is dropped. One scoring above all of them is flagged ``is_ahead``.
    """
    top_products = F.broadcast(
        popularity.orderBy(*popularity_order()).limit(MAX_CHART_PRODUCTS)
    )
    score = F.zeroifnull("n_users")
    user_score_bounds = (
        identified(test_df)
        .join(top_products, "product_code", "left")
        .groupBy("user_no")
        .agg(F.min(score).alias("lowest"), F.max(score).alias("highest"))
    )
    list_score_bounds = (
        join_lookup(
            with_user_no(candidate_lines).select("line_id", "user_no"),
            materialize_if_large(user_score_bounds),
            "user_no",
        )
        .groupBy("line_id")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )
    is_ahead = F.coalesce(score > F.col("highest"), F.lit(False))
    # Candidates are already partitioned by list, so each task hashes one row per list and needs no
    # shuffle or sort of its candidates. Lines with a null id match no bounds and are kept in full.
    return (
        explode_list_members(candidate_lines)
        .join(
            materialize_if_large(list_score_bounds).hint("shuffle_hash"),
            "line_id",
            "left",
        )
        .join(top_products, "product_code", "left")
        .filter((score >= F.col("lowest")) | F.isnull("line_id"))
        .select("line_id", *PAIR_KEY, is_ahead.alias("is_ahead"))
    )


def _hit_rate_aggregates(is_hit: Column) -> dict[str, Column]:
    return {
        "n_judged": F.count("*"),
        "n_hits": F.count_if(is_hit),
        "hit_rate": F.avg(is_hit.cast("double")),
    }


def _as_struct(metrics: Mapping[str, Column]) -> Column:
    return F.struct(*(metric.alias(name) for name, metric in metrics.items()))


def _flag_test_pairs(df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``is_test_pair``, which is true for pairs in the test set and null otherwise."""
    test_pairs = distinct_pairs(test_df).withColumn("is_test_pair", F.lit(True))
    return join_lookup(df, test_pairs, PAIR_KEY, "left")
