"""PageRank-style random walk on the bipartite user-product graph."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.operators.history import distinct_pairs, count_users_per_product
from orderloom.operators.users import distinct_users
from orderloom.plans.joins import LookupJoiner, join_lookup
from orderloom.plans.scratch import ScratchTable, cached, frees_scratch, materialize
from orderloom.plans.sizing import fits_one_task, estimate_task_count
from orderloom.sources.datasets import TRAIN_ROWS, Locations

# Takes each product's per-user contribution (``share``) and returns the pairs with two added
# columns: the user's degree (``n_products``) and total incoming contribution (``received``).
PropagationStep = Callable[[DataFrame], DataFrame]


@frees_scratch
def product_walk_scores(
    spark: SparkSession,
    data: Locations,
    *,
    n_iterations: int = 10,
    damping: float = 0.85
) -> DataFrame:
    """Score products by their visit probability in a random walk on the user-product graph.

    User weights are initialized uniformly, so a reseller with thousands of products counts no more
    than any other customer. The scores sum to 1.
    """
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    return compute_random_walk_scores(pairs, n_iterations, damping)


def compute_random_walk_scores(
    pairs: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Return ``product_code``, ``score`` and ``n_users`` after ``n_iterations`` on distinct pairs.

    Each user's weight is split equally among their products, and each product's score equally among
    its users. Incoming user weight is scaled by ``damping``; the rest is redistributed uniformly.
    """
    if n_iterations < 1:
        raise ConfigurationError("the walk needs at least one iteration")
    uniform_weight = 1 / max(distinct_users(pairs).count(), 1)
    scores = ScratchTable(
        count_users_per_product(pairs).withColumn("score", F.lit(0.0))
    )
    contribution = (F.col("score") / F.col("n_users")).alias("share")

    strategy = (
        _propagate_within_partitions
        if fits_one_task(scores.rows)
        else _propagate_with_joins
    )
    with strategy(pairs) as propagate_to_users:
        for iteration in range(n_iterations):
            teleport_weight = (
                (1 - damping) * uniform_weight if iteration else uniform_weight
            )
            user_weight = teleport_weight + damping * F.col("received")
            new_scores = (
                propagate_to_users(scores.rows.select("product_code", contribution))
                .groupBy("product_code")
                .agg(F.sum(user_weight / F.col("n_products")), F.count("*"))
            )
            prev_scores, scores = scores, ScratchTable(
                new_scores.toDF("product_code", "score", "n_users")
            )
            prev_scores.drop()
    return scores.rows


@contextmanager
def _propagate_within_partitions(pairs: DataFrame) -> Iterator[PropagationStep]:
    """Yield a window-based propagation step that shuffles the pairs only once.

    Intended for small product catalogs, which bound the number of rows in each user's window.
    """
    user_window = Window.partitionBy("user_no")
    user_aggs = {
        "received": F.sum("share").over(user_window),
        "n_products": F.count("*").over(user_window),
    }
    pairs_by_user = pairs.repartition(
        estimate_task_count(pairs), "user_no"
    ).sortWithinPartitions("user_no")
    with cached(pairs_by_user):
        yield lambda contribs: join_lookup(
            pairs_by_user, contribs, "product_code"
        ).withColumns(user_aggs)


@contextmanager
def _propagate_with_joins(pairs: DataFrame) -> Iterator[PropagationStep]:
    """Yield a join-based propagation step that scales to any catalog size and user degree."""
    user_aggs = F.sum("share").alias("received"), F.count("*").alias("n_products")
    user_joiner = LookupJoiner(pairs, "user_no")
    product_joiner = LookupJoiner(pairs, "product_code")
    yield lambda contribs: user_joiner.join(
        product_joiner.join(contribs).groupBy("user_no").agg(*user_aggs)
    )
