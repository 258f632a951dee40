"""K-core pruning: apply interdependent user and product filters until convergence."""

from functools import reduce
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.filesystem import Location
from orderloom.operators.history import (
    MIN_ACTIVE_PRODUCTS,
    PAIR_KEY,
    filter_active_histories,
    distinct_pairs,
    identified,
)
from orderloom.operators.users import (
    MIN_REPEAT_ROWS,
    SPLIT_SIDES,
    common_users,
    exclude_users,
    filter_by_users,
    split_by_side,
    verify_aligned,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import frees_scratch, materialize, scratch_folder
from orderloom.plans.shapes import union_with_label
from orderloom.plans.sizing import materialize_if_large
from orderloom.sinks.batches import BucketedTable
from orderloom.sources.datasets import ORDER_RECORDS, TEST_ROWS, TRAIN_ROWS, Locations


class PrunedNodes(NamedTuple):
    """The users and products removed by k-core pruning."""

    users: DataFrame
    products: DataFrame

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose user or product was pruned."""
        filtered_df = join_lookup(df, self.products, "product_code", "left_anti")
        return exclude_users(filtered_df, self.users)


@frees_scratch
def active_core_pairs(
    spark: SparkSession,
    data: Locations,
    *,
    min_products: int = MIN_ACTIVE_PRODUCTS,
    min_users: int = 5,
) -> DataFrame:
    """Return the k-core: the largest set of pairs in which all users and products are active.

    A single pass of each filter is not enough, because dropping a rare product can push a user
    below ``min_products``.
    """
    orders = ORDER_RECORDS.read(spark, data)
    product_codes = orders.select("product_code").distinct()
    pairs = materialize(
        filter_active_histories(distinct_pairs(orders), min_products, product_codes)
    )
    return (
        prune_to_k_core(pairs, pairs, min_products, min_users)
        .remove_from(pairs)
        .select(*PAIR_KEY)
    )


@frees_scratch
def stable_aligned_users(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_train_rows: int = MIN_REPEAT_ROWS,
) -> DataFrame:
    """Align train and test so that every user has a test product in the retained train set.

    Dropping a user also drops their training rows, which can leave other users' test products
    unseen in training. Writes the retained users' ``train`` rows and their ``test`` rows for
    products seen in training, and returns those users.
    """
    writer = Output(spark, output)
    train = identified(TRAIN_ROWS.read(spark, data))
    test = identified(TEST_ROWS.read(spark, data))
    eligible_users = common_users(train, test).filter(
        F.col("n_train_rows") >= min_train_rows
    )
    combined_df = union_with_label("side", {"train": train, "test": test})
    splits = split_by_side(
        materialize(
            filter_by_users(
                combined_df, materialize_if_large(eligible_users.select("user_no"))
            )
        )
    )

    pruned = prune_to_k_core(
        splits["test"], splits["train"], min_products=1, min_users=1
    )
    written = writer.write_all_csv(
        {side: pruned.remove_from(splits[side]) for side in SPLIT_SIDES}
    ).values()
    writer.report(**verify_aligned(*written))
    return common_users(*written)


def prune_to_k_core(
    user_edges: DataFrame, product_edges: DataFrame, min_products: int, min_users: int
) -> PrunedNodes:
    """Iteratively prune users and products until all remaining nodes meet their minimum degree.

    A user needs at least ``min_products`` remaining rows in ``user_edges``, and a product at least
    ``min_users`` in ``product_edges``. Both inputs should be materialized. They are bucketed once;
    each iteration then reads only the buckets of the keys pruned in the previous iteration and of
    the keys that lose an edge. There is no iteration limit.
    """
    spark = user_edges.sparkSession
    with scratch_folder(spark, "peeling") as scratch_dir:
        users, products = run_concurrently(
            spark,
            users=lambda: _BipartiteSide(
                scratch_dir, "user_no", min_products, user_edges, holds=product_edges
            ),
            products=lambda: _BipartiteSide(
                scratch_dir, "product_code", min_users, product_edges, holds=user_edges
            ),
        ).values()
        # Prune the users that start below the threshold, then alternate between the two sides.
        products.weaken(users.take_lost_links())
        for side, other_side in cycle([(products, users), (users, products)]):
            if (removed_edges := side.take_lost_links()) is None:
                return PrunedNodes(
                    **run_concurrently(spark, users=users.gone, products=products.gone)
                )
            other_side.weaken(removed_edges)


class _BipartiteSide:
    """Pruning state for one side of the bipartite graph (users or products).

    Tracks each node's remaining degree, initialized from ``degree_edges``, and the edges in
    ``holds``, which count toward the degrees of the opposite side.
    """

    def __init__(
        self,
        scratch_dir: str,
        key: str,
        min_degree: int,
        degree_edges: DataFrame,
        holds: DataFrame,
    ):
        spark, (other_key,) = holds.sparkSession, set(PAIR_KEY) - {key}
        self._key = key
        self._is_gone = F.col("n_left") < min_degree
        self._degrees = BucketedTable(
            spark,
            filesystem.join(scratch_dir, f"degrees-by-{key}"),
            f"{key} string, n_left bigint",
            merge={"n_left": F.min("n_left")},
        )
        self._links = BucketedTable(
            spark,
            filesystem.join(scratch_dir, f"links-by-{key}"),
            f"{key} string, {other_key} string, n_links bigint",
            merge={"n_links": F.sum("n_links")},
        )
        ones = degree_edges.select(key, F.lit(1).cast("bigint"))
        zeros = holds.select(key, F.lit(0))
        initial_degrees = (
            ones.union(zeros)
            .toDF(key, "n")
            .groupBy(key)
            .agg(F.sum("n").alias("n_left"))
        )
        run_concurrently(
            spark,
            degrees=lambda: self._degrees.store(initial_degrees, 0),
            links=lambda: self._links.store(holds.withColumn("n_links", F.lit(1)), 0),
        )
        # IDs of the degree batches whose pruned keys have not yet been propagated to the other side.
        self._untold = [0]

    def take_lost_links(self) -> DataFrame | None:
        """Return the edges of the keys pruned since the last call, or None if none were pruned."""
        if not self._untold:
            return None
        updated_degrees = reduce(
            DataFrame.union, map(self._degrees.read_batch, self._untold)
        )
        pruned_keys, self._untold = (
            updated_degrees.filter(self._is_gone).select(self._key),
            [],
        )
        if pruned_keys.isEmpty():
            return None
        return join_lookup(
            self._links.read_near(pruned_keys), pruned_keys, self._key, "left_semi"
        )

    def weaken(self, removed_edges: DataFrame | None) -> None:
        """Decrement and persist the degrees of the remaining keys affected by ``removed_edges``."""
        if removed_edges is None:
            return
        decrements = materialize_if_large(
            removed_edges.select(self._key, F.col("n_links").alias("n_lost"))
        )
        current_degrees = self._degrees.read_near(decrements)
        updated_degrees = (
            current_degrees.unionByName(decrements, allowMissingColumns=True)
            .groupBy(self._key)
            .agg(F.min("n_left").alias("n_left"), F.sum("n_lost").alias("n_lost"))
            .filter(~self._is_gone & F.isnotnull("n_lost"))
            .withColumn("n_left", F.col("n_left") - F.col("n_lost"))
        )
        self._untold.append(self._degrees.next_batch())
        self._degrees.store(updated_degrees, self._untold[-1])
        self._degrees.expire()

    def gone(self) -> DataFrame:
        """Return all pruned keys as a materialized DataFrame."""
        return materialize(
            self._degrees.read_unmerged().filter(self._is_gone).select(self._key)
        )
