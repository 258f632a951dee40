"""Collaborative filtering by matrix factorisation of user-product interactions.

Alternating least squares (ALS) needs only sums over each user's or product's interactions. A user's
vector is solved in the partition that holds their basket and added directly to the per-product
sums, so only those sums are stored and shuffled. Hot users and products are partially aggregated
across many tasks, and each vector is solved from the total. Partitioning does not affect the model.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.functions.vectors import VECTOR_SIZE, l2_normalize
from orderloom.kernels import least_squares
from orderloom.operators.history import (
    distinct_pairs,
    identified,
    count_products_per_user,
    count_users_per_product,
)
from orderloom.operators.users import (
    common_users,
    distinct_users,
    exclude_users,
    filter_by_users,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import LookupJoiner, join_lookup, join_vectors
from orderloom.plans.scratch import ScratchTable, frees_scratch, materialize
from orderloom.plans.sizing import (
    estimate_memory_bound_task_count,
    fits_vector_broadcast,
    get_hot_key_threshold,
)
from orderloom.recommend.evaluation import hit_rate
from orderloom.recommend.popularity import most_popular_unseen
from orderloom.recommend.retrieval import retrieve_top_unseen
from orderloom.sinks.files import write_parquet
from orderloom.sources.datasets import TEST_ROWS, TRAIN_ROWS, Locations


@dataclass(frozen=True)
class ALSSettings:
    """Hyperparameters for implicit-feedback ALS (Hu, Koren and Volinsky, 2008)."""

    n_factors: int = VECTOR_SIZE
    n_iterations: int = 5
    regularization: float = 0.5
    confidence: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if min(self.n_factors, self.n_iterations, self.regularization) <= 0:
            raise ConfigurationError(
                f"sizes and the regularization must be positive: {self}"
            )


DEFAULT_ALS_SETTINGS = ALSSettings()

# Popularity share is an extra vector dimension in retrieval. A small scale keeps user norms low.
_SHARE_UNIT = 0.125

# Approximate size, in narrow rows, of an interaction joined to its user or product vector.
_ROWS_PER_LINK = 3


@dataclass(frozen=True)
class FactorModel:
    """Latent factors (``vector``) per user, with ``n_products``, and per product, with ``n_users``."""

    users: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, pairs: DataFrame, settings: ALSSettings = DEFAULT_ALS_SETTINGS
    ) -> "FactorModel":
        """Fit the model on distinct user-product pairs, which are scanned several times.

        User vectors are derived from the product vectors and computed lazily.
        """
        baskets = _UserBaskets(pairs, settings)
        users = baskets.with_random_vectors()
        for _ in range(settings.n_iterations):
            products = baskets.solve_products(users)
            users = baskets.solve_users(products)
        return cls(
            users.filter(F.isnotnull("n_products")).drop("keys"),
            materialize(count_users_per_product(pairs)).join(products, "product_code"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        """Load a saved model."""
        users_path, products_path = (
            filesystem.join(folder, name) for name in ("users", "products")
        )
        return cls(spark.read.parquet(users_path), spark.read.parquet(products_path))

    def save(self, folder: str) -> None:
        """Save the model as two Parquet tables."""
        run_concurrently(
            self.users.sparkSession,
            users=lambda: write_parquet(self.users, filesystem.join(folder, "users")),
            products=lambda: write_parquet(
                self.products, filesystem.join(folder, "products")
            ),
        )

    def recommend(self, pairs: DataFrame, k: int) -> DataFrame:
        """Return each user's top ``k`` products, excluding the training ``pairs``.

        The score is the inner product plus the share of all users who ordered the product. Without
        that term, a dominant best seller gets its own latent dimension and is never recommended to
        users who have not ordered it.
        """
        popularity_share = F.col("n_users") / max(self.users.count(), 1)
        users = self.users.withColumn("vector", F.array_append("vector", _SHARE_UNIT))
        products = self.products.withColumn(
            "vector", F.array_append("vector", popularity_share / _SHARE_UNIT)
        )
        top_k = retrieve_top_unseen(users, products, pairs, k)
        return top_k.select("user_no", "rank", "product_code", "score")


@frees_scratch
def factor_model_recommendations(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    k: int = 10,
    settings: ALSSettings = DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Fit ALS on the training orders and recommend unseen products to every user.

    Writes ``model`` and ``recommendations``, and reports the test hit rates of the model and the
    popularity baseline.
    """
    writer = Output(spark, output)
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    test_df = identified(TEST_ROWS.read(spark, data))

    def fit_and_recommend() -> DataFrame:
        FactorModel.fit(pairs, settings).save(writer.path("model"))
        model = FactorModel.load(spark, writer.path("model"))
        return writer.store("recommendations", model.recommend(pairs, k))

    def evaluate_baseline() -> dict:
        eval_users = common_users(pairs, test_df).select("user_no")
        return hit_rate(most_popular_unseen(eval_users, pairs, k), test_df)

    results = run_concurrently(
        spark, recommendations=fit_and_recommend, baseline=evaluate_baseline
    )
    test_recommendations = filter_by_users(
        results["recommendations"], distinct_users(test_df)
    )
    writer.report(
        model=hit_rate(test_recommendations, test_df), baseline=results["baseline"]
    )
    return results["recommendations"]


class _UserBaskets:
    """Interactions grouped by ``user_no``, with ``n_products`` and the aggregation ``keys``.

    The keys identify the sums that the user's vector contributes to: their product codes, plus null
    for the sum over all users. A hot user has one row per key, with ``n_products`` set only on the
    null-key row.
    """

    def __init__(self, pairs: DataFrame, settings: ALSSettings):
        self._settings = settings
        self._n_tasks = estimate_memory_bound_task_count(pairs, _ROWS_PER_LINK)
        self._tables: list[ScratchTable] = []
        self._hot: DataFrame | None = None
        global_key = F.array(F.lit(None).cast("string"))
        is_hot = F.col("n_products") > get_hot_key_threshold(pairs.sparkSession)
        hot_users = ScratchTable(count_products_per_user(pairs).filter(is_hot))
        if hot_users.n_rows:
            hot_pairs = filter_by_users(pairs, hot_users.rows)
            hot_pairs = hot_pairs.select(
                "user_no", F.lit(None), F.array("product_code")
            )
            self._hot = materialize(
                hot_users.rows.withColumn("keys", global_key).union(hot_pairs)
            )
            pairs = exclude_users(pairs, hot_users.rows)
        keys = F.concat(F.sort_array(F.collect_list("product_code")), global_key).alias(
            "keys"
        )
        by_user = pairs.repartition(self._n_tasks, "user_no").groupBy("user_no")
        self._ordinary = materialize(
            by_user.agg(F.count("*").alias("n_products"), keys)
        )

        # Only the first exploded row of each basket keeps the keys array.
        exploded = F.inline(F.arrays_zip("keys", F.array("keys"))).alias(
            "product_code", "keys"
        )
        self._links = self._ordinary.select(
            F.col("user_no").alias("key"), "n_products", exploded
        )
        self._joiner = LookupJoiner(self._links, "product_code")

    def with_random_vectors(self) -> DataFrame:
        """Return the baskets with a unit ``vector`` that depends only on the user and the seed."""
        seed = F.lit(self._settings.seed)
        dims = range(self._settings.n_factors)
        random_vector = F.array(
            *(F.hash("user_no", seed, F.lit(dim)) + 0.5 for dim in dims)
        )
        baskets = (
            self._ordinary if self._hot is None else self._ordinary.union(self._hot)
        )
        return baskets.withColumn("vector", l2_normalize(random_vector))

    def solve_users(self, products: DataFrame) -> DataFrame:
        """Return the baskets with each user's ``vector`` solved against fixed product vectors."""
        gram = _gram_matrix(products, self._settings.n_factors)
        terms = products.select(
            "product_code", F.array_append("vector", 1.0).alias("term")
        )
        if fits_vector_broadcast(products):
            # A broadcast join keeps each basket's rows contiguous.
            interactions = self._links.join(F.broadcast(terms), "product_code")
        else:
            interactions = self._joiner.join(terms).repartition(self._n_tasks, "key")
            interactions = interactions.sortWithinPartitions("key", "product_code")
        users = self._solve(
            interactions.select("key", "n_products", "keys", "term"), gram, "user_no"
        )
        if self._hot is None:
            return users
        interactions = self._hot.select(
            F.get("keys", 0).alias("product_code"), "user_no"
        ).dropna()
        with_vectors = join_vectors(interactions, products, "product_code")
        hot_vectors = self._solve_parts(
            _compute_partial_terms(with_vectors, F.array("user_no")), gram, "user_no"
        )
        return users.union(join_lookup(self._hot, hot_vectors, "user_no"))

    def solve_products(self, users: DataFrame) -> DataFrame:
        """Solve product vectors from baskets with user vectors, and drop all earlier solutions."""
        n_factors = self._settings.n_factors
        terms = ScratchTable(_compute_partial_terms(users, F.col("keys")))
        global_terms = terms.rows.filter(F.isnull("key")).select(
            F.slice("term", 1, n_factors).alias("vector")
        )
        stale_tables, self._tables = [*self._tables, terms], []
        product_terms = terms.rows.filter(F.isnotnull("key"))
        products = self._solve_parts(
            product_terms, _gram_matrix(global_terms, n_factors), "product_code"
        )
        for table in stale_tables:
            table.drop()
        return products

    def _solve_parts(self, terms: DataFrame, gram: np.ndarray, key: str) -> DataFrame:
        sorted_terms = terms.repartition(self._n_tasks, "key").sortWithinPartitions(
            "key"
        )
        self._tables.append(ScratchTable(self._solve(sorted_terms, gram, key)))
        return self._tables[-1].rows

    def _solve(self, terms: DataFrame, gram: np.ndarray, key: str) -> DataFrame:
        solve = partial(
            least_squares.solve_sorted,
            gram=gram,
            confidence=self._settings.confidence,
            regularization=self._settings.regularization,
        )
        passthrough_ddl = "".join(
            f"{name} {dtype}, " for name, dtype in terms.drop("term").dtypes
        )
        solved = terms.mapInArrow(solve, f"{passthrough_ddl}vector array<double>")
        return solved.withColumnRenamed("key", key)


def _compute_partial_terms(vectors: DataFrame, keys: Column) -> DataFrame:
    return vectors.select("vector", keys.alias("keys")).mapInArrow(
        least_squares.condensed_terms, "key string, term array<double>"
    )


def _gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    partial_sums = vectors.select("vector").mapInArrow(
        least_squares.gram_cells, "cell long, value double"
    )
    sums = dict(partial_sums.groupBy("cell").sum("value").collect())
    return np.reshape(
        [sums.get(cell, 0.0) for cell in range(size * size)], (size, size)
    )
