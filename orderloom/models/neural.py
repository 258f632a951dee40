"""Neural collaborative filtering with distributed training.

Product embeddings are stored in a table, and users are split into fixed-size shards. In each epoch,
every shard trains a replica of the embeddings it needs, and Spark averages the replicas per product
(federated averaging; McMahan et al., 2017). The embedding table is broadcast if it passes the size
check, and joined to the shards otherwise.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import filesystem
from orderloom.filesystem import Location
from orderloom.functions.vectors import vector_mean
from orderloom.kernels import network
from orderloom.kernels.arrays import as_matrix
from orderloom.operators.history import (
    distinct_pairs,
    count_products_per_user,
    count_users_per_product,
)
from orderloom.operators.users import exclude_users, filter_by_users
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import join_lookup, join_vectors
from orderloom.plans.ordering import rank_globally, rank_in_group
from orderloom.plans.scratch import ScratchTable, frees_scratch, materialize
from orderloom.plans.shapes import hash_salt
from orderloom.plans.sizing import (
    estimate_memory_bound_task_count,
    fits_vector_broadcast,
    get_hot_key_threshold,
    materialize_if_large,
    get_shuffle_partitions,
    estimate_task_count,
    ensure_parallelism,
)
from orderloom.recommend.evaluation import ranking_hit_rates
from orderloom.recommend.popularity import popularity_order
from orderloom.sinks.files import write_parquet
from orderloom.sources.candidates import (
    parse_candidate_lists,
    candidate_pairs,
    merge_lists_by_user,
)
from orderloom.sources.datasets import CANDIDATE_LINES, TEST_ROWS, TRAIN_ROWS, Locations


@dataclass(frozen=True)
class NeuralSettings:
    """Hyperparameters for network size and training.

    An epoch is one pass over all pairs. Epochs and sharding are both independent of the cluster
    size.
    """

    n_factors: int = 16
    n_hidden: int = 32
    n_epochs: int = 4
    pairs_per_shard: int = 32_768
    seed: int = 0


DEFAULT_NEURAL_SETTINGS = NeuralSettings()

# Longer histories are split into several training examples of about this many products.
_PRODUCTS_PER_EXAMPLE = 256

_INIT_SCALE = 0.1

# Approximate size of a typical candidate list, in narrow rows.
_ROWS_PER_LIST = 32

# Approximate ratio of the examples' in-memory size to their on-disk size.
_EXAMPLE_GROWTH_FACTOR = 4

_REPLICA_SCHEMA = "slot bigint, row array<float>"
_RANKED_SCHEMA = (
    "product_code string, score double, n_users bigint, rank int, baseline_rank int"
)


@dataclass(frozen=True)
class NeuralScorer:
    """Dense-layer ``weights``, plus each product's ``n_users`` and ``row`` (embedding, then bias)."""

    products: DataFrame
    weights: network.Weights

    @classmethod
    def fit(
        cls, pairs: DataFrame, settings: NeuralSettings = DEFAULT_NEURAL_SETTINGS
    ) -> "NeuralScorer":
        """Fit the model on distinct user-product pairs, which are scanned several times."""
        product_index = ScratchTable(
            rank_globally(count_users_per_product(pairs), popularity_order(), "slot")
        )
        examples = materialize(_build_examples(pairs, product_index.rows, settings))
        params = ScratchTable(
            product_index.rows.select("slot", _initial_weights(settings).alias("row"))
        )
        layers = network.init_layers(
            settings.n_factors, settings.n_hidden, settings.seed
        )
        for epoch in range(settings.n_epochs if product_index.n_rows else 0):
            seed = settings.seed * settings.n_epochs + epoch
            trained = _train_epoch(
                examples,
                _sample_negatives(product_index.n_rows, seed),
                params.rows,
                layers,
                seed,
            )
            previous_params = params
            params = ScratchTable(trained)
            previous_params.drop()
            packed_layers = (
                params.rows.filter(F.col("slot") < 0).toArrow().sort_by("slot")
            )
            layers = network.unpack_layers(as_matrix(packed_layers["row"]), like=layers)
        return cls(
            materialize(product_index.rows.join(params.rows, "slot").drop("slot")),
            layers,
        )

    @property
    def vectors(self) -> DataFrame:
        """Each ``product_code`` with its embedding as ``vector``."""
        vector = F.slice("row", 1, len(self.weights["factor_out"]))
        return self.products.select("product_code", vector.alias("vector"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NeuralScorer":
        """Load a saved model."""
        layers = spark.read.parquet(filesystem.join(folder, "weights")).collect()
        weights = {
            row.name: np.float32(row.values).reshape(row.shape) for row in layers
        }
        return cls(spark.read.parquet(filesystem.join(folder, "products")), weights)

    def save(self, folder: str) -> None:
        """Save the model as two Parquet tables."""
        layers = pa.table(
            {
                "name": list(self.weights),
                "shape": [values.shape for values in self.weights.values()],
                "values": [values.ravel() for values in self.weights.values()],
            }
        )
        spark = self.products.sparkSession
        write_parquet(spark.createDataFrame(layers), filesystem.join(folder, "weights"))
        write_parquet(self.products, filesystem.join(folder, "products"))

    def score(self, candidates: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, and ``n_users``, to candidate pairs of known products.

        User vectors are computed from ``pairs``, which may be newer than the model. Candidates are
        dropped for users with no known product in ``pairs``.
        """
        layers = self.weights

        @F.arrow_udf("double")
        def probability(user_vectors: pa.Array, product_params: pa.Array) -> pa.Array:
            return pa.array(
                network.predict_probabilities(
                    layers, as_matrix(user_vectors), as_matrix(product_params)
                )
            )

        with_user_vectors = join_lookup(
            candidates, materialize_if_large(self._users(pairs)), "user_no"
        )
        return join_vectors(with_user_vectors, self.products, "product_code").select(
            *candidates.columns, probability("vector", "row").alias("score"), "n_users"
        )

    def rank_lists(
        self, lists: DataFrame, pairs: DataFrame, keep_unknown: bool = False
    ) -> DataFrame:
        """Like ``rank_pairs``, for a materialized table with one distinct ``codes`` list per user.

        If the product table is small enough to broadcast, each list is scored and ranked before it
        is exploded, which avoids shuffling the exploded rows.
        """
        passthrough = lists.drop("codes")
        if not fits_vector_broadcast(self.products):
            candidates = lists.select(
                *passthrough.columns, F.explode("codes").alias("product_code")
            )
            max_list_size = lists.agg(F.zeroifnull(F.max(F.size("codes")))).first()[0]
            return self.rank_pairs(candidates, pairs, max_list_size, keep_unknown)
        n_tasks = estimate_memory_bound_task_count(lists, _ROWS_PER_LIST)
        with_user_vectors = join_lookup(
            lists, self._users(pairs), "user_no", n_tasks=n_tasks
        )
        rank_batches = partial(
            network.rank_lists,
            products=self.products.toArrow().combine_chunks(),
            layers=self.weights,
            keep_unknown=keep_unknown,
        )
        schema = StructType([*passthrough.schema, *StructType.fromDDL(_RANKED_SCHEMA)])
        return with_user_vectors.withColumn("codes", F.sort_array("codes")).mapInArrow(
            rank_batches, schema
        )

    def rank_pairs(
        self,
        candidates: DataFrame,
        pairs: DataFrame,
        max_per_user: int,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Score distinct candidate pairs and add their per-user ``rank``.

        ``baseline_rank`` orders by popularity instead. Ties are broken by ascending product code.
        With ``keep_unknown``, products not seen in training are kept with a score of 0.
        """
        scored = self.score(candidates, pairs)
        if keep_unknown:
            unknown = join_lookup(
                candidates, self.products, "product_code", "left_anti"
            )
            unknown = filter_by_users(unknown, self._users(pairs))
            scored = scored.union(unknown.select("*", F.lit(0.0), F.lit(0)))
        baseline = rank_in_group(scored, "user_no", popularity_order(), max_per_user)
        baseline = baseline.withColumnRenamed("rank", "baseline_rank")
        ranked = rank_in_group(
            baseline, "user_no", [F.desc("score"), "product_code"], max_per_user
        )
        return ranked.select(*scored.columns, "rank", "baseline_rank")

    def _users(self, pairs: DataFrame) -> DataFrame:
        vector = vector_mean("row", len(self.weights["factor_out"])).cast(
            "array<float>"
        )
        histories = join_vectors(pairs, self.products, "product_code").groupBy(
            "user_no"
        )
        return histories.agg(vector.alias("vector"))


@frees_scratch
def neural_candidate_ranking(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    k: int = 10,
    settings: NeuralSettings = DEFAULT_NEURAL_SETTINGS,
) -> DataFrame:
    """Train a neural scorer on the training orders and rank each user's candidates with it.

    Writes ``model`` and ``ranking``, and reports the test hit rate at ``k`` for the model and the
    popularity baseline.
    """
    writer = Output(spark, output)
    pairs = materialize(distinct_pairs(TRAIN_ROWS.read(spark, data)))
    scorer = NeuralScorer.fit(pairs, settings)

    def rank_candidates() -> DataFrame:
        lists = parse_candidate_lists(
            ensure_parallelism(CANDIDATE_LINES.read(spark, data))
        )
        users = materialize(
            lists.groupBy("user_no").agg(F.sum(F.size("codes")).alias("n_codes"))
        )
        # Hot users have too many codes to merge their lists into a single row.
        hot_users = ScratchTable(
            users.filter(F.col("n_codes") > get_hot_key_threshold(spark))
        )
        merged = materialize(
            merge_lists_by_user(
                exclude_users(lists, hot_users.rows) if hot_users.n_rows else lists
            )
        )
        ranked = scorer.rank_lists(merged, filter_by_users(pairs, users))
        if hot_users.n_rows:
            candidates = candidate_pairs(filter_by_users(lists, hot_users.rows))
            histories = filter_by_users(pairs, hot_users.rows)
            n_products = scorer.products.count()
            ranked = ranked.union(scorer.rank_pairs(candidates, histories, n_products))
        return writer.store("ranking", ranked)

    results = run_concurrently(
        spark, ranking=rank_candidates, saved=lambda: scorer.save(writer.path("model"))
    )
    writer.report(
        **ranking_hit_rates(results["ranking"], TEST_ROWS.read(spark, data), k)
    )
    return results["ranking"].drop("n_users", "baseline_rank")


def _build_examples(
    pairs: DataFrame, product_index: DataFrame, settings: NeuralSettings
) -> DataFrame:
    """Build training examples with product indices (``slots``), a hash ID (``lot``) and a ``shard``."""
    n_parts = F.ceil(F.col("n_products") / _PRODUCTS_PER_EXAMPLE).alias("n_parts")
    split_users = materialize_if_large(
        count_products_per_user(pairs).select("user_no", n_parts).filter("n_parts > 1")
    )
    with_part_counts = join_lookup(pairs, split_users, "user_no", "left").fillna(
        1, "n_parts"
    )
    n_shards = max(1, math.ceil(pairs.count() / settings.pairs_per_shard))
    example_hash = F.xxhash64("user_no", "part")
    return (
        join_lookup(with_part_counts, product_index, "product_code")
        .groupBy("user_no", hash_salt("product_code", "n_parts").alias("part"))
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        .select(
            F.pmod(example_hash, F.lit(n_shards)).alias("shard"),
            example_hash.alias("lot"),
            "slots",
        )
    )


def _initial_weights(settings: NeuralSettings) -> Column:
    hashes = (
        F.hash("slot", F.lit(settings.seed), F.lit(i))
        for i in range(settings.n_factors)
    )
    embedding = (value / 2**31 * _INIT_SCALE for value in hashes)
    return F.array(*embedding, F.lit(-math.log(network.NEGATIVES_PER_PAIR))).cast(
        "array<float>"
    )


def _sample_negatives(n_slots: int, seed: int) -> Column:
    """Sample one negative per product in the history, uniformly from all product indices."""

    def sample_slot(slot: Column) -> Column:
        return F.pmod(F.xxhash64("lot", slot, F.lit(seed)), F.lit(n_slots)) + 1

    return F.transform("slots", sample_slot)


def _train_epoch(
    examples: DataFrame,
    decoys: Column,
    rows: DataFrame,
    layers: network.Weights,
    seed: int,
) -> DataFrame:
    """Train for one epoch and average each slot's ``row`` over the shards that trained it.

    Every slot appears in at least one shard. ``decoys`` is the negative sampling expression.
    """
    train = _train_by_broadcast if fits_vector_broadcast(rows) else _train_by_join
    mean = vector_mean("row", len(layers["factor_out"]) + 1).cast("array<float>")
    return (
        train(examples, decoys, rows, layers, seed)
        .groupBy("slot")
        .agg(mean.alias("row"))
    )


def _train_by_broadcast(
    examples: DataFrame,
    decoys: Column,
    rows: DataFrame,
    layers: network.Weights,
    seed: int,
) -> DataFrame:
    """Train with broadcast embeddings.

    Each task trains many shards, so their replicas are partially aggregated before the shuffle.
    """
    products = rows.filter(F.col("slot") > 0).toArrow().sort_by("slot").combine_chunks()

    def train(histories: pa.Table) -> pa.Table:
        shard_products = network.select_shard_products(histories, products)
        return network.train_shard(histories, shard_products, layers, seed)

    shards = examples.repartition(
        estimate_task_count(examples, _EXAMPLE_GROWTH_FACTOR), "shard"
    )
    return (
        shards.withColumn("decoys", decoys)
        .groupBy("shard")
        .applyInArrow(train, _REPLICA_SCHEMA)
    )


def _train_by_join(
    examples: DataFrame,
    decoys: Column,
    rows: DataFrame,
    layers: network.Weights,
    seed: int,
) -> DataFrame:
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    with_negatives = examples.withColumn("decoys", decoys)
    slots = F.explode(F.concat("slots", "decoys")).alias("slot")
    shard_slots = with_negatives.select(
        F.col("shard").alias("needed_by"), slots
    ).distinct()
    shard_products = join_lookup(shard_slots, rows, "slot").repartition(
        n_tasks, "needed_by"
    )
    shards = with_negatives.repartition(n_tasks, "shard").groupBy("shard")
    return shards.cogroup(shard_products.groupBy("needed_by")).applyInArrow(
        lambda histories, products: network.train_shard(
            histories, products, layers, seed
        ),
        _REPLICA_SCHEMA,
    )
