"""End-to-end pipeline from orders to an evaluated ranking. Only the catalogue is precomputed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.jobs.candidates import publish_expansion
from orderloom.jobs.splits import last_product_holdout
from orderloom.models.neural import DEFAULT_NEURAL_SETTINGS, NeuralScorer
from orderloom.models.product_vectors import format_vector_lines
from orderloom.operators.history import MIN_ACTIVE_PRODUCTS, PAIR_KEY
from orderloom.operators.sampling import (
    DEFAULT_NUM_NEGATIVES,
    format_candidate_lines,
    sample_candidates,
)
from orderloom.operators.users import split_by_side
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.recommend.evaluation import ranking_hit_rates
from orderloom.sources.datasets import Locations


@frees_scratch
def orders_to_ranked_candidates(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    min_products: int = MIN_ACTIVE_PRODUCTS,
    n_sampled: int = DEFAULT_NUM_NEGATIVES,
    k: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Hold out each active user's last product, train on the rest, and rank it against negatives.

    Writes ``holdout`` (as in ``last_product_holdout``), the learned ``vector_lines``, the candidate
    lists and their expansion under ``candidates`` (as in ``candidate_vector_export``, but with the
    expanded lines in a compressed table), and the ``ranking``. Reports the hit rate at ``k`` for
    the neural model and the popularity baseline.
    """
    writer = Output(spark, output)
    split = last_product_holdout(
        spark, data, writer.path("holdout"), min_products=min_products
    )
    train, test = (subset.select(*PAIR_KEY) for subset in split_by_side(split).values())
    product_pool = train.select("product_code").distinct()
    scorer, candidates = run_concurrently(
        spark,
        scorer=lambda: NeuralScorer.fit(
            train, replace(DEFAULT_NEURAL_SETTINGS, seed=seed)
        ),
        lists=lambda: materialize(
            sample_candidates(test, split, product_pool, n_sampled, seed)
        ),
    ).values()

    def publish_inputs() -> None:
        line_id = F.xxhash64("line").alias("line_id")
        vector_lines = format_vector_lines(scorer.vectors)
        candidate_lines = format_candidate_lines(candidates)
        writer.write_lines("vector_lines", vector_lines)
        with_ids = (
            lines.select(line_id, "line") for lines in (candidate_lines, vector_lines)
        )
        publish_expansion(
            *with_ids, Output(spark, writer.path("candidates")), compressed=True
        )

    def rank_and_evaluate() -> DataFrame:
        # Test products missing from the training set cannot be scored and are ranked last.
        ranked = scorer.rank_lists(
            candidates.withColumnRenamed("candidates", "codes"),
            train,
            keep_unknown=True,
        )
        is_test = (F.col("product_code") == F.col("test_product")).alias("is_test")
        labelled = ranked.select(
            *PAIR_KEY, is_test, "score", "n_users", "rank", "baseline_rank"
        )
        ranking = writer.store("ranking", labelled)
        writer.report(**ranking_hit_rates(ranking.filter("is_test"), test, k))
        return ranking.drop("n_users", "baseline_rank")

    return run_concurrently(spark, inputs=publish_inputs, ranking=rank_and_evaluate)[
        "ranking"
    ]
