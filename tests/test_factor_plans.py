"""Check that each factor model plan gives standard ALS and exact top-k with little shuffle."""

import numpy as np
import pyarrow as pa
import pytest

from orderloom.kernels import least_squares
from orderloom.kernels.arrays import as_lists, as_matrix
from orderloom.models.factors import FactorModel, ALSSettings
from orderloom.plans.scratch import materialize
from orderloom.plans.sizing import HOT_KEY_ROWS_SETTING, VECTOR_BROADCAST_SETTING
from orderloom.recommend.retrieval import SearchLimits, retrieve_top_unseen
from tests.brute_force import validated_rankings
from tests.support import make_df, settings, work_done

NO_VECTOR_BROADCAST_CONF = {VECTOR_BROADCAST_SETTING: 0}
SMALL_BATCH_SKEW_CONF = {
    HOT_KEY_ROWS_SETTING: 8,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def make_pairs_df(spark, interactions: np.ndarray):
    pairs = [
        (f"{user:04d}", f"{product:04d}") for user, product in np.argwhere(interactions)
    ]
    return materialize(make_df(spark, pairs, "user_no string, product_code string"))


def matrix_of(vectors) -> np.ndarray:
    return np.array([row.vector for row in sorted(vectors.collect())])


def test_fit_does_not_shuffle_a_vector_per_interaction(spark):
    interactions = np.random.default_rng(0).random((4000, 40)) < 0.2
    pairs_df = make_pairs_df(spark, interactions)
    with work_done(spark) as metrics:
        assert FactorModel.fit(pairs_df).users.count() == interactions.any(axis=1).sum()
    # Shuffling the interactions in all ten ALS half-steps would cost ten rows per interaction.
    assert metrics["shuffled"] < 2 * interactions.sum()


@pytest.mark.parametrize(
    "plan",
    [{}, SMALL_BATCH_SKEW_CONF, SMALL_BATCH_SKEW_CONF | NO_VECTOR_BROADCAST_CONF],
    ids=["whole", "split", "join"],
)
def test_als_iteration_solves_normal_equations(spark, plan):
    interactions = np.random.default_rng(0).random((90, 30)) < 0.2
    interactions |= np.tile(np.eye(30, dtype=bool), (3, 1))
    pairs_df = make_pairs_df(spark, interactions)
    with settings(spark, plan):
        first, second = (FactorModel.fit(pairs_df, ALSSettings(3, n)) for n in (1, 2))
        prev_users, products, users = map(
            matrix_of, (first.users, second.products, second.users)
        )

    def solve(fixed_factors: np.ndarray, mask: np.ndarray) -> np.ndarray:
        observed = fixed_factors[mask]
        matrix = (
            fixed_factors.T @ fixed_factors
            + 4 * observed.T @ observed
            + 0.5 * len(observed) * np.eye(3)
        )
        return np.linalg.solve(matrix, 5 * observed.sum(axis=0))

    assert products == pytest.approx(
        np.array([solve(prev_users, mask) for mask in interactions.T]), abs=1e-9
    )
    assert users == pytest.approx(
        np.array([solve(products, mask) for mask in interactions]), abs=1e-9
    )


@pytest.mark.parametrize("n_keys", [3, 40])
def test_incremental_term_compression_preserves_gram_matrix(monkeypatch, n_keys):
    monkeypatch.setattr(least_squares, "_TERMS_PER_STEP", 64)
    vectors = np.random.default_rng(0).normal(size=(400, 3))
    keys = [[str(n % n_keys), None] for n in range(400)]
    batches = pa.table({"vector": as_lists(vectors), "keys": keys}).to_batches(50)
    result = pa.Table.from_batches(least_squares.condensed_terms(iter(batches)))

    terms = np.column_stack([vectors, np.ones(400)])
    result_keys = result["key"].to_pylist()
    for key in (None, *map(str, range(n_keys))):
        original = terms[[key in row_keys for row_keys in keys]]
        compressed = as_matrix(result["term"])[
            [key == result_key for result_key in result_keys]
        ]
        assert len(compressed) <= len(original) and np.allclose(
            compressed.T @ compressed, original.T @ original
        )


@pytest.mark.parametrize(
    "plan", [{}, NO_VECTOR_BROADCAST_CONF], ids=["broadcast", "join"]
)
def test_top_k_retrieval_is_exact_for_both_plans(spark, plan):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(120, 4))
    products = rng.normal(size=(600, 4))
    interactions = rng.random((120, 600)) < np.linspace(0, 1, 120)[:, None]

    def make_vectors_df(key_col: str, vectors: np.ndarray):
        rows = [(f"{n:04d}", vector) for n, vector in enumerate(vectors)]
        return make_df(spark, rows, f"{key_col} string, vector array<double>")

    input_dfs = (
        make_vectors_df("user_no", users),
        make_vectors_df("product_code", products),
        make_pairs_df(spark, interactions),
    )
    limits = SearchLimits(products_per_cell=30, matrix_rows=20, users_per_task=25)
    with settings(spark, plan):
        rankings = validated_rankings(
            retrieve_top_unseen(*input_dfs, 10, limits).collect()
        )
    for user, ranked_products in enumerate(np.argsort(-users @ products.T, axis=1)):
        expected = [
            f"{product:04d}"
            for product in ranked_products
            if not interactions[user, product]
        ]
        assert list(rankings.get(f"{user:04d}", ())) == expected[:10]
