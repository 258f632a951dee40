"""Tests that compare co-occurrence counts and vector search with brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.kernels.search import find_top_k_matches
from orderloom.plans.scratch import materialize
from orderloom.recommend.cooccurrence import top_neighbours, find_wide_baskets
from orderloom.recommend.popularity import most_popular_unseen
from orderloom.recommend.retrieval import SearchLimits, retrieve_top_unseen
from orderloom.recommend.similarity import approx_nearest_products
from tests import brute_force
from tests.brute_force import (
    baskets,
    unit_vector,
    read_order_pairs,
    validated_rankings,
    select,
)
from tests.support import assert_same_rows, make_df, collect_rows, work_done

PAIR_SCHEMA = "user_no string, product_code string"


def validate_and_compute_precision(
    rankings: dict, users: dict, products: dict, seen: dict, k: int
) -> float:
    """Validate each ranking's length and scores, and return precision against the exact top k."""
    hits = []
    assert set(rankings) <= set(users)
    for user, vector in users.items():
        unseen = products.keys() - seen.get(user, set())
        exact_scores = {code: float(np.dot(vector, products[code])) for code in unseen}
        recommended = rankings.get(user, {})
        assert len(recommended) == min(k, len(exact_scores))
        assert recommended == pytest.approx(
            {code: exact_scores[code] for code in recommended}
        )
        top_scores = sorted(exact_scores.values())[-k:]
        hits += [score >= top_scores[0] - 1e-9 for score in recommended.values()]
    return float(np.mean(hits))


@pytest.mark.parametrize("n_wide", [0, 1, 6, 72])
def test_neighbours_are_exact_with_any_number_of_wide_baskets(spark, n_wide):
    rng = random.Random(n_wide)
    sizes = [rng.randint(1, 5) for _ in range(60)] + [
        rng.randint(6, 70) for _ in range(n_wide)
    ]
    codes = [f"p{n}" for n in range(90)]
    pairs = [
        (f"u{n}", code)
        for n, size in enumerate(sizes)
        for code in rng.sample(codes, size)
    ]
    pairs_df = materialize(make_df(spark, pairs, PAIR_SCHEMA))

    result_df = top_neighbours(
        pairs_df, find_wide_baskets(pairs_df, wide_basket=5), k=4
    )
    assert_same_rows(collect_rows(result_df), brute_force.item_neighbours(pairs, k=4))


def test_neighbours_are_exact_with_multiword_bitmasks(spark):
    rng, n_users = random.Random(0), 70
    pairs = [
        (f"u{n}", f"p{p}") for n in range(n_users) for p in rng.sample(range(200), 66)
    ]
    pairs_df = materialize(make_df(spark, pairs, PAIR_SCHEMA))

    result_df = top_neighbours(
        pairs_df, find_wide_baskets(pairs_df, wide_basket=1), k=4
    )
    assert_same_rows(collect_rows(result_df), brute_force.item_neighbours(pairs, k=4))


@pytest.mark.parametrize("n_wide", [30, 100])
def test_overlapping_wide_baskets_shuffle_few_rows_per_pair(spark, n_wide):
    rng = np.random.default_rng(n_wide)
    n_products = 1200
    k = 3
    sizes = [400] * n_wide + [3] * 1000
    interactions = np.array(
        [rng.permutation(n_products) < size for size in sizes], np.float32
    )
    pairs = [
        (f"u{user}", f"{product:04d}") for user, product in np.argwhere(interactions)
    ]
    pairs_df = materialize(make_df(spark, pairs, PAIR_SCHEMA))
    with work_done(spark) as metrics:
        actual = collect_rows(top_neighbours(pairs_df, find_wide_baskets(pairs_df), k))

    cooccurrence = (interactions.T @ interactions * (1 - np.eye(n_products))).astype(
        int
    )
    expected = [
        (
            f"{product:04d}",
            f"{neighbour:04d}",
            int(cooccurrence[product, neighbour]),
            rank,
        )
        for product, ranking in enumerate(
            np.argsort(-cooccurrence, axis=1, kind="stable")
        )
        for rank, neighbour in enumerate(ranking[:k], 1)
    ]
    assert_same_rows(actual, expected)
    # Self-joining the wide baskets would produce 400 rows per user-product pair.
    assert metrics["shuffled"] < 25 * len(pairs)


def test_very_wide_basket_avoids_quadratic_self_join(spark):
    pairs_df = materialize(
        spark.range(50_000).selectExpr(
            "'reseller' AS user_no", "lpad(id, 5, '0') AS product_code"
        )
    )
    counts_df = (
        top_neighbours(pairs_df, find_wide_baskets(pairs_df), k=2)
        .groupBy("neighbour_code")
        .count()
    )
    assert dict(collect_rows(counts_df)) == {
        "00000": 49_999,
        "00001": 49_999,
        "00002": 2,
    }


def test_most_popular_unseen_returns_remaining_products_when_fewer_than_k(spark):
    codes = [f"{n:05d}" for n in range(10_000)]
    unseen = [codes[n] for n in (0, 4095, 4096, 9999)]
    # Every product has one user, so the popularity ranking falls back to product code order.
    pairs = [("other" if code in unseen else "reseller", code) for code in codes]
    users_df = make_df(spark, [("reseller",), ("new",)], "user_no string")

    result_df = most_popular_unseen(users_df, make_df(spark, pairs, PAIR_SCHEMA), k=5)
    expected = {"reseller": unseen, "new": codes[:5]}
    assert_same_rows(
        collect_rows(result_df),
        [
            (u, rank, code, 1)
            for u, ranking in expected.items()
            for rank, code in enumerate(ranking, 1)
        ],
    )


def test_pruning_low_norm_vectors_preserves_top_k():
    rng = np.random.default_rng(0)
    product_vectors = np.abs(rng.normal(size=(3000, 4))) * rng.lognormal(size=(3000, 1))
    codes = np.array([f"p{n}" for n in range(3000)])
    user_vectors = rng.normal(size=(200, 4))
    rankings = np.argsort(-user_vectors @ product_vectors.T, axis=1)
    # Each user has already ordered up to three top-ranked products; the last has ordered all but two.
    n_seen = [*rng.integers(0, 4, 199), 2998]
    seen = [codes[ranking[:n]].tolist() or None for ranking, n in zip(rankings, n_seen)]
    users = pa.table(
        {"user_no": codes[:200], "vector": list(user_vectors), "owned": seen}
    )

    matches = find_top_k_matches(
        users[50:],
        pa.table({"product_code": codes, "vector": list(product_vectors)}),
        5,
    )
    top_unseen = [ranking[n : n + 5] for ranking, n in zip(rankings, n_seen)]
    assert (
        matches["product_code"].to_pylist()
        == codes[np.concatenate(top_unseen[50:])].tolist()
    )


@pytest.mark.parametrize("folder", ["small_data", "odd_data"])
def test_nearest_products_are_exact_for_small_vector_file(
    spark, request, either_plan, folder
):
    data = request.getfixturevalue(folder)
    users, products = (
        {key: unit_vector(vector) for key, vector in select(data, sql) if any(vector)}
        for sql in (
            "SELECT user_no, mean_vector FROM user_profiles",
            "FROM usable_vectors",
        )
    )
    rankings = validated_rankings(approx_nearest_products(spark, data).collect())
    seen = baskets(read_order_pairs(data, "train_rows"))
    assert validate_and_compute_precision(rankings, users, products, seen, k=10) == 1


def test_nearest_products_returns_no_rows_for_empty_input(spark, empty_data):
    assert collect_rows(approx_nearest_products(spark, empty_data)) == []


def test_cell_partitioned_search_returns_exact_top_k(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16))

    def sample_vectors(prefix: str, n: int) -> dict[str, list[float]]:
        samples = centroids[rng.integers(12, size=n)] + rng.normal(0, 0.7, (n, 16))
        return {
            f"{prefix}{i}": unit_vector(vector).tolist()
            for i, vector in enumerate(samples)
        }

    users = sample_vectors("u", 200)
    products = sample_vectors("p", 2500)
    # Edge cases: more duplicate vectors than matrix_rows, and a user with only three unseen products.
    products.update({f"copy{n}": products["p0"] for n in range(400)})
    pairs = [(user, f"p{rng.integers(2500)}") for user in list(users)[2:]]
    pairs += [("u0", code) for code in list(products)[3:]]

    result_df = retrieve_top_unseen(
        make_df(spark, list(users.items()), "user_no string, vector array<double>"),
        make_df(
            spark, list(products.items()), "product_code string, vector array<double>"
        ),
        make_df(spark, pairs, PAIR_SCHEMA),
        k=10,
        limits=SearchLimits(products_per_cell=50, matrix_rows=150, users_per_task=50),
    )
    rankings = validated_rankings(result_df.collect())
    assert (
        validate_and_compute_precision(rankings, users, products, baskets(pairs), k=10)
        == 1
    )


@pytest.mark.parametrize("n_products", [300, 40_000])
def test_search_is_exact_for_unclustered_vectors(spark, n_products):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(40, 16))
    products = rng.normal(size=(n_products, 16))
    products /= np.linalg.norm(products, axis=1, keepdims=True)

    def make_vector_df(key_col: str, vectors: np.ndarray):
        rows = [(str(n), vector) for n, vector in enumerate(vectors)]
        return make_df(spark, rows, f"{key_col} string, vector array<double>")

    dfs = (
        make_vector_df("user_no", users),
        make_vector_df("product_code", products),
        make_df(spark, [], PAIR_SCHEMA),
    )
    result_df = retrieve_top_unseen(*dfs, k=10)
    rankings = {
        int(user): [*map(int, codes)]
        for user, codes in validated_rankings(result_df.collect()).items()
    }
    assert rankings == dict(
        enumerate(np.argsort(-users @ products.T, axis=1)[:, :10].tolist())
    )
