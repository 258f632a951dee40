"""Reference implementations of the jobs and evaluation metrics in plain Python and NumPy."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

from orderloom.registry import parsed_inputs_sql
from tests.support import run_duckdb_query, collect_rows

Pair = tuple[str, str]


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the parsed inputs and return its rows."""
    return collect_rows(run_duckdb_query(data_dir, parsed_inputs_sql() + sql))


def read_order_pairs(data_dir: str, dataset: str) -> list[Pair]:
    """Return the (user, product) pair of every row that has both, including duplicates."""
    non_empty_filter = "user_no <> '' AND product_code <> ''"
    return select(
        data_dir,
        f"SELECT user_no, product_code FROM {dataset} WHERE {non_empty_filter}",
    )


def baskets(pairs: Iterable[Pair]) -> dict[str, set[str]]:
    """Group the distinct products by user."""
    products_by_user = defaultdict(set)
    for user, product in pairs:
        products_by_user[user].add(product)
    return dict(products_by_user)


def k_core(pairs: Iterable[Pair], min_products: int, min_users: int) -> set[Pair]:
    """Filter the pairs by both minimum degrees, repeating until convergence."""
    remaining = set(pairs)
    while True:
        user_degrees, product_degrees = Counter(u for u, _ in remaining), Counter(
            p for _, p in remaining
        )
        filtered = {
            (u, p)
            for u, p in remaining
            if user_degrees[u] >= min_products and product_degrees[p] >= min_users
        }
        if filtered == remaining:
            return filtered
        remaining = filtered


def stable_users(train: list[Pair], test: list[Pair]) -> list[tuple[str, int, int]]:
    """Return (user, train row count, test row count) for each eligible user.

    A user needs at least two train rows and a test row for a known product, meaning one that
    appears in an eligible user's train rows. Only test rows for known products are counted.
    """
    n_train = Counter(user for user, _ in train)
    users = {user for user, n in n_train.items() if n >= 2}
    while True:
        known_products = {product for user, product in train if user in users}
        n_test = Counter(
            user
            for user, product in test
            if user in users and product in known_products
        )
        if set(n_test) == users:
            return [(user, n_train[user], n_test[user]) for user in users]
        users = set(n_test)


def connected_components(pairs: Iterable[Pair]) -> list[tuple[str, str, int, int]]:
    """Return each user with their component's smallest user ID, user count and product count."""
    components = []
    for user, basket in baskets(pairs).items():
        overlapping = [component for component in components if component[1] & basket]
        components = [
            component for component in components if not component[1] & basket
        ]
        users = {user}.union(*(users for users, _ in overlapping))
        components.append(
            (users, basket.union(*(products for _, products in overlapping)))
        )
    return [
        (u, min(users), len(users), len(products))
        for users, products in components
        for u in users
    ]


def item_neighbours(pairs: Iterable[Pair], k: int) -> list[tuple[str, str, int, int]]:
    """Return each product's top ``k`` neighbours with their co-occurrence count and rank."""
    cooccurrences = defaultdict(Counter)
    for basket in baskets(pairs).values():
        for product in basket:
            cooccurrences[product].update(basket - {product})
    return [
        (product, neighbour, counts[neighbour], rank)
        for product, counts in cooccurrences.items()
        for rank, neighbour in enumerate(rank_by_score(counts)[:k], 1)
    ]


def rank_by_score(scores: Mapping[str, float]) -> list[str]:
    """Sort products by descending score, breaking ties by ascending product code."""
    return sorted(scores, key=lambda product: (-scores[product], product))


def product_popularity(pairs: Iterable[Pair]) -> Counter:
    """Count the distinct users of each product."""
    return Counter(product for _, product in set(pairs))


def validated_rankings(rows: Iterable) -> dict[str, dict[str, float]]:
    """Check that the rankings are well formed and return each user's product scores by rank."""
    rankings = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row.rank):
        scores = rankings[row.user_no]
        assert row.rank == len(scores) + 1 and row.product_code not in scores
        assert np.isfinite(row.score) and row.score <= next(
            reversed(scores.values()), np.inf
        )
        scores[row.product_code] = row.score
    return dict(rankings)


def unit_vector(vector: Iterable[float]) -> np.ndarray:
    """Normalize the vector to unit length."""
    return np.array(vector) / np.linalg.norm(vector)


def area_under_roc(scores: Iterable[tuple[float, bool]]) -> float | None:
    """Compute ROC AUC by pairwise comparison, or return None if either class is missing."""
    values, is_positive = map(np.array, zip(*scores))
    comparisons = np.sign(values[is_positive, None] - values[~is_positive])
    return (comparisons.mean() + 1) / 2 if comparisons.size else None
