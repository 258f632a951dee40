"""Compare iterative graph jobs with brute force, including on graphs that converge slowly."""

import math
from collections import Counter

import pytest

from orderloom.graph.components import order_graph_components
from orderloom.graph.peeling import (
    active_core_pairs,
    prune_to_k_core,
    stable_aligned_users,
)
from orderloom.graph.walk import product_walk_scores
from orderloom.plans.scratch import materialize
from orderloom.sinks.batches import BUCKET_BYTES_SETTING
from tests import brute_force
from tests.brute_force import read_order_pairs
from tests.odd_rows import odd_tables
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    read_text_lines,
    work_done,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write the edge-case tables, extended with synthetic chains and cycles."""

    def make_chain(prefix: str, length: int) -> list[tuple]:
        return [
            (f"{prefix}{n}", f"{prefix}{n + step}", "")
            for n in range(length)
            for step in (0, 1)
        ]

    # User "P00" and product "777" share their IDs with the hot product and the hot user.
    id_collisions = [("P00", "777", "")]
    cycle = [*make_chain("ring", 5), ("ring5", "ring5", ""), ("ring5", "ring0", "")]
    extra_orders = [
        (*row, None) for row in make_chain("link", 6) + cycle + id_collisions
    ]
    # Removals cascade: each user's test product appears only in the next user's training rows,
    # and the last user has no successor.
    cascade_train = [(f"domino{n}", f"tile{n}", "") for n in range(4)]
    cascade_test = [(f"domino{n}", f"tile{n + 1}", "") for n in range(4)]
    isolated_rows = [("loner", "own", "")]
    base_tables = odd_tables()
    return write_tables(
        tmp_path_factory.mktemp("graph"),
        order_records=base_tables["order_records"] + extra_orders,
        train_rows=base_tables["train_rows"] + (cascade_train + isolated_rows) * 2,
        test_rows=base_tables["test_rows"]
        + cascade_test
        + isolated_rows
        + [("loner", "tile0", "")],
    )


def test_connected_components_match_brute_force(spark, data, either_plan):
    expected = brute_force.connected_components(read_order_pairs(data, "order_records"))
    assert len({component for _, component, _, _ in expected}) == 4
    assert_same_rows(collect_rows(order_graph_components(spark, data)), expected)


def test_long_chain_forms_single_component(spark, tmp_path):
    chain = [
        (f"u{n:03d}", f"p{n + step}", "", None) for n in range(300) for step in (0, 1)
    ]
    result_df = order_graph_components(
        spark, write_tables(tmp_path, order_records=chain)
    )
    assert Counter(row[1:] for row in collect_rows(result_df)) == {
        ("u000", 300, 301): 300
    }


@pytest.mark.parametrize("minimum", [2, 5])
def test_k_core_matches_brute_force(spark, data, either_plan, minimum):
    expected = brute_force.k_core(
        read_order_pairs(data, "order_records"), minimum, minimum
    )
    result_df = active_core_pairs(spark, data, min_products=minimum, min_users=minimum)
    assert expected
    assert_same_rows(collect_rows(result_df), expected)


def test_pruning_long_chain_does_not_rescan_stable_core(spark):
    core = [
        (f"u{n}", f"p{(n + step) % 20_000}")
        for n in range(20_000)
        for step in (0, 1, 2)
    ]
    chain = [(f"link{n}", f"joint{n + step}") for n in range(12) for step in (0, 1)]
    pairs_df = materialize(
        make_df(spark, core + chain, "user_no string, product_code string")
    )
    with settings(spark, {BUCKET_BYTES_SETTING: 8000}), work_done(spark) as metrics:
        dropped = prune_to_k_core(pairs_df, pairs_df, min_products=2, min_users=2)

    assert_same_rows(
        collect_rows(dropped.remove_from(pairs_df)),
        brute_force.k_core(core + chain, 2, 2),
    )
    # Setup scans the pairs six times; all thirteen iterations add less than one more full scan.
    assert metrics["read"] < 7.5 * len(core)


def test_stable_users_match_brute_force(spark, data, either_plan, tmp_path):
    expected = brute_force.stable_users(
        read_order_pairs(data, "train_rows"), read_order_pairs(data, "test_rows")
    )
    assert ("loner", 2, 1) in expected
    assert_same_rows(
        collect_rows(stable_aligned_users(spark, data, tmp_path)), expected
    )
    output_lines = read_text_lines(tmp_path / "train") + read_text_lines(
        tmp_path / "test"
    )
    assert [line for line in output_lines if line.startswith(("loner", "domino"))] == [
        "loner,own,"
    ] * 3


@pytest.mark.parametrize("plan, n_iterations", [("spark", 10), ("as_if_large", 2)])
def test_random_walk_scores_match_power_iteration(
    spark, request, data, plan, n_iterations
):
    request.getfixturevalue(plan)
    pairs = read_order_pairs(data, "train_rows")
    baskets = brute_force.baskets(pairs)
    popularity = brute_force.product_popularity(pairs)
    weights = dict.fromkeys(baskets, 1 / len(baskets))
    for _ in range(n_iterations):
        scores = Counter()
        for user, basket in baskets.items():
            scores.update(dict.fromkeys(basket, weights[user] / len(basket)))
        for user, basket in baskets.items():
            weights[user] = 0.15 / len(baskets) + 0.85 * sum(
                scores[p] / popularity[p] for p in basket
            )

    actual = collect_rows(product_walk_scores(spark, data, n_iterations=n_iterations))
    assert_same_rows(
        actual, [(code, score, popularity[code]) for code, score in scores.items()]
    )
    assert math.isclose(sum(score for _, score, _ in actual), 1)


@pytest.mark.parametrize(
    "job",
    [
        order_graph_components,
        active_core_pairs,
        stable_aligned_users,
        product_walk_scores,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_data, job):
    assert collect_rows(job(spark, empty_data)) == []
