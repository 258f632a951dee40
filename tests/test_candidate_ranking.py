"""Tests that candidate lists are sampled, expanded and ranked without shuffling a row per candidate."""

import random

import pytest

from orderloom.models.end_to_end import orders_to_ranked_candidates
from orderloom.models.neural import NeuralScorer, NeuralSettings
from orderloom.operators.sampling import sample_candidates
from orderloom.plans.scratch import materialize
from orderloom.plans.sizing import VECTOR_BROADCAST_SETTING, fits_vector_broadcast
from tests.support import (
    make_df,
    add_line_ids,
    collect_rows,
    settings,
    read_text_lines,
    work_done,
    write_tables,
)

PAIR_SCHEMA = "user_no string, product_code string"


def test_expanded_candidates_are_complete_and_compressed(spark, tmp_path):
    # Synthetic users who each order five of 200 products.
    rng = random.Random(0)
    codes = [f"p{n}" for n in range(200)]
    orders = [
        (f"u{n}", code, f"2018010{day}", None)
        for n in range(800)
        for day, code in enumerate(rng.sample(codes, 5), 1)
    ]
    data_dir = write_tables(
        tmp_path / "in", order_records=orders, catalog_lines=add_line_ids(codes)
    )
    with work_done(spark) as metrics:
        n_candidates = orders_to_ranked_candidates(spark, data_dir, tmp_path).count()
    assert metrics["shuffled"] < n_candidates == 80_000

    vectors = dict(
        line.split(",", 1) for line in read_text_lines(tmp_path / "vector_lines")
    )
    candidate_lists = (
        line.split(",")
        for line in read_text_lines(tmp_path / "candidates/sorted_candidates")
    )
    expected = sorted(
        ",".join([user, *map(vectors.get, candidates)])
        for user, *candidates in candidate_lists
    )
    expanded_dir = tmp_path / "candidates/expanded"
    assert len(expected) == 800
    assert (
        sorted(line for (line,) in collect_rows(spark.read.parquet(str(expanded_dir))))
        == expected
    )
    assert (
        sum(part.stat().st_size for part in expanded_dir.glob("part-*"))
        < sum(map(len, expected)) / 10
    )


def test_sampling_is_independent_of_long_history_threshold(spark, monkeypatch):
    rng = random.Random(0)
    codes = [f"p{n}" for n in range(30)]
    test_pairs = [(f"u{n}", "new") for n in range(31)]
    orders = test_pairs + [
        (f"u{n}", code) for n in range(31) for code in rng.sample(codes, n)
    ]
    pool_df = make_df(spark, [(code,) for code in codes], "product_code string")

    def run_sampling(history_threshold: int) -> list[tuple]:
        monkeypatch.setattr(
            "orderloom.operators.sampling._LONG_HISTORY", history_threshold
        )
        input_dfs = (
            make_df(spark, pairs, PAIR_SCHEMA) for pairs in (test_pairs, orders)
        )
        return sorted(
            collect_rows(sample_candidates(*input_dfs, pool_df, n_sampled=8, seed=1))
        )

    candidate_lists = run_sampling(history_threshold=30)
    assert {user: len(candidates) for user, _, candidates in candidate_lists} == {
        f"u{n}": min(8, 30 - n) + 1 for n in range(31)
    }
    assert run_sampling(history_threshold=2) == candidate_lists


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_ranking_matches_with_and_without_vector_broadcast(spark, keep_unknown):
    pairs_df = make_df(
        spark, [(f"u{n % 7}", f"p{n % 11}") for n in range(30)], PAIR_SCHEMA
    )
    scorer = NeuralScorer.fit(pairs_df, NeuralSettings(n_epochs=1))
    candidate_lists = [
        ("u0", ["z", "p9", "p10", "a", "p1", "p2"]),
        ("u1", ["z"]),
        ("u2", []),
        ("x", ["z"]),
    ]
    candidates_df = materialize(
        make_df(spark, candidate_lists, "user_no string, codes array<string>")
    )

    broadcast_rows = sorted(
        collect_rows(scorer.rank_lists(candidates_df, pairs_df, keep_unknown))
    )
    with settings(spark, {VECTOR_BROADCAST_SETTING: 0}):
        joined_rows = sorted(
            collect_rows(scorer.rank_lists(candidates_df, pairs_df, keep_unknown))
        )
    assert len(broadcast_rows) == (7 if keep_unknown else 4)
    assert broadcast_rows == [pytest.approx(row, abs=1e-6) for row in joined_rows]


def test_vector_broadcast_depends_on_in_memory_size(spark):
    vectors_df = materialize(
        spark.range(1000).selectExpr("id", "array_repeat(0D, 500) AS vector")
    )
    assert fits_vector_broadcast(vectors_df)
    with settings(spark, {VECTOR_BROADCAST_SETTING: 3_000_000}):
        assert not fits_vector_broadcast(vectors_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not fits_vector_broadcast(vectors_df)
