"""Check that neural model results match across plans and that the default plan shuffles little."""

import random

import numpy as np
import pytest

from orderloom.models.neural import (
    NeuralScorer,
    NeuralSettings,
    neural_candidate_ranking,
)
from orderloom.plans.scratch import materialize
from orderloom.plans.sizing import HOT_KEY_ROWS_SETTING, VECTOR_BROADCAST_SETTING
from tests.support import (
    make_df,
    add_line_ids,
    report,
    collect_rows,
    settings,
    work_done,
    write_tables,
)


def test_training_does_not_shuffle_embeddings_to_each_shard(spark):
    # Synthetic users who each order ten of 500 products.
    rng = random.Random(0)
    model_settings = NeuralSettings(pairs_per_shard=250)
    pairs = [
        (f"u{n}", f"p{p}") for n in range(1000) for p in rng.sample(range(500), 10)
    ]
    pairs_df = materialize(make_df(spark, pairs, "user_no string, product_code string"))
    with work_done(spark) as metrics:
        broadcast_model = NeuralScorer.fit(pairs_df, model_settings)
    assert metrics["shuffled"] < 3 * len(pairs)

    with settings(spark, {VECTOR_BROADCAST_SETTING: 0}):
        join_model = NeuralScorer.fit(pairs_df, model_settings)
    product_weights = (
        [row.row for row in sorted(model.products.collect())]
        for model in (broadcast_model, join_model)
    )
    assert np.allclose(*product_weights, atol=1e-6)


def test_skew_handling_preserves_ranking_for_user_with_many_candidates(spark, tmp_path):
    lines = [f"u0,p{n},p{n + 1},p0" for n in range(20)] + [
        "u1,p3,p4",
        "u1,p4,p5",
        "x,p1",
    ]
    data = write_tables(
        tmp_path / "in",
        train_rows=[(f"u{n % 7}", f"p{n % 11}", "") for n in range(30)],
        test_rows=[("u0", "p9", ""), ("u1", "p5", "")],
        candidate_lines=add_line_ids(lines),
    )

    def run_ranking(output_name: str) -> list[tuple]:
        options = {"k": 3, "settings": NeuralSettings(n_epochs=1)}
        return sorted(
            collect_rows(
                neural_candidate_ranking(spark, data, tmp_path / output_name, **options)
            )
        )

    expected = run_ranking("merged")
    with settings(spark, {HOT_KEY_ROWS_SETTING: 10}):
        assert run_ranking("spread") == [
            pytest.approx(row, abs=1e-6) for row in expected
        ]
    assert len(expected) == 14 and report(tmp_path / "merged") == report(
        tmp_path / "spread"
    )
