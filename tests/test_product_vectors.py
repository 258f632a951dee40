"""Tests for the I/O cost of training product vectors."""

import random

from orderloom.models.product_vectors import product_vectors_learn
from tests.support import report, work_done, write_tables


def test_training_writes_less_than_one_vector_per_pair(spark, tmp_path):
    # Synthetic users each order three of 50 products; a few have a fourth order in the test set.
    rng = random.Random(0)
    baskets = [
        [(f"u{n}", f"p{p}", "") for p in rng.sample(range(50), 4)]
        for n in range(20_000)
    ]
    train_rows = [order for basket in baskets for order in basket[:3]]
    data = write_tables(
        tmp_path / "in", train_rows=train_rows, test_rows=[b[3] for b in baskets[:100]]
    )
    with work_done(spark) as metrics:
        assert product_vectors_learn(spark, data, tmp_path).count() == 50
    assert report(tmp_path)["n_judged"] == 100
    assert metrics["bytes"] < 16 * 8 * len(train_rows)
