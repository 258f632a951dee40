"""Check the shuffle cost of the approximate nearest-neighbour product search."""

import numpy as np

from orderloom.recommend.similarity import approx_nearest_products
from tests.support import add_line_ids, settings, work_done, write_tables


def test_users_are_not_shuffled_to_every_probed_cell(spark, tmp_path):
    # The synthetic vectors have no clusters, so every user has to probe nearly all cells.
    rng, n_users = np.random.default_rng(0), 5000
    vectors = rng.normal(size=(2000, 16)).astype(str)
    lines = [",".join([f"p{n}", *vector]) for n, vector in enumerate(vectors)]
    train = [
        (f"u{n}", f"p{p}", "")
        for n in range(n_users)
        for p in rng.integers(2000, size=2)
    ]
    data = write_tables(tmp_path, train_rows=train, vector_lines=add_line_ids(lines))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}), work_done(
        spark
    ) as metrics:
        n_results = len(approx_nearest_products(spark, data).toArrow())
    assert metrics["shuffled"] < n_results == 10 * n_users
