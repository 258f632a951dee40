"""Check that neighbour votes are aggregated in partitions of bounded size."""

import random

import pytest
from pyspark.sql import functions as F

from orderloom.plans.sizing import VECTOR_BROADCAST_SETTING
from orderloom.recommend.neighbours import neighbour_recommendations
from tests.support import assert_matches_sql, collect_rows, settings, write_tables


@pytest.mark.parametrize(
    "plan", [{}, {VECTOR_BROADCAST_SETTING: 0}], ids=["broadcast", "join"]
)
def test_partition_size_stays_bounded_with_many_votes(
    spark, tmp_path, monkeypatch, plan
):
    # Synthetic users who each order five of 100 products, which generates 105 votes per user.
    rng, users_per_task = random.Random(0), 40
    train = [
        (f"u{n}", f"p{p}", "") for n in range(1000) for p in rng.sample(range(100), 5)
    ]
    data = write_tables(tmp_path, train_rows=train)
    monkeypatch.setattr(
        "orderloom.plans.sizing.MOST_ROWS_PER_TASK", 105 * users_per_task
    )
    with settings(spark, plan):
        result_df = neighbour_recommendations(spark, data)
        assert_matches_sql(result_df, neighbour_recommendations, data)
        partition_sizes = dict(
            collect_rows(result_df.groupBy(F.spark_partition_id()).count())
        )
    assert max(partition_sizes.values()) < 2 * 10 * users_per_task
