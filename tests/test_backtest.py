"""Tests that the backtest keeps per-task data small regardless of the number of recommendations."""

import random

import pytest

from orderloom.recommend.backtest import monthly_backtest
from tests.support import assert_matches_sql, add_line_ids, work_done, write_tables


@pytest.fixture
def data(tmp_path):
    # Synthetic users who each order one of 200 products per month for four months.
    rng = random.Random(0)
    codes = [f"p{n}" for n in range(200)]
    orders = [
        (f"u{n}", code, f"20180{month}01", None)
        for n in range(500)
        for month, code in enumerate(rng.sample(codes, 4), 1)
    ]
    return write_tables(
        tmp_path, order_records=orders, catalog_lines=add_line_ids(codes)
    )


def test_does_not_shuffle_one_row_per_recommendation(spark, data):
    with work_done(spark) as metrics:
        monthly_rows = monthly_backtest(spark, data, k=100).collect()
    n_user_months = sum(row.n_users for row in monthly_rows)
    assert n_user_months == 2000 and metrics["shuffled"] < 25 * n_user_months


def test_results_are_unchanged_with_more_tasks_than_shuffle_partitions(
    spark, data, monkeypatch
):
    monkeypatch.setattr("orderloom.plans.sizing.MOST_ROWS_PER_TASK", 800)
    assert_matches_sql(monthly_backtest(spark, data), monthly_backtest, data)
