"""Check that counts reconcile across jobs, regardless of the input data."""

import pytest

from orderloom.jobs.activity import active_split_build
from orderloom.jobs.alignment import aligned_split_profile, split_user_overlap
from orderloom.jobs.exports import (
    missing_product_orders,
    present_product_orders,
    product_order_counts,
)
from orderloom.reports.splits import activity_threshold_sweep
from orderloom.sources.datasets import ORDER_LINES
from tests.support import report


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_activity_filter_keeps_exactly_the_active_users(spark, data):
    stats = {row.dataset: row for row in active_split_build(spark, data).collect()}
    assert all(
        row.n_users_4_plus + row.n_users_under_4 == row.n_users
        for row in stats.values()
    )
    assert stats["active_train"].n_users == stats["train"].n_users_4_plus
    assert stats["active_train"].n_users_under_4 == 0

    sweep_row = min(
        activity_threshold_sweep(spark, data).filter("min_rows >= 4").collect()
    )
    assert sweep_row.n_train_rows == stats["active_train"].n_rows
    assert sweep_row.n_common_test_rows == stats["active_test"].n_rows


def test_alignment_keeps_exactly_the_common_users_in_both_splits(spark, data):
    user_counts = {
        row.dataset: row.n_users for row in aligned_split_profile(spark, data).collect()
    }
    n_common = split_user_overlap(spark, data).filter("membership = 'both'").count()
    assert user_counts["common_train"] == user_counts["common_test"] == n_common
    assert user_counts["repeat_train"] == user_counts["repeat_test"] <= n_common


def test_present_missing_and_rejected_counts_sum_to_input_lines(spark, data, tmp_path):
    counts = dict(product_order_counts(spark, data, tmp_path).collect())
    n_missing = missing_product_orders(spark, data).count()
    n_present = present_product_orders(spark, data).count()
    assert (counts[""], sum(counts.values())) == (n_missing, n_missing + n_present)
    n_short = report(tmp_path)["n_short_lines"]
    assert n_missing + n_present + n_short == ORDER_LINES.read(spark, data).count()
