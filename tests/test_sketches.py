"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from orderloom.sketches.distinct import (
    approx_dataset_users,
    approx_product_reach,
    approx_user_overlap,
)
from orderloom.sketches.frequency import approx_activity_quantiles, approx_heavy_keys
from orderloom.sketches.membership import approx_allow_list_filter
from orderloom.sources.datasets import ORDER_RECORDS, TEST_ROWS, TRAIN_ROWS
from tests.brute_force import select
from tests.support import collect_rows, settings, write_tables


@pytest.fixture(scope="module")
def many_splits(large_data, tmp_path_factory):
    """Split the largest sample into row groups so sketches must be merged across partitions."""
    data_dir = write_tables(tmp_path_factory.mktemp("many_splits"))
    for dataset in (ORDER_RECORDS, TRAIN_ROWS, TEST_ROWS):
        table = pq.read_table(dataset.locate(large_data))
        pq.write_table(table, dataset.locate(data_dir), row_group_size=len(table) // 5)
    return data_dir


@pytest.fixture(autouse=True)
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500_000}):
        yield


@pytest.fixture(params=["many_splits", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def count_by_value(data: str, dataset: str, column: str = "user_no") -> Counter:
    sql = f"SELECT {column}, count(*) FROM {dataset} WHERE {column} <> '' GROUP BY 1"
    return Counter(dict(select(data, sql)))


def n_rows(data: str, dataset: str) -> int:
    return select(data, f"SELECT count(*) FROM {dataset}")[0][0]


def near(expected: int, scale: int | None = None):
    return pytest.approx(expected, abs=max(0.05 * (scale or expected), 2))


def test_distinct_users_and_products(spark, data):
    rows = collect_rows(approx_dataset_users(spark, data))
    assert sorted(rows) == [
        (
            dataset,
            n_rows(data, dataset),
            near(len(count_by_value(data, dataset))),
            near(len(count_by_value(data, dataset, "product_code"))),
        )
        for dataset in ("order_records", "test_rows", "train_rows")
    ]


def test_user_overlap(spark, data):
    rows = collect_rows(approx_user_overlap(spark, data))
    assert len({row[:2] for row in rows}) == 3
    for dataset_a, dataset_b, n_union, n_intersection in rows:
        users_a = set(count_by_value(data, dataset_a))
        users_b = set(count_by_value(data, dataset_b))
        assert n_union == near(len(users_a | users_b))
        assert n_intersection == near(
            len(users_a & users_b), scale=len(users_a | users_b)
        )
        assert 0 <= n_intersection <= n_union


def test_product_reach(spark, data):
    exact_reach = select(
        data,
        """SELECT product_code, count(DISTINCT last_day(loaded_at)), count(DISTINCT user_no)
        FROM order_records WHERE user_no <> '' AND product_code <> '' GROUP BY 1""",
    )
    assert sorted(collect_rows(approx_product_reach(spark, data))) == [
        (code, n_months, near(n_users))
        for code, n_months, n_users in sorted(exact_reach)
    ]


def test_product_reach_merges_new_month_into_stored_sketches(spark, tmp_path):
    def update_reach(month: int, users: str) -> list[tuple]:
        orders = [(user, "A", "", datetime(2018, month, 1)) for user in users]
        data = write_tables(tmp_path / users, order_records=orders)
        return collect_rows(approx_product_reach(spark, data, tmp_path / "output"))

    assert update_reach(1, "uv") == [("A", 1, 2)]
    assert update_reach(2, "vw") == [("A", 2, 3)]
    assert update_reach(2, "wx") == [("A", 2, 4)]


def test_activity_quantiles(spark, data):
    rows = collect_rows(approx_activity_quantiles(spark, data))
    counts = {
        name: sorted(count_by_value(data, name).values())
        for name in ("order_records", "train_rows")
    }
    assert len(rows) == 7 * sum(map(bool, counts.values()))
    for dataset, percentile, estimate in rows:
        sorted_counts = counts[dataset]
        min_rank = bisect_left(sorted_counts, estimate) + 1
        max_rank = bisect_right(sorted_counts, estimate)
        tolerance = 0.001 * len(sorted_counts) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_counts) * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_keys(spark, data):
    rows = collect_rows(approx_heavy_keys(spark, data))
    total_rows = n_rows(data, "order_records")
    for key_type, column in {"user": "user_no", "product": "product_code"}.items():
        exact_counts = count_by_value(data, "order_records", column)
        estimates = {
            key: estimate
            for row_key_type, key, estimate in rows
            if row_key_type == key_type
        }
        assert set(estimates) >= {
            key for key, n in exact_counts.items() if n >= 0.01 * total_rows
        }
        for key, estimate in estimates.items():
            assert exact_counts[key] >= 0.005 * total_rows
            assert abs(estimate - exact_counts[key]) <= 0.002 * total_rows + 1


def test_allow_list_filter_has_no_false_negatives_and_few_false_positives(spark, data):
    filtered_counts = dict(collect_rows(approx_allow_list_filter(spark, data)))
    order_counts = count_by_value(data, "order_records")
    allowed_users = {
        user for user, n in count_by_value(data, "train_rows").items() if n >= 4
    } & set(order_counts)
    assert allowed_users <= set(filtered_counts)
    assert (
        len(filtered_counts) - len(allowed_users)
        <= 0.02 * (len(order_counts) - len(allowed_users)) + 5
    )
    assert filtered_counts == {user: order_counts[user] for user in filtered_counts}
