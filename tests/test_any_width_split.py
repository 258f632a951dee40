"""Tests that the any-width split job writes every output dataset with a bounded number of scans."""

import pytest
from pyspark.sql import functions as F

from orderloom.errors import DataCheckError
from orderloom.jobs.any_layout import any_width_split_build
from orderloom.operators.users import verify_all_aligned
from tests.support import (
    assert_matches_sql,
    make_df,
    add_line_ids,
    report,
    read_text_lines,
    work_done,
    write_tables,
)


def order_lines(user: str, n_lines: int) -> list[str]:
    return [f'{n},,,"{user}",' for n in range(n_lines)]


def test_input_scan_count_is_bounded(spark, as_if_large, tmp_path):
    train = [line for user in range(10) for line in order_lines(f"u{user}", 100)]
    test = [f"u{user},{n}" for user in range(10) for n in range(100)]
    data_dir = write_tables(
        tmp_path / "data",
        order_lines=[
            (line_id, "export", line) for line_id, line in add_line_ids(train)
        ],
        candidate_lines=add_line_ids(test),
        excluded_users=[("u0", "staff")],
    )
    with work_done(spark) as metrics:
        result_df = any_width_split_build(spark, data_dir, tmp_path / "out")

    # One scan each for the count, join and report, plus one per output of that side (train or test).
    assert metrics["read"] < 7 * (len(train) + len(test))
    assert_matches_sql(result_df, any_width_split_build, data_dir)


def test_outputs_and_report_handle_malformed_and_duplicate_lines(
    spark, either_plan, tmp_path
):
    # Synthetic data: null, malformed and duplicate lines, all sharing the same line ID.
    line_counts = {"active": 4, "both": 4, "staff": 2, "once": 1, "few": 3, "": 5}
    train = {
        user: order_lines(user, 1) * n_lines for user, n_lines in line_counts.items()
    }
    test = {
        "both": ["both,A"] * 2,
        "staff": ["staff"],
        "once": ["once,"],
        "new": ["new,A"] * 9,
    }
    missing_user_lines = [None, "", ",A"] * 4
    data_dir = write_tables(
        tmp_path / "data",
        order_lines=[
            (1, "export", line) for line in sum(train.values(), missing_user_lines)
        ],
        candidate_lines=[(1, line) for line in sum(test.values(), missing_user_lines)],
        excluded_users=[(user, None) for user in ("staff", "staff", "both ", "", None)],
    )
    result_df = any_width_split_build(spark, data_dir, tmp_path)

    expected = {
        "active_train": (train, ["active", "both"]),
        "active_test": (test, ["both"]),
        "common_train": (train, ["both", "staff", "once"]),
        "common_test": (test, ["both", "staff", "once"]),
        "repeat_train": (train, ["both", "staff"]),
        "repeat_test": (test, ["both", "staff"]),
        "repeat_train_without_excluded": (train, ["both"]),
    }
    assert list(report(tmp_path)) == list(expected)
    for name, (lines_by_user, users) in expected.items():
        lines = [line for user in users for line in lines_by_user[user]]
        assert sorted(read_text_lines(tmp_path / name)) == sorted(lines)
        assert report(tmp_path)[name] == {"n_rows": len(lines), "n_users": len(users)}
    assert result_df.count() == 15


def test_verifies_alignment_from_per_user_row_counts(spark):
    rows = [("a", 3, 1), ("b", 0, 0), ("c", 2, 0), (None, 4, 0)]
    counts_df = make_df(spark, rows, "user_no string, train bigint, test bigint")
    splits = {"split": [F.col("train"), F.col("test")]}

    metrics = verify_all_aligned(splits, counts_df.filter("train != 2"))["split"]
    assert list(metrics.values()) == [3, 1, 1, 1, 0]
    with pytest.raises(DataCheckError):
        verify_all_aligned(splits, counts_df)
