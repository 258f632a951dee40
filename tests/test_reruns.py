"""Tests for jobs that reuse earlier output: staged runs, incremental loads and upserts.

All users, products and corrupted files are synthetic.
"""

from datetime import date

import pytest

from orderloom.errors import ConfigurationError, MissingInputError
from orderloom.jobs.loads import order_quarantine_table, order_table_load, orders_table
from orderloom.jobs.staged_run import full_run_with_restart, run_stages
from orderloom.jobs.upserts import last_orders_upsert, user_features_upsert
from orderloom.sources.datasets import ALL_DATASETS, VECTOR_LINES
from tests.odd_rows import make_label_line, make_order_line
from tests.support import (
    assert_matches_sql,
    add_line_ids,
    report,
    collect_rows,
    write_tables,
)


def test_restart_skips_completed_stages_and_reruns_partially_written_stage(
    spark, odd_data, tmp_path
):
    run_stages(spark, odd_data, tmp_path, stop_after="last_products")
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }
    assert {path.parent.name for path in completed_mtimes} == {
        "product_counts",
        "catalog_codes",
        "last_products",
    }
    (tmp_path / "user_features").mkdir()
    (tmp_path / "user_features" / "part-00000.parquet").write_text("half a file")

    assert_matches_sql(
        run_stages(spark, odd_data, tmp_path), full_run_with_restart, odd_data
    )
    assert {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    } == completed_mtimes


def test_single_stage_reads_persisted_upstream_output(spark, tmp_path):
    orders = [
        (1, "f", make_order_line("u", "A", "")),
        (2, "f", make_order_line("v", "B", "")),
    ]
    orders_only_data = write_tables(tmp_path / "orders", order_lines=orders)
    output_dir = tmp_path / "out"
    with pytest.raises(MissingInputError, match="catalog_codes"):
        run_stages(spark, orders_only_data, output_dir, only="last_products")

    catalog_data = write_tables(
        tmp_path / "catalogue", catalog_lines=add_line_ids(["A"])
    )
    run_stages(spark, catalog_data, output_dir, only="catalog_codes")
    counts_df = run_stages(spark, orders_only_data, output_dir, only="last_products")
    assert collect_rows(counts_df) == [("last_products", 1)]


def test_writes_nothing_when_last_stage_input_is_missing(spark, odd_data, tmp_path):
    data = {dataset.name: dataset.locate(odd_data) for dataset in ALL_DATASETS}
    data[VECTOR_LINES.name] = str(tmp_path / "absent")
    with pytest.raises(MissingInputError, match="absent"):
        run_stages(spark, data, tmp_path)
    assert not any(tmp_path.iterdir())


def test_unknown_stage_is_rejected(spark, odd_data):
    with pytest.raises(ConfigurationError, match="the stages are product_counts"):
        run_stages(spark, odd_data, only="nothing")


def test_only_new_files_are_loaded(spark, tmp_path):
    valid_line = make_order_line("u", "A", "20180101")
    invalid_line = make_order_line("u", "A", "soon")
    january_rows = [
        (1, "january", valid_line),
        (2, "january", valid_line),
        (3, "january", invalid_line),
    ]
    output_dir = tmp_path / "out"
    order_table_load(
        spark, write_tables(tmp_path / "first", order_lines=january_rows), output_dir
    )
    combined_data = write_tables(
        tmp_path / "second", order_lines=[*january_rows, (4, "february", valid_line)]
    )
    order_table_load(spark, combined_data, output_dir)

    assert report(output_dir) == {"n_loaded": 1, "n_quarantined": 0}
    orders_df = orders_table(spark, str(output_dir / "orders")).read()
    assert sorted(row.line_id for row in orders_df.collect()) == [1, 2, 4]
    quarantine_df = order_quarantine_table(spark, str(output_dir / "quarantine")).read()
    assert collect_rows(quarantine_df.drop("line_key")) == [
        (3, "january", invalid_line, "bad_date")
    ]


def test_loads_new_lines_from_appended_or_overwritten_file(spark, tmp_path):
    def load_and_get_users(**files: str) -> str:
        for name, users in files.items():
            lines = (make_order_line(user, "A", "20180101") + "\n" for user in users)
            (tmp_path / f"{name}.csv").write_text("".join(lines))
        order_table_load(spark, {"order_lines": tmp_path / "*.csv"}, tmp_path / "out")
        orders_df = orders_table(spark, str(tmp_path / "out" / "orders")).read()
        return "".join(sorted(row.user_no for row in orders_df.collect()))

    assert load_and_get_users(a="u", b="x") == "ux"
    assert load_and_get_users(a="uuv") == "uuvx"
    assert load_and_get_users(b="y") == "uuvxy"


def test_upsert_applies_newer_label_file_and_ignores_replayed_file(spark, tmp_path):
    def upsert_and_get_feature(file_name: str) -> str:
        data = {"label_lines": tmp_path / file_name}
        features_df = user_features_upsert(spark, data, tmp_path / "out", n_batches=1)
        return features_df.filter("device_no = 'd'").first().features[0]

    (tmp_path / "first").write_text(
        f"{make_label_line('e')}\n{make_label_line('d', {229: 'old'})}\n"
    )
    (tmp_path / "second").write_text(f"{make_label_line('d', {229: 'new'})}\n")
    assert list(map(upsert_and_get_feature, ("first", "second", "first"))) == [
        "old",
        "new",
        "new",
    ]


def test_last_orders_upsert_is_idempotent(spark, tmp_path):
    history = [
        ("u", "A", "20180201", None),
        ("u", "B", "20180201", None),
        ("u", "C", "", None),
    ]
    order_dates = {"A": "20180101", "B": "20180301", "C": "20180101", "D": ""}
    export_rows = [
        (n, "f", make_order_line("u", *order))
        for n, order in enumerate(order_dates.items())
    ]
    data = write_tables(
        tmp_path / "data", order_records=history, order_lines=export_rows
    )

    first_run = sorted(collect_rows(last_orders_upsert(spark, data, tmp_path / "out")))
    assert first_run == [
        ("u", "A", date(2018, 2, 1), "unchanged"),
        ("u", "B", date(2018, 3, 1), "updated"),
        ("u", "C", date(2018, 1, 1), "updated"),
        ("u", "D", None, "inserted"),
    ]
    second_run = sorted(collect_rows(last_orders_upsert(spark, data, tmp_path / "out")))
    assert second_run == [(*row[:3], "unchanged") for row in first_run]


def test_feature_upsert_is_independent_of_batching_and_replays(
    spark, odd_data, tmp_path
):
    for n_batches in (3, 1):
        features_df = user_features_upsert(
            spark, odd_data, tmp_path, n_batches=n_batches
        )
        assert_matches_sql(features_df, user_features_upsert, odd_data)


def test_late_arriving_record_does_not_overwrite_newer_record(spark, tmp_path):
    newer_data = write_tables(
        tmp_path / "newer", label_lines=[(1, make_label_line("d"))]
    )
    older_data = write_tables(
        tmp_path / "older", label_lines=[(2, make_label_line("d", {229: "old"}))]
    )
    user_features_upsert(spark, newer_data, tmp_path / "out", line_offset=1000)
    features_df = user_features_upsert(spark, older_data, tmp_path / "out")
    assert collect_rows(features_df) == [("d", 1001, [None] * 35)]
