"""Tests for batch job outputs and reports, using small datasets that can be verified by hand.

All users, products and corrupted lines are synthetic.
"""

import csv
from datetime import date

import pytest

from orderloom.errors import DataCheckError
from orderloom.jobs.activity import active_split_build, train_user_activity
from orderloom.jobs.alignment import aligned_split_build, train_without_excluded
from orderloom.jobs.any_layout import any_width_split_build, user_file_sort
from orderloom.jobs.candidates import candidate_vector_export
from orderloom.jobs.exports import (
    catalog_product_codes,
    missing_product_orders,
    present_product_orders,
    product_order_counts,
)
from orderloom.jobs.features import user_feature_export
from orderloom.jobs.groups import user_product_diversity
from orderloom.jobs.history import order_history_build
from orderloom.jobs.loads import vector_table_load
from orderloom.jobs.model_inputs import model_inputs_build
from orderloom.jobs.publishing import split_sorted_export
from orderloom.jobs.splits import last_product_holdout, orders_to_aligned_split
from orderloom.operators.users import verify_aligned
from orderloom.sources.datasets import ALL_DATASETS, WHOLE_ROW
from orderloom.sources.labels import LabelLayout
from tests.odd_rows import make_label_line, make_order_line
from tests.support import (
    assert_matches_sql,
    make_df,
    add_line_ids,
    report,
    collect_rows,
    settings,
    read_text_lines,
    write_tables,
)

ORDER_LINES = [
    make_order_line("2", "A", "20180101"),
    make_order_line("2", "A", "20180301"),
    make_order_line("2", "B", "20181101"),
    make_order_line("2", "C", "20181101"),
    make_order_line("10", "B", "20180505"),
    make_order_line("10", "A", "20181224"),
    make_order_line("9", "A", "20180230"),
    make_order_line("9", "unlisted", "20180101"),
    make_order_line("9", "", "20180707"),
    "cut,off",
]
# User ID 12 is a substring of active user ID 3124 and must not match it.
TRAIN_ROWS = [("3124", code, "d") for code in "AABC"] + [
    ("12", "A", "d"),
    ("5", "A", None),
]
TRAIN_ROWS += [("7", "A", "d"), ("7", "B", "d"), (None, "A", "d")]
TEST_ROWS = [("3124", "D", "t"), ("7", "C", "t"), ("12", "B", "t"), ("8", "A", "t")]
ORDER_HISTORY = [("wide", code, "d", None) for code in "ABCDE"] + [
    ("few", "A", "d", None)
]
ORDER_HISTORY += [("four", code, "d", None) for code in "ABCD"] + [
    ("few", "B", "", None)
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"),
        order_lines=[
            (line_id, "export", line) for line_id, line in add_line_ids(ORDER_LINES)
        ],
        order_records=ORDER_HISTORY,
        catalog_lines=add_line_ids(['"A",x', "A,y", "B", "C,", ",nameless"]),
        train_rows=TRAIN_ROWS,
        test_rows=TEST_ROWS,
        excluded_users=[("7", "staff"), ("31", None), ("", None)],
        label_lines=add_line_ids(
            [make_label_line("7", {1: "gold", 229: "x"}), make_label_line(""), "short"]
        ),
        candidate_lines=add_line_ids(["9,B,A,B", "10,A", "2,A,lost", ",A"]),
        vector_lines=add_line_ids(["A,0,0", "B,3,4,", "A,1,2", "C,NaN,1"]),
    )


@pytest.fixture
def written(tmp_path):
    """Return a function that reads the lines of an output text dataset and sorts them."""
    return lambda name: sorted(read_text_lines(tmp_path / name))


def test_product_counts(spark, data, tmp_path, written):
    product_order_counts(spark, data, tmp_path)
    assert written("product_counts") == [" 1", "A 4", "B 2", "C 1", "unlisted 1"]
    assert report(tmp_path) == {
        "n_codes": 5,
        "n_short_lines": 1,
        "n_distinct_short_lines": 1,
    }
    assert collect_rows(spark.read.parquet(str(tmp_path / "set_aside"))) == [
        ("cut,off", 1)
    ]


def test_catalog_codes_output_is_valid_catalog_input(spark, data, tmp_path, written):
    catalog_product_codes(spark, data, tmp_path)
    assert written("catalog_codes") == ["A", "B", "C"]
    round_trip_df = catalog_product_codes(
        spark, {"catalog_lines": tmp_path / "catalog_codes"}
    )
    assert sorted(collect_rows(round_trip_df)) == [("A",), ("B",), ("C",)]


def test_missing_product_orders(spark, data, tmp_path, written):
    missing_product_orders(spark, data, tmp_path)
    assert written("missing_product") == ["9,,20180707"]
    assert report(tmp_path) == {"n_orders": 1}


def test_present_product_orders_output_is_valid_diversity_input(spark, data, tmp_path):
    present_product_orders(spark, data, tmp_path)
    groups_df = user_product_diversity(
        spark, {"order_records": tmp_path / "orders"}, boundary=2
    )
    assert set(collect_rows(groups_df)) == {
        ("10", 2, "neither"),
        ("2", 3, "diverse"),
        ("9", 2, "neither"),
    }


def test_order_history(spark, data, tmp_path, written):
    order_history_build(spark, data, tmp_path, min_products=3)
    assert len(written("catalog_orders")) == 7 and "9,A,20180230" in written(
        "catalog_orders"
    )
    assert written("pairs") == [
        "10,A,20181224",
        "10,B,20180505",
        "2,A,20180301",
        "2,B,20181101",
        "2,C,20181101",
        "9,A,",
    ]
    assert written("last_products") == ["10,A", "2,C", "9,A"]
    metrics = report(tmp_path)
    assert (
        metrics["n_lines"],
        metrics["n_kept_orders"],
        metrics["n_active_users"],
    ) == (10, 7, 1)


def test_rerun_with_different_cut_date_overwrites_split(spark, data, tmp_path):
    train_dir, test_dir = (
        tmp_path / "split" / f"side={side}" for side in ("train", "test")
    )
    orders_to_aligned_split(spark, data, tmp_path)
    assert read_text_lines(train_dir) == ["10,B,20180505", "2,A,20180301"]
    assert read_text_lines(test_dir) == ["10,A,20181224", "2,C,20181101"]

    orders_to_aligned_split(spark, data, tmp_path, cut_date=date(2018, 4, 1))
    assert (read_text_lines(train_dir), read_text_lines(test_dir)) == (
        ["2,A,20180301"],
        ["2,C,20181101"],
    )
    assert report(tmp_path)["n_train_users"] == report(tmp_path)["n_test_users"] == 1


def test_active_users_respect_min_active_rows(spark, data, tmp_path, written):
    train_user_activity(spark, data, tmp_path, min_active_rows=2)
    assert written("active_users") == ["3124", "7"]
    train_user_activity(spark, data, tmp_path)
    assert written("active_users") == ["3124"]


def test_active_split(spark, data, tmp_path, written):
    active_split_build(spark, data, tmp_path)
    assert written("active_train") == ["3124,A,d", "3124,A,d", "3124,B,d", "3124,C,d"]
    assert written("active_test") == ["3124,D,t"]
    metrics = report(tmp_path)
    assert metrics["active_train"]["n_users"] == metrics["train"]["n_users_4_plus"] == 1


def test_aligned_split(spark, data, tmp_path, written):
    def read_users(name: str) -> set[str]:
        return {line.split(",")[0] for line in written(name)}

    aligned_split_build(spark, data, tmp_path)
    assert (
        read_users("common_train") == read_users("common_test") == {"12", "3124", "7"}
    )
    assert read_users("repeat_train") == read_users("repeat_test") == {"3124", "7"}
    assert read_users("repeat_train_without_excluded") == {"3124"}
    assert read_text_lines(tmp_path / "common_test_sorted") == [
        "12,B,t",
        "3124,D,t",
        "7,C,t",
    ]
    assert report(tmp_path)["common"]["n_train_rows"] == 7


def test_verify_aligned_rejects_mismatched_users(spark):
    train_df = make_df(spark, [("a",), ("b",)], "user_no string")
    with pytest.raises(DataCheckError):
        verify_aligned(train_df, train_df.filter("user_no = 'a'"))


def test_excluded_users_require_exact_id_match(spark, data, tmp_path, written):
    train_without_excluded(spark, data, tmp_path)
    assert {line.split(",")[0] for line in written("train")} == {"", "12", "3124", "5"}


def test_user_features(spark, data, tmp_path, written):
    user_feature_export(
        spark, data, tmp_path, layout=LabelLayout(feature_fields=(229, 2, 1))
    )
    assert written("user_features") == ["7,x,,gold"]
    assert report(tmp_path) == {"n_rows": 1, "n_lines_without_device": 2}
    assert dict(
        collect_rows(spark.read.parquet(str(tmp_path / "set_aside")))
    ).keys() == {2, 3}


def test_model_inputs_summary_matches_output_files(spark, data, tmp_path, written):
    summary = collect_rows(model_inputs_build(spark, data, tmp_path))
    assert len(summary) == 10
    for dataset, n_rows, n_users in summary:
        group = dataset.removesuffix("_orders")
        lines = written(
            dataset if group == dataset else f"group_orders/user_group={group}"
        )
        users = {line.split(",")[0] for line in lines} - {""}
        assert lines and (len(lines), len(users)) == (n_rows, n_users), dataset
    assert written("group_orders/user_group=narrow") == ["few,A,d"]
    assert written("user_features") == ["7,x" + "," * 34]


WIDE_TRAIN_LINES = [
    "u,A,20180101,,5",
    "u,item,4.5,1514764800",
    'u,"a,b",5" tall,,',
    "u",
]
WIDE_TEST_LINES = ['"u",B,,,,x']


@pytest.mark.parametrize(
    "job, datasets",
    [
        (active_split_build, ["active_train", "active_test"]),
        (aligned_split_build, ["repeat_train_without_excluded", "common_test_sorted"]),
        (split_sorted_export, ["train", "test"]),
        (train_without_excluded, ["train"]),
        (model_inputs_build, ["active_train", "sorted_test"]),
    ],
)
def test_variable_width_rows_are_written_unchanged(
    spark, data, tmp_path, written, job, datasets
):
    inputs = {dataset.name: dataset.locate(data) for dataset in ALL_DATASETS}
    for name, lines in (
        ("train_rows", WIDE_TRAIN_LINES),
        ("test_rows", WIDE_TEST_LINES),
    ):
        inputs[name] = tmp_path / f"{name}.csv"
        inputs[name].write_text("\n".join(lines))

    assert WHOLE_ROW not in job(spark, inputs, tmp_path).columns
    for dataset, lines in zip(datasets, (WIDE_TRAIN_LINES, WIDE_TEST_LINES)):
        assert written(dataset) == sorted(lines)


def test_split_export_accepts_mixed_csv_and_parquet_inputs(
    spark, data, tmp_path, written
):
    (tmp_path / "train.csv").write_text(WIDE_TRAIN_LINES[0])
    inputs = {
        "train_rows": tmp_path / "train.csv",
        "test_rows": f"{data}/test_rows.parquet",
    }
    split_sorted_export(spark, inputs, tmp_path)
    assert written("all") == sorted([WIDE_TRAIN_LINES[0], *map(",".join, TEST_ROWS)])


def test_schemaless_files_are_filtered_by_user_field(spark, data, tmp_path, written):
    train_lines = ['x,7,"a,b",,', "y,7", "z,12,1,2,3,4,5", "x,3124", "no user", ",,"]
    (tmp_path / "a.txt").write_text("\n".join(train_lines))
    (tmp_path / "b.txt").write_text("7,\n12\n8,1\n")
    files = {
        "train_file": str(tmp_path / "a.txt"),
        "test_file": str(tmp_path / "b.txt"),
    }
    any_width_split_build(
        spark, data, tmp_path, **files, train_user_field=1, min_active_rows=2
    )

    assert written("active_train") == written("repeat_train") == train_lines[:2]
    assert (written("common_train"), written("common_test")) == (
        train_lines[:3],
        ["12", "7,"],
    )
    assert written("repeat_train_without_excluded") == []
    assert report(tmp_path)["common_train"] == {"n_rows": 3, "n_users": 2}


def test_schemaless_file_is_sorted_by_user_field(spark, tmp_path, small_tasks):
    lines = ['a,2,"x",,', "", "b,10", "c,2", "d,1,,,,,"]
    (tmp_path / "file").write_text("\n".join(lines))
    user_file_sort(spark, {}, tmp_path, file=str(tmp_path / "file"), user_field=1)
    assert read_text_lines(tmp_path / "sorted") == [lines[n] for n in (1, 4, 2, 0, 3)]


def test_candidate_export(spark, data, tmp_path):
    candidate_vector_export(spark, data, tmp_path)
    assert read_text_lines(tmp_path / "sorted_candidates") == [
        ",A",
        "10,A",
        "2,A,lost",
        "9,B,A,B",
    ]
    assert read_text_lines(tmp_path / "expanded") == ["10,1,2", "9,3,4,1,2,3,4"]
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "set_aside")))) == [
        (3, "missing_vector", ["lost"], "2,A,lost"),
        (4, "no_user", [], ",A"),
    ]


def test_vector_table(spark, data, tmp_path):
    vector_table_load(spark, data, tmp_path, vector_size=2)
    vectors_df = spark.read.parquet(str(tmp_path / "vectors"))
    assert sorted(collect_rows(vectors_df)) == [("A", [1.0, 2.0]), ("B", [3.0, 4.0])]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(collect_rows(quarantine_df)) == [
        (1, "A,0,0", "superseded"),
        (4, "C,NaN,1", "bad_number"),
    ]


@pytest.mark.parametrize(
    "job, code", [(candidate_vector_export, "lost"), (vector_table_load, "A")]
)
def test_strict_mode_reports_offending_code_and_writes_nothing(
    spark, data, tmp_path, job, code
):
    with pytest.raises(DataCheckError, match=f"'{code}'"):
        job(spark, data, tmp_path, strict=True)
    assert not any(tmp_path.iterdir())


def test_row_numbers_are_consecutive_across_partitions(spark, odd_data, small_tasks):
    assert_matches_sql(
        split_sorted_export(spark, odd_data), split_sorted_export, odd_data
    )


@pytest.mark.parametrize(
    "job, datasets",
    [
        (split_sorted_export, ["train", "test", "all"]),
        (last_product_holdout, ["split/side=train", "split/side=test"]),
        (candidate_vector_export, ["sorted_candidates", "expanded"]),
    ],
)
@pytest.mark.usefixtures("either_plan", "small_tasks")
def test_output_is_sorted_by_user_across_part_files(
    spark, odd_data, tmp_path, job, datasets
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {**no_coalesce_conf, "spark.sql.files.maxRecordsPerFile": 20}):
        job(spark, odd_data, tmp_path)
    for dataset in datasets:
        users = []
        part_files = sorted((tmp_path / dataset).glob("part-*"))
        for part_file in part_files:
            with part_file.open(encoding="utf-8", newline="") as csv_file:
                users += [
                    record[0] if record else "" for record in csv.reader(csv_file)
                ]
        assert len(part_files) > 1 and users == sorted(users), dataset
