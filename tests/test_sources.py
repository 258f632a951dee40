"""Tests for reading datasets from text files and parsing lines with custom layouts."""

import csv
import io
import random
from datetime import date

import pytest

from orderloom.errors import ConfigurationError, MissingInputError
from orderloom.jobs.candidates import candidate_vector_export
from orderloom.jobs.history import order_history_build
from orderloom.jobs.loads import order_table_load
from orderloom.jobs.upserts import user_features_upsert
from orderloom.operators.users import active_users, filter_by_users, sort_by_user
from orderloom.sources.candidates import with_user_no
from orderloom.sources.datasets import (
    ALL_DATASETS,
    CATALOG_LINES,
    LINE_SCHEMA,
    ORDER_LINES,
    TRAIN_ROWS,
)
from orderloom.sources.labels import LabelLayout, parse_labels
from orderloom.sources.orders import OrderLayout, parse_orders, validate_orders
from tests.odd_rows import odd_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    add_line_ids,
    collect_rows,
    settings,
    write_tables,
)


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(900)]
    for name, file_lines in {
        "a": lines[:10],
        "b": lines[10:700],
        "c": lines[700:],
    }.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in file_lines))

    split_conf = {
        "spark.sql.files.maxPartitionBytes": 900,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, split_conf):
        lines_df = ORDER_LINES.read(spark, {"order_lines": str(tmp_path)})
        assert sorted(collect_rows(lines_df.select("line_id", "line"))) == add_line_ids(
            lines
        )


@pytest.mark.parametrize(
    "job",
    [
        order_history_build,
        order_table_load,
        candidate_vector_export,
        user_features_upsert,
    ],
)
def test_text_files_give_the_same_result_as_tables(spark, tmp_path, job):
    text_paths, tables = {}, {}
    for dataset in filter(lambda dataset: dataset.holds_lines, ALL_DATASETS):
        lines = [row[-1] for row in sorted(odd_tables()[dataset.name])]
        text_paths[dataset.name] = tmp_path / f"{dataset.name}.csv"
        text_paths[dataset.name].write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
        file_name = ["export"] if dataset is ORDER_LINES else []
        tables[dataset.name] = [
            (n, *file_name, line) for n, line in add_line_ids(lines)
        ]

    assert_matches_sql(
        job(spark, text_paths), job, write_tables(tmp_path / "tables", **tables)
    )


def test_text_rows_allow_missing_or_extra_fields(spark, tmp_path):
    (tmp_path / "short").write_text('007,"a,b",20180101\n 8 ,c\n9,,,\n')
    short_df = TRAIN_ROWS.read(spark, {"train_rows": tmp_path / "short"})
    assert collect_rows(short_df) == [
        ("007", "a,b", "20180101"),
        (" 8 ", "c", None),
        ("9", None, None),
    ]

    (tmp_path / "long").write_text("007,a,20180101,,surplus\n")
    wide_df = TRAIN_ROWS.read_whole(spark, {"train_rows": tmp_path / "long"})
    assert collect_rows(wide_df) == [
        ("007", "a", "20180101", "007,a,20180101,,surplus")
    ]


def test_parquet_directory_is_detected_regardless_of_name(spark, tmp_path):
    lines = add_line_ids(["A,first", "B,second"])
    make_df(spark, lines, LINE_SCHEMA).write.parquet(str(tmp_path / "catalogue"))
    for path in (tmp_path / "catalogue", tmp_path / "catalogue" / "*"):
        assert (
            sorted(collect_rows(CATALOG_LINES.read(spark, {"catalog_lines": path})))
            == lines
        )


def test_filter_and_sort_preserve_raw_lines_of_any_layout(spark, tmp_path):
    (tmp_path / "ratings").write_text('2,a,5,"x",,\n3,a\n10,b,1\n10,b,1\n2,a,5,"x",,\n')
    lines_df = with_user_no(spark.read.text(str(tmp_path / "ratings")).toDF("line"))
    result_df = sort_by_user(
        filter_by_users(lines_df, active_users(lines_df, min_rows=2))
    )
    assert [row.line for row in result_df.collect()] == ["10,b,1"] * 2 + [
        '2,a,5,"x",,'
    ] * 2


def test_missing_input_error_includes_dataset_name(spark):
    with pytest.raises(MissingInputError, match="train_rows"):
        TRAIN_ROWS.read(spark, {})


def test_parse_orders_uses_configured_field_positions(spark):
    lines_df = make_df(
        spark, add_line_ids(['20180101,"P",u', "20180102,P"]), LINE_SCHEMA
    )
    parsed_df = parse_orders(
        lines_df, OrderLayout(user_field=2, product_field=1, date_field=0)
    )
    assert collect_rows(parsed_df.drop("line")) == [
        (1, 3, "u", "P", "20180101"),
        (2, 2, None, "P", "20180102"),
    ]


def test_parse_labels_extracts_whole_fields_in_configured_order(spark):
    lines_df = make_df(
        spark, add_line_ids(["gold,d1,,120", "silver,d2", "bronze,,1,2"]), LINE_SCHEMA
    )
    parsed_df = parse_labels(
        lines_df, LabelLayout(device_field=1, feature_fields=(3, 0, 2))
    )
    assert sorted(collect_rows(parsed_df)) == [
        (1, "d1", ["120", "gold", None]),
        (2, "d2", [None, "silver", None]),
    ]


def test_negative_positions_are_rejected():
    with pytest.raises(ConfigurationError):
        OrderLayout(user_field=-1)
    with pytest.raises(ConfigurationError):
        LabelLayout(feature_fields=(1, -1))


def test_strict_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    alphabet = 'a,"" \\#\n\r\0\ufeff\uffff😀'
    records, lines = [], []
    for _ in range(2000):
        record = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(10)
        ]
        record[8] = "20180101"
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        records.append(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))

    validated_df = validate_orders(
        make_df(spark, add_line_ids(lines), LINE_SCHEMA)
    ).drop("line_id", "line")
    assert collect_rows(validated_df) == [
        ("loaded", r[3], r[5], date(2018, 1, 1)) for r in records
    ]
