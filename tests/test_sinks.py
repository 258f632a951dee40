"""Tests for CSV output and tables written incrementally in batches."""

from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from orderloom.output import Output
from orderloom.sinks.batches import AppendTable, KeyedTable
from tests.support import assert_same_rows, make_df, collect_rows, read_text_lines

SCHEMA = "key string, n bigint"


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, {"n": F.sum("n")}, folders_per_merge=2
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    chars = [
        "a",
        ",",
        '"',
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "😀",
    ]
    values = [
        "".join(combination)
        for n in (1, 2, 3)
        for combination in product(chars, repeat=n)
    ]
    rows = [(value, value[::-1]) for value in values] + [
        (None, None),
        ("x" * 100_000, None),
    ]
    writer = Output(spark, str(tmp_path))
    schema = "a string, b string"

    written_df = writer.write_csv("text", make_df(spark, rows, schema))
    assert written_df.count() == len(rows)
    assert_same_rows(collect_rows(written_df), rows)


def test_csv_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    written_df = writer.write_csv("text", make_df(spark, [("\ufeffa", 1)], SCHEMA))
    assert collect_rows(written_df) == [("\ufeffa", "1")]


def test_overwrite_removes_stale_files_and_partitions(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    writer.write_csv(
        "text", make_df(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA), "key"
    )
    writer.write_csv("text", make_df(spark, [("a", 4)], SCHEMA), "key")
    assert read_text_lines(tmp_path / "text" / "key=a") == ["4"]
    assert not (tmp_path / "text" / "key=b").exists()


def test_replayed_batch_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    batch_df = make_df(spark, [("a", 1), ("a", 1)], SCHEMA)
    assert [table.add(batch_df, batch_id) for batch_id in (0, 0, 1)] == [2, 0, 2]
    assert table.read().count() == 4


def test_failed_batch_is_not_visible_and_can_be_retried(spark, totals):
    batch_df = make_df(spark, [("a", 1)], SCHEMA)
    totals.add(batch_df)
    with pytest.raises(SparkRuntimeException):
        totals.add(
            totals.read().withColumn("n", F.raise_error("stopped").cast("bigint"))
        )
    assert collect_rows(totals.read()) == [("a", 1)]

    assert totals.next_batch() == 1
    totals.add(batch_df)
    assert collect_rows(totals.read()) == [("a", 2)]


def test_batch_without_success_marker_is_ignored(spark, totals, tmp_path):
    for n in (1, 10):
        totals.add(make_df(spark, [("a", n)], SCHEMA))
    (tmp_path / "batch-00000001" / "_SUCCESS").unlink()
    assert collect_rows(totals.read()) == [("a", 1)]


def test_compaction_limits_folders_read_without_double_counting(
    spark, totals, tmp_path
):
    for n in (1, 10, 100, 1000, 10_000, 100_000, 1_000_000):
        totals.add(make_df(spark, [("a", n), ("a", n), (f"only {n}", 1)], SCHEMA))

    assert dict(collect_rows(totals.read(before=2))) == {
        "a": 22,
        "only 1": 1,
        "only 10": 1,
    }
    active_folders = {path.split("/")[-2] for path in totals.read().inputFiles()}
    assert active_folders == {
        "merged-00000000-00000003",
        "merged-00000004-00000005",
        "batch-00000006",
    }
    assert active_folders.isdisjoint(
        path.split("/")[-1] for path in totals.superseded_folders()
    )

    totals.expire()
    assert {path.name for path in tmp_path.iterdir()} == active_folders
    assert totals.add(make_df(spark, [("a", 5)], SCHEMA), batch=1) == 0
    assert dict(collect_rows(totals.read()))["a"] == 2_222_222
    assert totals.read().count() == 8


def test_expire_deletes_only_folders_written_by_same_instance(spark, totals, tmp_path):
    for n in range(3):
        totals.add(make_df(spark, [("a", n)], SCHEMA))
    reopened_table = KeyedTable(spark, str(tmp_path), SCHEMA, {"n": F.sum("n")})
    reopened_table.expire()
    assert len(reopened_table.superseded_folders()) == 2


def test_write_does_not_break_mllib_classifier_in_same_session(spark, tmp_path):
    Output(spark, tmp_path).store("table", spark.range(3))
    train_df = spark.range(4).select(
        F.col("id") % 2, array_to_vector(F.array(F.col("id") * 1.0))
    )
    train_df = train_df.toDF("label", "features")
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )
