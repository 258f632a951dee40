"""Tests that line deduplication is independent of batch count and that its index is compacted."""

import pytest

from orderloom.errors import DataCheckError
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.line_runs import LineHashIndex
from orderloom.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WHITESPACE,
    ascii_lower,
    assert_columns_pass_through,
    documents,
    run_duckdb_query,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

HASH_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint"


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    owners, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = [
            (line, ascii_lower(line.strip(WHITESPACE)))
            for line in (text or "").split("\n")
        ]
        retained = [
            line
            for line, key in lines
            if len(key) < 10 or owners.setdefault(key, doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return result


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (30, "Accept all cookies\nshort one\nOwn line of 30\nÉcole normale"),
        (10, "accept ALL cookies\nshort one\n\t accept all cookies\r\nécole normale"),
        (20, "  Accept all cookies  "),
        (40, "😀😀😀😀😀😀😀😀😀\n\nown line of 30\n"),
        (50, "😀😀😀😀😀😀😀😀😀"),
    ]
    result_df = dedup_lines(documents(spark, rows), n_batches=2)
    assert_same_rows(
        collect_rows(
            result_df.select("doc_id", "text", "n_chars", "n_lines", "n_dropped")
        ),
        [
            (10, rows[1][1], 64, 4, 0),
            (20, "", 0, 1, 1),
            (30, "short one\nOwn line of 30\nÉcole normale", 38, 4, 1),
            (40, "😀😀😀😀😀😀😀😀😀\n\n", 11, 4, 1),
            (50, rows[4][1], 9, 1, 0),
        ],
    )


def test_handles_edge_case_rows(spark, as_if_large):
    result_df = dedup_lines(with_colliding_columns(documents(spark, EDGE_CASE_ROWS)))
    actual_df = result_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(collect_rows(actual_df), reference_dedup(EDGE_CASE_ROWS))
    assert_columns_pass_through(result_df, "n_lines n_dropped")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_lines(documents(spark, []), n_batches=1)) == []


def test_sample_documents_match_reference_sql(spark, medium_data):
    expected = run_duckdb_query(medium_data, REPEATED_LINES_SQL)
    assert_same_rows(collect_rows(repeated_lines(spark, medium_data)), expected)


def test_incremental_dedup_prefers_earlier_batch_and_is_idempotent(spark, tmp_path):
    def dedup_batch(rows: list[tuple], batch_id: int | None = None) -> list[tuple]:
        result_df = dedup_lines(
            documents(spark, rows),
            LineHashIndex(spark, tmp_path),
            batch_id,
            n_batches=1,
        )
        return collect_rows(result_df.select("text"))

    dedup_batch([(5, "an early line")])
    later_rows = [(1, "an early line\nand a late one")]
    assert (
        dedup_batch(later_rows)
        == dedup_batch(later_rows, batch_id=1)
        == [("and a late one",)]
    )


def test_rejects_reused_batch_id_with_new_lines(spark, tmp_path):
    index = LineHashIndex(spark, tmp_path)
    dedup_lines(
        documents(spark, [(1, "an early line")]), index, first_batch=0, n_batches=1
    )
    with pytest.raises(DataCheckError):
        dedup_lines(
            documents(spark, [(2, "a different line")]),
            index,
            first_batch=0,
            n_batches=1,
        )


@pytest.mark.parametrize("is_reopened", [False, True])
def test_full_levels_are_compacted(spark, tmp_path, is_reopened):
    index = LineHashIndex(spark, tmp_path, runs_per_level=2, n_buckets=2)
    for batch_id in range(5):
        index = (
            LineHashIndex(spark, tmp_path, runs_per_level=2) if is_reopened else index
        )
        index.add(
            make_df(spark, [(0, 0, batch_id), (1, batch_id, batch_id)], HASH_SCHEMA),
            batch_id,
        )

    assert [(run.level, run.first_batch) for run in index.live_runs()] == [
        (2, 0),
        (0, 4),
    ]
    expected = [(0, 0, 0), *((1, batch_id, batch_id) for batch_id in range(5))]
    assert_same_rows(collect_rows(index.first_seen_in(range(5))), expected)
    assert bool(index.superseded_folders()) == is_reopened


def test_joins_batch_against_index_with_one_shuffle(spark, tmp_path):
    index = LineHashIndex(spark, tmp_path)
    for batch_id in range(2):
        index.add(make_df(spark, [(batch_id, 0, 1)], HASH_SCHEMA), batch_id)
    unseen_df = index.unseen(
        make_df(spark, [(0, 0, 7), (5, 5, 9), (5, 5, 8)], HASH_SCHEMA)
    )
    plan = get_physical_plan(unseen_df)
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    assert collect_rows(unseen_df) == [(5, 5, 8)]


def test_ignores_run_without_success_marker(spark, tmp_path):
    LineHashIndex(spark, tmp_path).add(make_df(spark, [(0, 0, 1)], HASH_SCHEMA), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert LineHashIndex(spark, tmp_path).next_batch() == 0
