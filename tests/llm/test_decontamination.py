"""Tests for exact-match benchmark contamination detection and document or span removal."""

import pytest
from pyspark.sql import functions as F

from orderloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from orderloom.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    assert_columns_pass_through,
    documents,
    generate_text,
    run_duckdb_query,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows

BENCHMARK_ITEMS = [
    (2, "a b c d e f g h i j k"),
    (2, "a b c d e f g h i j k"),
    (10, "B c d e f g h i j k!"),
    (3, "Zoë's 42"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]
DOCUMENT_ROWS = [
    (1, "x, A-b_c d e f g h i j; k. y"),
    (2, "a b c d e f g h i x"),
    (3, "(zoë s 42) and ZOËS 42 and Zoë's 42"),
    (4, "no ID"),
    (5, None),
]


@pytest.fixture
def benchmark(spark):
    return with_colliding_columns(make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]))


@pytest.mark.parametrize("hashes_per_pass", [100, 2])
def test_finds_expected_contaminated_spans(spark, benchmark, hashes_per_pass):
    result_df = find_contamination(
        documents(spark, DOCUMENT_ROWS), benchmark, hashes_per_pass=hashes_per_pass
    )
    assert_same_rows(
        collect_rows(
            result_df.select("doc_id", "n_words", "n_hit", "hit_spans", "item_ids")
        ),
        [
            (1, 13, 11, [(1, 12)], [2, 10]),
            (2, 10, 0, [], []),
            (3, 10, 6, [(0, 3), (7, 10)], [3]),
            (4, 2, 2, [(0, 2)], []),
            (5, 0, 0, [], []),
        ],
    )


def test_hash_collisions_cause_no_false_positives(spark, benchmark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: real_hash(*columns) % 2)
    clean_df = drop_contaminated(documents(spark, DOCUMENT_ROWS), benchmark)
    assert sorted(collect_rows(clean_df.select("doc_id"))) == [(2,), (5,)]


def test_removes_only_contaminated_spans(spark, benchmark):
    clean_df = cut_contaminated_spans(
        with_colliding_columns(documents(spark, DOCUMENT_ROWS)), benchmark
    )
    assert_same_rows(
        collect_rows(clean_df.select("doc_id", "text")),
        [
            (1, "x, . y"),
            DOCUMENT_ROWS[1],
            (3, "() and ZOËS 42 and "),
            (4, ""),
            DOCUMENT_ROWS[4],
        ],
    )
    assert_columns_pass_through(clean_df)


def test_edge_case_rows_are_filtered_independently(spark, as_if_large):
    items = [(1, generate_text(8)[:200]), (2, generate_text(6, 30_000)[-200:])]
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(docs_df, make_df(spark, items, SCHEMAS["benchmark"]))
    expected = [
        row for row in EDGE_CASE_ROWS if row[0] != 6 and row[1] != generate_text(8)
    ]
    assert_same_rows(collect_rows(clean_df.select("doc_id", "text")), expected)
    assert_columns_pass_through(clean_df)


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert collect_rows(find_contamination(documents(spark, []), benchmark)) == []
    assert drop_contaminated(
        documents(spark, DOCUMENT_ROWS), benchmark.limit(0)
    ).count() == len(DOCUMENT_ROWS)


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    long_text = generate_text(1, 1100)
    synthetic_dir = write_corpus(
        tmp_path,
        [*DOCUMENT_ROWS, (6, f"x {long_text}")],
        benchmark=[*BENCHMARK_ITEMS, (7, long_text)],
    )
    for data_dir in (small_data, synthetic_dir):
        expected = run_duckdb_query(data_dir, BENCHMARK_OVERLAP_SQL)
        assert any(row[-1] for row in expected)
        assert_same_rows(collect_rows(benchmark_overlap(spark, data_dir)), expected)
