"""Tests for candidate sampling and integer indexing, which have no reference SQL."""

import math
from collections import Counter

import pytest

from orderloom.jobs.candidates import candidate_lists_build, candidate_vector_export
from orderloom.jobs.indexing import indexed_split_build
from tests.brute_force import baskets, read_order_pairs, select
from tests.support import (
    assert_same_rows,
    add_line_ids,
    collect_rows,
    read_text_lines,
    write_tables,
)


def test_candidate_lists_contain_test_product_and_distinct_negatives(
    spark, odd_data, either_plan
):
    rows = candidate_lists_build(spark, odd_data, n_sampled=12).collect()
    test_pairs = read_order_pairs(odd_data, "test_rows")
    purchased = baskets([*read_order_pairs(odd_data, "train_rows"), *test_pairs])
    pool = {
        code
        for (code,) in select(odd_data, "SELECT product_code FROM last_vector_lines")
    }
    assert sorted(row[:2] for row in rows) == sorted(set(test_pairs))
    for user, product, candidates, n_candidates in rows:
        eligible = pool - purchased[user]
        assert (
            len(candidates)
            == len(set(candidates))
            == n_candidates
            == min(12, len(eligible)) + 1
        )
        assert set(candidates) - eligible == {product}


def test_sampling_is_uniform_deterministic_and_feeds_vector_export(spark, tmp_path):
    # Synthetic users who ordered from both ends of the pool. The reseller ordered all but two codes.
    codes = [f"p{n:02d}" for n in range(30)]
    train = [(f"u{n}", codes[p], "") for n in range(2000) for p in (0, 1, 7, 27)]
    train += [("reseller", code, "") for code in codes[2:]]
    test = [(user, "p29", "") for user in {row[0] for row in train}]
    vectors = add_line_ids(f"{code},1" for code in codes)
    data = write_tables(
        tmp_path / "a", train_rows=train, test_rows=test, vector_lines=vectors
    )
    rows = candidate_lists_build(spark, data, tmp_path, n_sampled=5).collect()

    candidates_by_user = {row.user_no: row.candidates for row in rows}
    assert sorted(candidates_by_user.pop("reseller")) == ["p00", "p01", "p29"]
    sample_counts = Counter(
        code
        for candidates in candidates_by_user.values()
        for code in candidates
        if code != "p29"
    )
    assert len(sample_counts) == 25 and all(
        abs(n - 400) < 4 * math.sqrt(400) for n in sample_counts.values()
    )
    assert {
        candidates.index("p29") for candidates in candidates_by_user.values()
    } == set(range(6))

    reordered_data = write_tables(
        tmp_path / "b",
        train_rows=train[::-1],
        test_rows=test * 2,
        vector_lines=vectors[::-1],
    )
    assert_same_rows(
        collect_rows(candidate_lists_build(spark, reordered_data, n_sampled=5)),
        map(tuple, rows),
    )
    inputs = {
        "candidate_lines": tmp_path / "candidate_lines",
        "vector_lines": f"{data}/vector_lines.parquet",
    }
    assert (
        candidate_vector_export(spark, inputs).filter("n_products = 6").count() == 2000
    )


def test_indexes_are_contiguous_and_stable_across_batches(spark, tmp_path):
    def index_batch(name: str, train: list[tuple], test: list[tuple]) -> list[tuple]:
        data = write_tables(tmp_path / name, train_rows=train, test_rows=test)
        return collect_rows(indexed_split_build(spark, data, tmp_path))

    train = [("7", "B", "soon"), ("7", "B", "soon"), ("07", "A", None)]
    train += [("", "Z", ""), ("9", None, "")]
    assert_same_rows(
        index_batch("first", train, test=[("0", "A", "")]),
        [
            ("train", "07", "A", None, 0, 0),
            ("train", "7", "B", "soon", 1, 1),
            ("train", "7", "B", "soon", 1, 1),
            ("test", "0", "A", "", 2, 0),
        ],
    )
    index_batch("second", [("0", "0", "d"), ("1", "B", "d")], test=[])
    assert sorted(read_text_lines(tmp_path / "train")) == ["2,2,d", "3,1,d"]


def test_edge_case_rows_get_one_index_per_value(spark, odd_data, as_if_large):
    rows = indexed_split_build(spark, odd_data).collect()
    for value_col, index_col in (
        ("user_no", "user_index"),
        ("product_code", "product_index"),
    ):
        for splits in ({"train"}, {"train", "test"}):
            index_pairs = {
                (row[value_col], row[index_col]) for row in rows if row.side in splits
            }
            assert sorted(dict(index_pairs).values()) == list(range(len(index_pairs)))


@pytest.mark.parametrize("job", [candidate_lists_build, indexed_split_build])
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert collect_rows(job(spark, empty_data)) == []
