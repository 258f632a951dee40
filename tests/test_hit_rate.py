"""Check that the popularity baseline's hit rate is exact and shuffles few candidates."""

import math

import pytest

from orderloom.recommend.evaluation import candidate_hit_rate
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    add_line_ids,
    collect_rows,
    work_done,
    write_tables,
)

MAX_CHART_PRODUCTS_PATH = "orderloom.recommend.evaluation.MAX_CHART_PRODUCTS"


def train_rows(user_counts: dict[str, int]) -> list[tuple]:
    return [
        (f"buyer{user}", code, None)
        for code, n in user_counts.items()
        for user in range(n)
    ]


@pytest.fixture(scope="module")
def long_lists(tmp_path_factory):
    """Write 40 candidate lists of 200 products, tied on popularity in groups of four."""
    codes = [f"P{n}" for n in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("long_lists"),
        train_rows=train_rows({code: n // 4 for n, code in enumerate(codes)}),
        test_rows=[(f"u{n % 40}", codes[-1 - n], None) for n in range(45)],
        candidate_lines=add_line_ids(
            ",".join([f"u{user}", *codes]) for user in range(40)
        ),
    )


def test_most_candidates_are_not_shuffled(spark, as_if_large, long_lists):
    with work_done(spark) as metrics:
        assert_matches_sql(
            candidate_hit_rate(spark, long_lists), candidate_hit_rate, long_lists
        )
    n_train_rows, n_candidates = 4900, 8000
    assert metrics["shuffled"] < n_train_rows + n_candidates / 2


@pytest.mark.parametrize("n_charted", [1, 6, 18])
def test_top_products_cutoff_within_tie_preserves_ranks(
    spark, long_lists, monkeypatch, n_charted
):
    monkeypatch.setattr(MAX_CHART_PRODUCTS_PATH, n_charted)
    assert_matches_sql(
        candidate_hit_rate(spark, long_lists), candidate_hit_rate, long_lists
    )


def test_ranks_with_malformed_and_duplicate_lists(spark, either_plan, tmp_path):
    # Synthetic input: malformed lines, and lines that share an ID and so form one list.
    lines_by_rank = {
        1: [(1, "two,D,B,,B,")],
        2: [(2, "two,A,D,unsold")],
        3: [(3, "one,A,C,D"), (3, "one,A,C,D")],
        4: [(4, "new,unsold,A,B,D"), (4, "one,C,A")],
        5: [(None, "new,unsold,D"), (None, "stranger,A,B,C")],
        6: [(6, "new,unsold,zero,A,B,C,D,E")],
        None: [
            (7, "one,A,B"),
            (8, "one"),
            (9, ",C"),
            (10, ""),
            (11, None),
            (12, "stranger,C"),
        ],
    }
    test_pairs = [
        ("one", "C"),
        ("one", "C"),
        ("two", "B"),
        ("two", "D"),
        ("new", "unsold"),
    ]
    incomplete_pairs = [(None, "C"), ("", "C"), ("one", None), ("one", "")]
    data = write_tables(
        tmp_path,
        train_rows=train_rows({"A": 3, "B": 2, "C": 2, "D": 1}) * 2
        + [(*pair, None) for pair in incomplete_pairs],
        test_rows=[(*pair, None) for pair in test_pairs + incomplete_pairs],
        candidate_lines=sum(lines_by_rank.values(), []),
    )
    cutoffs = tuple(range(1, 7))
    gains = [1 / math.log2(rank + 1) for rank in cutoffs]
    expected = [(k, 6, k, k / 6, sum(gains[:k]) / 6) for k in cutoffs]
    assert_same_rows(
        collect_rows(candidate_hit_rate(spark, data, cutoffs=cutoffs)), expected
    )
