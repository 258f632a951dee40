"""Tests for report and baseline jobs on a small synthetic dataset with hand-computed results."""

from math import log2, sqrt

import pytest

from orderloom.registry import discover_jobs
from tests.odd_rows import make_label_line, make_order_line
from tests.support import (
    assert_same_rows,
    run_checks_concurrently,
    add_line_ids,
    collect_rows,
    write_tables,
)


def vector(x: float, y: float) -> list[float]:
    return [float(x), float(y), *[0.0] * 14]


def make_2d_vector_line(code: str, x: float, y: float) -> str:
    return ",".join(map(str, [code, *vector(x, y)]))


ORDER_HISTORY = [
    ("w", "A", "20180105"),
    ("w", "A", "20180105"),
    ("w", "B", "20180110"),
    ("w", "C", "20180201"),
    ("w", "D", ""),
    ("w", "E", "20180230"),
    ("x", "A", "20180120"),
    ("x", "B", "20180121"),
    ("x", "B", None),
    ("x", "X", "20180101"),
    ("y", "", "20180101"),
    ("z", "B", None),
    (None, "B", "20180131"),
    ("", "A", ""),
]
VALID_ORDER_LINE = make_order_line("w", "A", "20180101")
INPUT_TABLES = {
    "order_records": [(*order, None) for order in ORDER_HISTORY],
    "order_lines": [
        (1, "january", VALID_ORDER_LINE),
        (2, "january", make_order_line("", "X", "20180230")),
        (3, "february", VALID_ORDER_LINE),
        (4, "february", "cut,off,at,w"),
        (5, "february", "cut,off,at,w"),
    ],
    "catalog_lines": add_line_ids(
        ['"A",x', "B", "B,again", "C", "D", "E", "N", ",nameless"]
    ),
    "train_rows": [
        ("w", "A", "20180101"),
        ("w", "A", "20180101"),
        ("w", "B", "20181215"),
        ("x", "A", "20180101"),
        ("x", "C", "soon"),
        ("y", "D", None),
        ("y", "", "20180101"),
        ("v", "Z", "20180101"),
        (None, "A", "20180101"),
    ],
    "test_rows": [
        ("w", "C", "20181201"),
        ("w", "C", "20181220"),
        ("x", "A", "20181201"),
        ("q", "Q", ""),
        (None, "A", "20181201"),
    ],
    "label_lines": add_line_ids(
        [
            make_label_line("w", {229: "old"}),
            make_label_line("w", {229: "new", 1: "b"}),
            make_label_line("q", {1: "a"}),
            make_label_line("", {1: "b"}),
        ]
    ),
    "candidate_lines": add_line_ids(
        ["w,T,A,C,C,,lost,lost", "w,lost,Z,D", "x,B,A", ",lost", "q"]
    ),
    # A's first line is superseded, T is parallel to A, Z is the zero vector and D has too few dimensions.
    "vector_lines": add_line_ids(
        [
            make_2d_vector_line("A", 0, 1),
            make_2d_vector_line("A", 1, 0),
            make_2d_vector_line("B", 0, 1),
            make_2d_vector_line("C", 1, 1),
            make_2d_vector_line("T", 2, 0),
            make_2d_vector_line("Z", 0, 0),
            "D,1,2",
        ]
    ),
}

USER_W_FEATURES = ["new", *[None] * 34]
EXPECTED_ROWS = {
    "order_file_quality": [
        ("january", 2, 0, 1, 0, 1, 1, 0),
        ("february", 3, 2, 0, 2, 0, 2, 2),
    ],
    "preparation_funnel": [
        ("raw", 14, 4, 6),
        ("identified", 11, 3, 6),
        ("listed", 10, 3, 5),
        ("pairs", 8, 3, 5),
        ("active", 5, 1, 5),
    ],
    "repeat_order_summary": [
        ("A", 3, 2, 1, 2, 1 / 3),
        ("B", 4, 3, 1, 2, 1 / 4),
        *((code, 1, 1, 0, 1, 0.0) for code in "CDEX"),
    ],
    "monthly_top_products": [
        ("201801", 1, "A", 3, 2),
        ("201801", 2, "B", 3, 2),
        ("201802", 1, "C", 1, 1),
    ],
    "monthly_backtest": [("201801", 4, 2, 0, 0, 0.0), ("201802", 1, 1, 0, 0, 0.0)],
    "user_group_summary": [
        ("diverse", 1, 1, 5),
        ("narrow", 3, 2, 4),
        ("neither", 0, 0, 0),
        ("all", 4, 3, 9),
    ],
    "product_coverage": [
        ("A", True, True, 4, 2),
        ("B", True, True, 5, 3),
        ("C", True, True, 1, 1),
        ("D", True, True, 1, 1),
        ("E", True, False, 1, 1),
        ("N", True, False, 0, 0),
        ("T", False, True, 0, 0),
        ("X", False, False, 1, 1),
        ("Z", False, True, 0, 0),
    ],
    "user_coverage": [
        (True, True, True, True, True, 1),
        (True, True, True, False, True, 1),
        (True, True, False, False, False, 1),
        (True, False, False, False, False, 1),
        (False, True, False, False, False, 1),
        (False, False, True, True, True, 1),
    ],
    "activity_threshold_sweep": [
        (1, 4, 8, 2, 5, 3),
        (2, 3, 7, 2, 5, 3),
        (3, 1, 3, 1, 3, 2),
    ],
    "split_leak_audit": [
        ("w", "C", 2, True, True, False, True),
        ("x", "A", 1, True, True, True, False),
        ("q", "Q", 1, False, False, False, None),
    ],
    "label_field_profile": [
        (1, 2, 1, 2, "a", 1),
        (229, 2, 1, 2, "new", 1),
        *(
            (field, 0, 3, 0, None, 0)
            for field in range(2, 260)
            if field not in (50, 229)
        ),
    ],
    "candidate_list_audit": [
        (1, "w", 6, 4, 1, True),
        (2, "w", 3, 3, 0, False),
        (3, "x", 2, 2, 1, True),
        (5, "q", 0, 0, 0, False),
    ],
    "missing_vectors": [("lost", 3, 2, 1)],
    "candidate_hit_rate": [
        (1, 2, 1, 0.5, 0.5),
        *((k, 2, 2, 1.0, (1 + 1 / log2(3)) / 2) for k in (5, 10, 20)),
    ],
    "user_history_vectors": [
        ("w", 2, vector(0.5, 0.5)),
        ("x", 2, vector(1, 0.5)),
        ("v", 1, vector(0, 0)),
    ],
    "candidate_vector_ranking": [
        ("w", 1, "C", 1.0),
        ("w", 2, "A", sqrt(0.5)),
        ("w", 3, "T", sqrt(0.5)),
        ("x", 1, "A", 2 / sqrt(5)),
        ("x", 2, "B", 1 / sqrt(5)),
    ],
    "neighbour_recommendations": [("w", 1, "C", 1), ("x", 1, "B", 1)],
    "train_rows_enriched": [
        ("w", "A", "20180101", USER_W_FEATURES, vector(1, 0)),
        ("w", "A", "20180101", USER_W_FEATURES, vector(1, 0)),
        ("w", "B", "20181215", USER_W_FEATURES, vector(0, 1)),
        ("x", "A", "20180101", None, vector(1, 0)),
        ("x", "C", "soon", None, vector(1, 1)),
    ],
}


@pytest.fixture(scope="module")
def failures(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **INPUT_TABLES)
    jobs = discover_jobs()

    def check_job_output(name: str) -> None:
        assert_same_rows(collect_rows(jobs[name](spark, data_dir)), EXPECTED_ROWS[name])

    return run_checks_concurrently(spark, check_job_output, EXPECTED_ROWS)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_output_matches_expected_rows(failures, name):
    if failures[name]:
        raise failures[name]
