"""Compare column expressions with pure Python reference results."""

import math
import re
from datetime import date
from itertools import combinations, product

import pytest

from orderloom.functions.dates import parse_day
from orderloom.functions.text import (
    after_first_field,
    field_at,
    extract_field,
    split_fields,
)
from orderloom.functions.vectors import (
    dot,
    is_nonzero,
    vector_mean,
    squared_distance,
    l2_normalize,
)
from tests.odd_rows import INVALID_DATES, VALID_DATES
from tests.support import make_df, collect_rows


def parse_date_in_python(text: str | None) -> date | None:
    if text is None or not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark):
    years = ("0000", "0001", "1582", "1900", "2000", "2018", "2020", "9999")
    date_grid = [
        f"{year}{m:02d}{d:02d}" for year in years for m in range(14) for d in range(33)
    ]
    noise_chars = "1 \t\n\0\x7f+-T:.Z/١"
    corrupted_dates = [
        "".join(
            {i: first, j: second}.get(position, digit)
            for position, digit in enumerate("20110111")
        )
        for i, j in combinations(range(8), 2)
        for first, second in product(noise_chars, repeat=2)
    ]
    texts = [
        None,
        " " * 8,
        "2018    ",
        "    2018",
        *VALID_DATES,
        *INVALID_DATES,
        *date_grid,
        *corrupted_dates,
    ]

    parsed_df = make_df(spark, [(text,) for text in texts], "text string").select(
        "*", parse_day("text")
    )
    assert dict(collect_rows(parsed_df)) == {
        text: parse_date_in_python(text) for text in texts
    }


@pytest.mark.parametrize("position", [0, 1, 3])
def test_field_extraction_matches_python_split(spark, position):
    lines = ["".join(chars) for n in range(6) for chars in product("a,😀", repeat=n)]
    extracted_df = make_df(spark, [(line,) for line in lines], "line string").select(
        "line",
        extract_field("line", position),
        field_at(split_fields("line"), position),
        after_first_field("line"),
    )
    for line, field, non_empty_field, rest in collect_rows(extracted_df):
        fields = line.split(",")
        assert field == (fields[position] if position < len(fields) else None)
        assert non_empty_field == (field or None)
        assert fields[0] + rest == line


def test_vector_arithmetic(spark):
    rows = [([3.0, 4.0], [1.0, -2.0]), ([1.0, 0.0], [0.0, -0.0])]
    vectors_df = make_df(spark, rows, "a array<double>, b array<double>")
    result_df = vectors_df.select(
        dot("a", "b", 2), squared_distance("a", "b"), is_nonzero("b")
    )
    assert collect_rows(result_df) == [(-5.0, 40.0, True), (0.0, 1.0, False)]
    assert collect_rows(vectors_df.agg(vector_mean("a", 2))) == [([2.0, 2.0],)]


@pytest.mark.parametrize("scale", [1.0, 1e-300, 1e300])
def test_l2_normalize_avoids_overflow_and_underflow(spark, scale):
    normalized_df = make_df(
        spark, [([3 * scale, -4 * scale],)], "a array<double>"
    ).select(l2_normalize("a"))
    assert all(map(math.isclose, normalized_df.first()[0], [0.6, -0.8]))
