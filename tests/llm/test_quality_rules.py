"""Tests that text statistics are exact and distances separate prose from low-quality text."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.kernels.histograms import jensen_shannon_distance, measure
from orderloom.llm.quality_rules import apply_quality_rules, fit_language_profiles
from orderloom.llm.queries import quality_by_divergence
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    plain_counts,
    generate_text,
    read_column_by_doc_id,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a b a b ", "a ", "b", "\n", "\r", "\x1c", " ", "é#", "😀|", "a a a a a "]


def expected_base_row(doc_id: int | None, text: str | None) -> tuple:
    n_words, *_, n_repeat_words = counts = plain_counts(text)
    return doc_id, *counts, n_words < 20 or 100 * n_repeat_words > 30 * n_words


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        documents(spark, [(n, generate_text(n)) for n in range(100, 140)])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_counts_do_not_cross_document_boundaries(texts):
    stats = measure(pa.array(texts, pa.string()), []).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in stats] == [
        *map(plain_counts, texts)
    ]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [5, 5]]), np.array([9, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_language_profiles_match_known_values(spark):
    rows = [
        ("x", "The cat, the (dog) 7"),
        ("x", None),
        (None, "b a #"),
        ("rare", "one"),
    ]
    profiles = fit_language_profiles(
        make_df(spark, rows, "lang string, text string"), 2, min_words=2
    )
    assert profiles == [
        ("x", [11, 1, 0, 1, 4, 3, 0, 0], ["the", "7"], [2, 1, 2]),
        (None, [2, 0, 0, 0, 2, 0, 1, 0], ["#", "a"], [1, 1, 1]),
    ]


def test_rejects_divergent_text_unless_too_short_to_evaluate(spark, references):
    keywords = [word for word in generate_text(2, 400).split() if len(word) > 5]
    cases = {
        generate_text(1): True,
        generate_text(1, 24): True,
        generate_text(1).upper(): False,
        generate_text(1).replace(" ", "### "): False,
        " ".join(keywords): False,
        " ".join(keywords[:25]): True,
    }
    result_df = apply_quality_rules(
        documents(spark, [(0, text) for text in cases]), references
    )
    assert (
        dict(collect_rows(result_df.filter("NOT base_failed").select("text", "kept")))
        == cases
    )


def test_handles_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = apply_quality_rules(docs, fit_language_profiles(docs))
    expected = [expected_base_row(*row) for row in EDGE_CASE_ROWS]
    expected = [(*row, not row[-1] and row[0] != 9) for row in expected]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")),
        expected,
    )
    assert_columns_pass_through(result_df, "n_words kept")


def test_falls_back_to_base_rules_without_language_profiles(spark):
    empty_df = documents(spark, [])
    assert (
        fit_language_profiles(empty_df)
        == collect_rows(apply_quality_rules(empty_df, []))
        == []
    )
    result_df = apply_quality_rules(
        documents(spark, [(1, generate_text(1).upper())]), []
    )
    assert collect_rows(result_df.select("kept", "char_distance")) == [(True, None)]


def test_sample_documents_match_reference_counts_and_quality_labels(spark, medium_data):
    rows = quality_by_divergence(spark, medium_data).collect()
    texts = read_column_by_doc_id(medium_data, "documents", "text")
    assert_same_rows(
        [row[:7] for row in rows], [expected_base_row(*item) for item in texts.items()]
    )

    labels = read_column_by_doc_id(medium_data, "labels", "quality")
    outcomes = [
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    ]
    assert np.mean([kept for label, kept in outcomes if label == 1]) > 0.99
    assert np.mean([kept for label, kept in outcomes if label == 0]) < 0.15
