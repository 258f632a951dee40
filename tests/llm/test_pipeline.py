"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest

from corpus_pipeline import STAGES, run
from orderloom.llm.piece_coding import decode_pieces
from orderloom.llm.resources import load_piece_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import collect_rows

# Like synthetic document 1, those labelled low quality are uppercase except for the last line.
LABELLED_DOCS = [
    (
        n,
        (
            generate_text(n)
            if n % 2
            else f"{generate_text(n).upper()}\n{generate_text(n + 100, 12)}"
        ),
    )
    for n in range(100, 160)
]
LABELS = [(n, n % 2, 0) for n, _ in LABELLED_DOCS]
FOOTER = generate_text(50, 12)
TEST_ITEM = generate_text(51, 24)
SYNTHETIC_DOCS = {
    1: generate_text(1).upper() + "\n" + FOOTER,
    2: generate_text(2) + "\n" + FOOTER,
    3: generate_text(3) + "\n" + FOOTER,
    4: generate_text(4, 3000),
    5: generate_text(4, 3000).replace("\n", " ") + " Again.",
    6: generate_text(6) + " " + TEST_ITEM,
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = [*SYNTHETIC_DOCS.items(), *LABELLED_DOCS]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, LABELS, [(1, TEST_ITEM)]
    )


def test_removes_injected_defects_and_resumes_on_rerun(spark, data, tmp_path):
    def run_and_decode() -> dict[int, str]:
        decoded_df = decode_pieces(run(spark, data, tmp_path), load_piece_model())
        return dict(collect_rows(decoded_df.select("doc_id", "text")))

    clean_docs = {n: text for n, text in LABELLED_DOCS if n % 2}
    expected = {
        2: SYNTHETIC_DOCS[2],
        3: generate_text(3),
        4: SYNTHETIC_DOCS[4],
        **clean_docs,
    }
    assert run_and_decode() == expected
    files = set(tmp_path.rglob("*"))
    assert run_and_decode() == expected and set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark, data, name):
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = dict(STAGES)[name](spark, docs_df, data)
    is_last = name == STAGES[-1][0]
    assert is_last or result_df.dtypes == docs_df.dtypes
    assert_columns_pass_through(
        result_df.filter("doc_id = 6"), "token_ids" if is_last else ""
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(run(spark, write_corpus(tmp_path))) == []
