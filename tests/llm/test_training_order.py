"""Tests that shards contain every token once, in a keyed shuffle order resumable at any slot."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.errors import DataCheckError
from orderloom.llm.kernels.sequences import Vocabulary, permute, tokenize
from orderloom.llm.queries import training_shards
from orderloom.llm.resources import RANK_FILE, get_tokenizer_path
from orderloom.llm.training_order import (
    iterate_sequences,
    read_slots,
    write_training_order,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_column_by_doc_id,
    with_colliding_columns,
)
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "a",
    "'s",
    "é",
    "7",
    "<|",
    "|>",
    "<| |>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(RANK_FILE).read_bytes())


@pytest.fixture(scope="module")
def tokens_of(vocabulary):
    encoding = vocabulary.encoding()
    end_id = vocabulary.end_id
    return lambda text: [*encoding.encode_ordinary(text), end_id]


def write(docs, output_dir, **options):
    return write_training_order(
        docs, output_dir, get_tokenizer_path(RANK_FILE), "key", 64, **options
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    return output_dir, sorted(
        write(docs, output_dir, sequences_per_shard=200, n_waves=2).collect()
    )


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 17, 256, 1000, 4097])
def test_permutation_assigns_each_slot_exactly_once(n):
    assert sorted(permute(np.arange(n), n, "key")) == list(range(n))


def test_permutation_is_deterministic_per_key_and_well_shuffled():
    indices = np.arange(10_000)
    slots, other_slots = (permute(indices, 10_000, key) for key in ("key", "other"))
    assert np.array_equal(permute(indices[77:99], 10_000, "key"), slots[77:99])
    for baseline in (indices, other_slots, np.roll(slots, 1)):
        assert abs(np.corrcoef(slots, baseline)[0, 1]) < 0.05
    assert permute(np.array([0, 10**15 - 1]), 10**15, "key").max() < 10**15


def test_encoding_deduplicated_words_matches_reference_encoder(vocabulary, tokens_of):
    tokenizer_args = vocabulary.encoding(), vocabulary.end_id, vocabulary.token_type

    @settings(deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map("".join)))
    def check(texts):
        tokens, _ = tokenize(pa.array(texts, pa.string()), *tokenizer_args)
        assert tokens.tolist() == [token for text in texts for token in tokens_of(text)]

    check()


def test_long_texts_without_spaces_match_reference_encoder(vocabulary, tokens_of):
    texts = ["天地玄黄，宇宙洪荒。" * 5000, "there\n" * 100_000, "the" * 10_000]
    tokenizer_args = vocabulary.encoding(), vocabulary.end_id, vocabulary.token_type
    tokens, _ = tokenize(pa.array(texts), *tokenizer_args)
    assert tokens.tolist() == [token for text in texts for token in tokens_of(text)]


def test_whitespace_run_exceeding_encoder_limit_round_trips(vocabulary):
    text = "é" + " " * 1_200_000 + "x"
    encoding = vocabulary.encoding()
    tokens, _ = tokenize(
        pa.array([text]), encoding, vocabulary.end_id, vocabulary.token_type
    )
    assert encoding.decode(tokens[:-1].tolist()) == text


def test_shards_contain_exact_tokens_of_edge_case_rows(written, tokens_of, vocabulary):
    output_dir, index = written
    records = list(iterate_sequences(output_dir))
    assert [row.slot for row in index] == list(range(len(records)))
    expected = [
        (token, doc_id)
        for doc_id, text in EDGE_CASE_ROWS
        if text
        for token in tokens_of(text)
    ]
    for row in sorted(index, key=lambda row: row.sequence):
        (tokens, doc_ids), expected = (
            zip(*expected[: row.n_tokens]),
            expected[row.n_tokens :],
        )
        assert records[row.slot].tolist() == [
            *tokens,
            *[vocabulary.end_id] * (64 - row.n_tokens),
        ]
        assert set(row.doc_ids) == set(doc_ids)
    assert expected == []


def test_index_offsets_and_checksums_match_records(written):
    output_dir, index = written
    for row in index[::37]:
        (path,) = output_dir.glob(f"shards/shard={row.shard}/part-*")
        assert zlib.crc32(path.read_bytes()[row.byte_offset :][:128]) == row.crc32


@pytest.mark.parametrize("first_slot", [200, 555, 10**6])
def test_local_and_spark_readers_resume_from_slot(spark, written, first_slot):
    output_dir, _ = written
    remaining = [record.tobytes() for record in iterate_sequences(output_dir)][
        first_slot:
    ]
    assert [
        record.tobytes() for record in iterate_sequences(output_dir, first_slot)
    ] == remaining
    assert sorted(collect_rows(read_slots(spark, output_dir, first_slot))) == [
        *enumerate(remaining, first_slot)
    ]


def test_truncated_shard_raises_and_empty_input_overwrites_it(spark, tmp_path):
    write(documents(spark, [(1, generate_text(1))]), tmp_path)
    (path,) = tmp_path.glob("shards/*/part-*")
    # Simulate corruption by dropping the first two bytes.
    path.write_bytes(path.read_bytes()[2:])
    with pytest.raises(DataCheckError):
        list(iterate_sequences(tmp_path))

    assert (
        collect_rows(write(documents(spark, []), tmp_path))
        == list(iterate_sequences(tmp_path))
        == []
    )
    assert not path.exists()


def test_query_covers_all_sample_documents(spark, small_data, tokens_of):
    texts = read_column_by_doc_id(small_data, "documents", "text")
    index = training_shards(spark, small_data).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(texts)
    assert sum(row.n_tokens for row in index) == sum(
        map(len, map(tokens_of, texts.values()))
    )
