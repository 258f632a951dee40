"""Tests that lattice tokenization matches SentencePiece and decodes to the original text."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.lattice import segment_words
from orderloom.llm.piece_coding import decode_pieces, encode_pieces
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.queries import piece_round_trip
from orderloom.llm.resources import load_piece_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    read_column_by_doc_id,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def segmented(spark, words, model) -> dict[str, list[int]]:
    result_df = segment_words(
        make_df(spark, [(word,) for word in words], "word string"), model, 8
    )
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    return dict(collect_rows(result_df))


def all_segmentations(word: str, piece_ids: dict[str, int]) -> list[list[int]]:
    prefix_lengths = [n for n in range(1, len(word) + 1) if word[:n] in piece_ids]
    paths = [
        [piece_ids[word[:n]], *rest]
        for n in prefix_lengths
        for rest in all_segmentations(word[n:], piece_ids)
    ]
    return paths if word else [[]]


def test_bpe_segmentation_matches_sentencepiece_including_ties(spark, model, encoder):
    rng = random.Random(0)
    pieces = list(model.piece_ids)
    texts = ["".join(rng.choices(pieces, k=3)) for _ in range(4000)]
    texts += [
        "".join(rng.choices("ab -=*\r\n😀𒀀", k=rng.randint(1, 20))) for _ in range(2000)
    ]
    texts += [character * n + "x" for character in " a.-=" for n in range(1, 50)]
    expected = {f" {text}": encoder.encode(text) for text in texts}
    assert segmented(spark, expected, model) == expected


def test_unigram_model_returns_most_likely_segmentation(spark, model, encoder):
    unigram = PieceModel(model.serialized + UNIGRAM_MODEL_TYPE_BYTES)
    assert model.is_bpe and not unigram.is_bpe

    def score(ids: list[int]) -> float:
        return sum(map(encoder.get_score, ids))

    ids_by_word = segmented(
        spark, [" segmentation", "thereafter", " Straße", "aaaaaaa", "a𒀀"], unigram
    )
    assert ids_by_word.pop("a𒀀") == encoder.piece_to_id(
        ["a", "<0xF0>", "<0x92>", "<0x80>", "<0x80>"]
    )
    for word, ids in ids_by_word.items():
        paths = all_segmentations(word, unigram.piece_ids)
        assert ids in paths and score(ids) == max(map(score, paths))


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, small_data, encoder
):
    texts = read_column_by_doc_id(small_data, "documents", "text")
    expected = zip(texts, encoder.encode(list(texts.values())))
    actual = sorted(collect_rows(piece_round_trip(spark, small_data)))
    assert actual == sorted((doc_id, ids, len(ids), True) for doc_id, ids in expected)


@pytest.mark.parametrize("n_frequent_words", [0, 50])
def test_handles_edge_case_rows(spark, model, encoder, n_frequent_words):
    rows = [*EDGE_CASE_ROWS, (20, "  <s> a▁b  ")]
    encoded_df = encode_pieces(
        with_colliding_columns(documents(spark, rows)), model, n_frequent_words
    )
    assert "Exchange hashpartitioning(block" not in get_physical_plan(encoded_df)
    expected = [
        (doc_id, None if text is None else encoder.encode(text))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(encoded_df.select("doc_id", "token_ids")), expected)
    assert_columns_pass_through(encoded_df, "token_ids")


def test_long_words_and_edge_case_texts_round_trip(spark, model):
    rows = [*EDGE_CASE_ROWS[:5], (20, "abc" * 20_000), (21, " " * 2000 + "x")]
    decoded_df = decode_pieces(encode_pieces(documents(spark, rows), model), model)
    assert_same_rows(collect_rows(decoded_df.select("doc_id", "text")), rows)


@pytest.mark.parametrize("max_word_chars", [5, 512])
def test_long_words_match_sentencepiece(spark, model, encoder, max_word_chars):
    rng = random.Random(0)
    texts = [
        "the" * 2000,
        "x" + " " * 2001 + "y",
        "=" * 1537,
        "ст" * 700 + "𒀀" + "ré" * 700,
    ]
    texts += ["".join(rng.choices("eatinors", k=3000)) for _ in range(5)]
    docs_df = documents(spark, list(enumerate(texts)))
    encoded_df = encode_pieces(docs_df, model, max_word_chars=max_word_chars)
    expected = list(enumerate(encoder.encode(texts)))
    assert sorted(collect_rows(encoded_df.select("doc_id", "token_ids"))) == expected


def test_decodes_special_and_invalid_token_ids(spark, model, encoder):
    word_id, lone_byte_id = encoder.piece_to_id(["▁the", "<0xC3>"])
    cases = [([1, word_id, 2], "the"), ([word_id, lone_byte_id], "the�")]
    cases += [([word_id, unknown_id], "the ⁇ ") for unknown_id in (0, -1, 10**6, None)]
    ids = F.array(*(F.lit(ids).cast("array<int>") for ids, _ in cases))
    tokens_df = spark.range(1).select(F.explode(ids).alias("token_ids"))
    assert collect_rows(decode_pieces(tokens_df, model)) == cases


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_rows(decode_pieces(encode_pieces(documents(spark, []), model), model))
        == []
    )
