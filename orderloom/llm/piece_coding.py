"""Corpus-scale SentencePiece encoding and decoding.

Each distinct word is segmented once, using the relational lattice in ``lattice.py``. This module
maps the resulting token ids back to each occurrence without a word-level shuffle of the corpus:

* A fixed number of frequent words is segmented first and shipped to every task. This covers most
  occurrences and removes all hot keys from the join. The words are chosen from a sample, which
  affects only the code path a word takes, never its token ids.
* Texts are stored as word codes, bucketed by block. Only the rare words are joined to their
  segmentations and shuffled back to their blocks; the blocks themselves are not shuffled again.
"""

import base64
import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.corpus import document_operator
from orderloom.llm.expressions import array_literal, let
from orderloom.llm.kernels.batches import release_freed_memory
from orderloom.llm.kernels.word_codes import (
    ENCODED_COLUMNS,
    PreTokenizer,
    code_words,
    count_words,
    expand_codes,
)
from orderloom.llm.lattice import segment_words
from orderloom.llm.piece_model import PieceModel
from orderloom.plans.scratch import ScratchTable, materialize, without_leftover_shuffles
from orderloom.plans.sizing import estimate_size_bytes, get_shuffle_partitions
from orderloom.sinks.buckets import BucketSpec

N_FREQUENT_WORDS = 400_000
MAX_WORD_CHARS = 512

_SAMPLE_BYTES = 128 * 1024 * 1024
_MAX_FREQUENT_WORD_CHARS = 32

# A lattice task aggregates about two edges per character. Once the cap on tasks per shuffle
# partition is reached, tasks may spill. This is rare, as distinct words grow sublinearly.
_CHARS_PER_LATTICE_TASK = 500_000
_MAX_LATTICE_TASKS_PER_PARTITION = 8


@document_operator
def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    n_frequent_words: int = N_FREQUENT_WORDS,
    max_word_chars: int = MAX_WORD_CHARS,
) -> DataFrame:
    """Tokenize the documents, replacing ``text`` with ``token_ids`` (no BOS or EOS tokens).

    The ids match those of the model's native encoder. A span of more than ``max_word_chars``
    characters in which every adjacent pair could belong to one piece is split into chunks of about
    that length before segmentation. The split points are piece boundaries reported by the model,
    so chunking does not change the ids.

    Null text yields null and empty text yields an empty array. Each row is encoded independently
    from its full text, regardless of its id or any duplicates.
    """
    pre_tokenizer = PreTokenizer(model.serialized, model.piece_ids, max_word_chars)
    with without_leftover_shuffles(docs.sparkSession):
        frequent_words, frequent_ids = _collect_frequent_words(
            docs, model, pre_tokenizer, n_frequent_words
        )
    release_freed_memory()
    passthrough_schema = docs.drop("text").schema

    encode_batches = partial(
        code_words, cutter=pre_tokenizer, frequent_words=frequent_words
    )
    bucket_spec = BucketSpec(("block",), get_shuffle_partitions(docs.sparkSession))
    encoded_df = docs.mapInArrow(
        encode_batches, _extend_schema(passthrough_schema, ENCODED_COLUMNS)
    )
    blocks_df = ScratchTable(encoded_df, bucket_spec, compression="zstd").rows

    rare_df = blocks_df.select(
        "block", "first_slot", F.posexplode("rare_words").alias("place", "word")
    )
    rare_ids_df = rare_df.join(
        _segment_in_parallel(rare_df, model).hint("shuffle_hash"), "word"
    ).select(
        F.col("block").alias("home"),
        (F.col("first_slot") + F.col("place")).alias("slot"),
        "ids",
    )
    cogrouped = (
        blocks_df.drop("rare_words")
        .groupBy("block")
        .cogroup(rare_ids_df.groupBy("home"))
    )
    return cogrouped.applyInArrow(
        lambda block, rare_ids: expand_codes(block, rare_ids, frequent_ids),
        _extend_schema(passthrough_schema, "token_ids array<int>"),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    This inverts ``encode_pieces`` up to the model's normalization, which always treats U+2581 as a
    space. A null array decodes to null and control ids decode to the empty string. Null and
    out-of-vocabulary ids decode to the model's unknown-token text, and invalid UTF-8 bytes decode
    to U+FFFD.
    """
    base64_surfaces = [base64.b64encode(surface).decode() for surface in model.surfaces]
    surfaces = array_literal(base64_surfaces, "binary").cast("array<string>")
    pieces = F.transform("token_ids", lambda token_id: F.get(surfaces, token_id))
    text = F.make_valid_utf8(
        F.array_join(pieces, "", model.surfaces[model.unknown_id].decode())
    )
    if model.adds_space:
        text = let(
            text,
            lambda decoded: F.substr(decoded, decoded.startswith(" ").cast("int") + 1),
        )
    return df.withColumn("text", text)


def _collect_frequent_words(
    docs: DataFrame, model: PieceModel, cutter: PreTokenizer, max_words: int
) -> tuple[pa.Array, pa.ListArray]:
    """Return up to ``max_words`` short words, most frequent first, and their token ids."""
    fraction = min(1.0, _SAMPLE_BYTES / max(1, estimate_size_bytes(docs)))
    counts_df = materialize(
        docs.select("text")
        .sample(fraction=fraction, seed=0)
        .mapInArrow(partial(count_words, cutter=cutter), "word string, n bigint")
        .filter(F.length("word") <= _MAX_FREQUENT_WORD_CHARS)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 1)
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
    )
    segmented_df = counts_df.join(
        _segment_in_parallel(counts_df, model).hint("shuffle_hash"), "word"
    )
    table = segmented_df.toArrow()
    order = pc.sort_indices(table, [("n", "descending")])
    return table["word"].combine_chunks().take(order), table[
        "ids"
    ].combine_chunks().take(order)


def _segment_in_parallel(words_df: DataFrame, model: PieceModel) -> DataFrame:
    spark = words_df.sparkSession
    n_chars = words_df.agg(F.zeroifnull(F.sum(F.length("word")))).first()[0]
    max_tasks = _MAX_LATTICE_TASKS_PER_PARTITION * get_shuffle_partitions(spark)
    n_tasks = min(math.ceil(n_chars / _CHARS_PER_LATTICE_TASK), max_tasks)
    return segment_words(
        words_df, model, max(n_tasks, spark.sparkContext.defaultParallelism)
    )


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns_ddl)]).toNullable()
