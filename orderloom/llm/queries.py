"""Queries that run each operator on the full tables of a data directory.

The directory contains ``documents.parquet`` and, for queries that need them, ``labels.parquet`` and
``benchmark.parquet``. Long outputs are returned as digests so that runs are cheap to compare.
"""

import logging
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.llm.corpus import read_documents, read_table
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.expressions import text_or_empty
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.piece_coding import decode_pieces, encode_pieces
from orderloom.llm.pseudonyms import pseudonymize
from orderloom.llm.quality_classifier import score_documents
from orderloom.llm.quality_rules import apply_quality_rules, fit_language_profiles
from orderloom.llm.resources import (
    RANK_FILE,
    is_held_out,
    load_piece_model,
    train_quality_model,
    get_tokenizer_path,
)
from orderloom.llm.secrets import scan_secrets, secret_ledger_table
from orderloom.llm.simhash import simhash_components
from orderloom.llm.training_order import SEQUENCE_LENGTH, write_training_order
from orderloom.output import Output

PSEUDONYM_KEY_SETTING = "spark.orderloom.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"

BASE_SECRET_KINDS = ("assign", "access", "hex")

# Equivalent DuckDB SQL for two of the queries, over the same tables.
BENCHMARK_OVERLAP_SQL = (
    files(__package__) / "sql" / "benchmark_overlap.sql"
).read_text("utf-8")
REPEATED_LINES_SQL = (files(__package__) / "sql" / "repeated_lines.sql").read_text(
    "utf-8"
)

logger = logging.getLogger(__name__)


def near_duplicate_groups(spark: SparkSession, data: Location) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    components = simhash_components(read_documents(spark, data))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_shards(
    spark: SparkSession,
    data: Location,
    output: Location | None = None,
    *,
    rank_file: str | None = None,
    key: str = "epoch 1",
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise all documents into binary shards in a shuffled training order.

    Writes ``shards`` and ``index``, and returns the index, which has one row per sequence.
    """
    docs = read_table(spark, data, "documents")
    output_dir = Output(spark, output).folder
    rank_path = rank_file or get_tokenizer_path(RANK_FILE)
    return write_training_order(docs, output_dir, rank_path, key, sequence_length)


def quality_by_divergence(spark: SparkSession, data: Location) -> DataFrame:
    """Evaluate each document by count-based rules and distance to the corpus language profiles."""
    docs = read_documents(spark, data)
    evaluated = apply_quality_rules(docs, fit_language_profiles(docs))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    distance_cols = "nearest_lang", "char_distance", "word_distance"
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )


def piece_round_trip(
    spark: SparkSession, data: Location, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = load_piece_model(model_file)
    digest = F.xxhash64("text")
    docs = read_documents(spark, data).select("doc_id", "text", digest.alias("digest"))
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        "token_ids",
        F.zeroifnull(F.array_size("token_ids")).cast("bigint").alias("n_tokens"),
        (F.col("digest") == digest).alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data: Location) -> DataFrame:
    """Score each document with a classifier trained without the held-out 20% of the labels."""
    scored = score_documents(
        read_documents(spark, data), train_quality_model(spark, data)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data: Location) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    overlap = find_contamination(
        read_documents(spark, data), read_table(spark, data, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_bigint("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(
    spark: SparkSession, data: Location, output: Location | None = None
) -> DataFrame:
    """List the credentials found in each document, formatted as kind:start:end.

    The ``ledger`` is persisted in the output directory, so later runs there scan incrementally.
    """

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    ledger = secret_ledger_table(spark, Output(spark, output).path("ledger"))
    return scan_secrets(
        read_documents(spark, data).select("doc_id", "text"), ledger
    ).select(
        "doc_id",
        *(
            _size_as_bigint(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, data: Location) -> DataFrame:
    """List the licences detected in each document and their most restrictive terms."""
    findings = scan_licenses(read_documents(spark, data))
    return findings.select("doc_id", "license_ids", "terms", "license_matches")


def pseudonymized_documents(spark: SparkSession, data: Location) -> DataFrame:
    """Replace personal numbers, dates and email addresses with format-preserving pseudonyms.

    The key is read from ``spark.orderloom.pseudonym.secret``. If unset, a publicly known demo key
    is used. That key is for testing only, since anyone can reverse its pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set; anybody can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized = pseudonymize(read_documents(spark, data), key or DEMO_PSEUDONYM_KEY)
    return pseudonymized.select(
        "doc_id", "text", _size_as_bigint("pii").alias("n_pii"), "pii"
    )


def repeated_lines(spark: SparkSession, data: Location) -> DataFrame:
    """Count each document's lines dropped as duplicates of an earlier one, and hash the rest."""
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return dedup_lines(read_documents(spark, data)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def _size_as_bigint(elements: Column | str) -> Column:
    return F.size(elements).cast("bigint")
