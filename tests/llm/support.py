"""Edge-case documents and plain-Python reference implementations of the exact operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.support import make_arrow_table, make_df, collect_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
WHITESPACE = " \t\n\v\f\r"

# Names that the operators use for their own columns, and names that need quoting.
COLLIDING_COLUMN_NAMES = (
    *"row_key ROW_KEY _extra_1 _salt count rank start end length word words hash key".split(),
    *"fingerprint root leader dropped n_lines n_dropped found n_words n_hit hit_spans blob".split(),
    *"rules secrets pii terms digest score predicted kept block codes slot ids token_ids".split(),
    "a.b",
    "back`tick",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ke mi lo ru san ter vin dor pel ash ung".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else synthetic_word

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


# Synthetic test data: nulls, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "École ÉCOLE école İstanbul 😀  no-break line\x1csep\x00nul\x85 #*|<>"),
    (6, generate_text(6, 30_000)),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (8, generate_text(8)),
    (8, generate_text(80)),
    (9, generate_text(7).upper()),
    (None, generate_text(8)),
    (None, generate_text(10)),
    (None, None),
    (-5, generate_text(11) + "\n" + generate_text(11)),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, _to_document_rows(rows), SCHEMAS["documents"])


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each colliding name, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_columns_pass_through(result_df: DataFrame, overwritten: str = "") -> None:
    """Assert that all colliding columns are unchanged, except those named in ``overwritten``."""
    preserved = {
        name
        for name, value in zip(result_df.columns, result_df.first())
        if value == name
    }
    assert preserved == set(COLLIDING_COLUMN_NAMES) - set(overwritten.split())
    assert all(result_df.columns.count(name) == 1 for name in result_df.columns)


def write_corpus(folder: Path, docs=(), labels=(), benchmark=()) -> str:
    """Write (doc_id, text) pairs, labels and benchmark rows as Parquet and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for (name, schema), rows in zip(
        SCHEMAS.items(), (_to_document_rows(docs), labels, benchmark)
    ):
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a table into a dict keyed by ``doc_id``."""
    return dict(
        collect_rows(
            pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
        )
    )


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over a data folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).fetchall()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes: set[int], edges) -> set[frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(union := components[a] | components[b], union)
            )
    return set(components.values())


def near_groups(fingerprints: set[int], max_distance: int = 4) -> set[frozenset[int]]:
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_components(fingerprints, edges)


def plain_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _to_document_rows(rows: Sequence[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            "en" if doc_id else None,
            None,
            None if text is None else len(text),
        )
        for doc_id, text in rows
    ]
