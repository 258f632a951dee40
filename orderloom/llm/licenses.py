"""License detection by hashing normalized text.

Normalization removes what the SPDX matching guidelines treat as insignificant: case, whitespace,
punctuation, comment markers, list markers, copyright lines and regional spellings. The result must
match a known license text exactly, so a license with a clause added, removed or negated is never
mistaken for the original. Each document is matched as a whole, by paragraph and by line, because
a license notice is usually embedded in other text.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.llm.corpus import (
    ROW_KEY,
    document_operator,
    join_on_row_key,
    with_row_key,
)
from orderloom.llm.expressions import let, cumulative_sum
from orderloom.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_CATEGORY_PATTERNS,
    list_known_license_texts,
)
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import materialize

# About 40 MB as a hash table. Larger catalogues use a salted shuffle join on the digest.
MAX_BROADCAST_LICENSE_TEXTS = 250_000

# Spelling variants that are equivalent in license text, applied as substring replacements.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "holder": "owner",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches optional comment markers followed by either a copyright statement (up to "all rights
# reserved") or a list marker.
_LINE_NOISE = (
    r"(?md)^[^\p{L}\p{N}\n]{0,80}?(?:"
    r"(?:copyright *+(?:\(c\)|©|[\d\[<])|©|\(c\) *+\d{4}).*?(?=all rights reserved|$)"
    r"|(?:\d{1,2}\.|(?:\d{1,2}|[a-z])\))[ \t])"
)
# Matches everything except letters, digits, ampersands and newlines.
_IGNORED_CHARS_PATTERN = r"[\P{LD}&&[^&\n]]+"
_BEFORE_BLANK_LINE = r"\n(?=[ \t\r]*\n)"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license catalogue with ``license_id`` and ``text`` columns."""
    license_ids, texts = zip(*list_known_license_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def read_license_folder(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a catalogue from files named ``<license_id>.txt``, as in the SPDX license list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    files_df = spark.read.text(str(folder), wholetext=True)
    return files_df.select(license_id, F.col("value").alias("text"))


@document_operator
def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    max_broadcast_wordings: int = MAX_BROADCAST_LICENSE_TEXTS,
) -> DataFrame:
    """Add ``license_matches``, sorted ``license_ids`` and the strictest ``terms`` to each document.

    ``catalogue`` has one ``license_id`` and ``text`` row per license text variant and defaults to
    the built-in catalogue. Each match has a zero-based ``first_line`` and ``last_line`` and a
    ``license_id``; matches nested in a larger match are included. "All rights reserved" appears in
    ``license_ids`` only if no other license matches. ``terms`` is a key of
    ``license_texts.LICENSE_CATEGORY_PATTERNS``.

    Documents with no match, including those with null or empty text, get empty arrays and null
    ``terms``. A license text shared by several ids matches all of them; catalogue rows with nulls
    are ignored. Each row is scanned independently on its full text, regardless of its id or any
    duplicates.
    """
    if catalogue is None:
        catalogue = load_builtin_licenses(docs.sparkSession)
    digest = _hash_normalized_lines(F.flatten(_normalize_paragraphs())).alias("digest")
    lookup_df = materialize(catalogue.select(digest, "license_id").distinct()).dropna()

    spans_df = with_row_key(docs).select(
        ROW_KEY, F.inline(let(_normalize_paragraphs(), _parts))
    )
    if lookup_df.count() <= max_broadcast_wordings:
        matched_df = spans_df.join(F.broadcast(lookup_df), "digest")
    else:
        matched_df = join_lookup(
            spans_df.filter(F.isnotnull("digest")), lookup_df, "digest"
        )
    matches = F.sort_array(
        F.collect_set(F.struct("first_line", "last_line", "license_id"))
    )
    doc_matches_df = materialize(
        matched_df.groupBy(ROW_KEY).agg(matches.alias("license_matches"))
    )

    ids = F.sort_array(F.array_distinct("license_matches.license_id"))
    effective_ids = F.when(
        F.size(ids) > 1, F.array_remove(ids, ALL_RIGHTS_RESERVED)
    ).otherwise(ids)
    strictest_rank = F.array_max(F.transform("license_ids", _strictness_rank))
    return (
        join_on_row_key(docs, doc_matches_df, "left")
        .withColumn("license_matches", F.coalesce("license_matches", F.array()))
        .withColumn("license_ids", effective_ids)
        .withColumn(
            "terms", F.get(F.lit(list(LICENSE_CATEGORY_PATTERNS)), strictest_rank)
        )
    )


def _normalize_paragraphs() -> Column:
    """Split the text into paragraphs, each an array of normalized lines. No lines are dropped."""

    def normalize_lines(paragraph: Column) -> Column:
        cleaned = F.regexp_replace(F.lower(paragraph), _LINE_NOISE, "")
        normalized = reduce(
            lambda text, spelling_pair: F.replace(text, *map(F.lit, spelling_pair)),
            EQUIVALENT_SPELLINGS.items(),
            F.regexp_replace(cleaned, _IGNORED_CHARS_PATTERN, ""),
        )
        return F.split(normalized, "\n")

    return F.transform(F.split("text", _BEFORE_BLANK_LINE), normalize_lines)


def _hash_normalized_lines(lines: Column) -> Column:
    """Return a 128-bit digest of the normalized lines, or null if they are all empty.

    "All rights reserved" is removed as part of the copyright line, unless it is the entire text.
    """

    def hash_text(text: Column) -> Column:
        body = F.when(text == _RIGHTS_RESERVED_TEXT, text).otherwise(
            F.replace(text, F.lit(_RIGHTS_RESERVED_TEXT))
        )
        return F.when(text != "", F.unhex(F.substring(F.sha2(body, 256), 1, 32)))

    return let(F.array_join(lines, ""), hash_text)


def _parts(paragraphs: Column) -> Column:
    """Return the line range and digest of the full text, each paragraph and each line."""

    def build_span(lines: Column, stop: Column) -> Column:
        bounds = (stop - F.size(lines)).alias("first_line"), (stop - 1).alias(
            "last_line"
        )
        return F.struct(*bounds, _hash_normalized_lines(lines).alias("digest"))

    lines = F.flatten(paragraphs)
    stops = cumulative_sum(F.transform(paragraphs, F.size))
    paragraph_spans = F.when(
        F.size(paragraphs) > 1, F.zip_with(paragraphs, stops, build_span)
    )
    return F.concat(
        F.array(build_span(lines, F.size(lines))),
        F.coalesce(paragraph_spans, F.array()),
        F.transform(
            lines, lambda line, line_no: build_span(F.array(line), line_no + 1)
        ),
    )


def _strictness_rank(license_id: Column) -> Column:
    patterns = list(LICENSE_CATEGORY_PATTERNS.values())
    ranks = (F.when(license_id.rlike(p), rank) for rank, p in enumerate(patterns) if p)
    return F.coalesce(*ranks, F.lit(patterns.index(None)))
