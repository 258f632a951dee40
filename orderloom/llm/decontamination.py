"""Detect and remove benchmark contamination in training documents, using only built-in functions.

The benchmark's word windows (n-grams) are broadcast as a set of 64-bit hashes, and every corpus
window is probed map-side. Only the matches are shuffled. They are verified against the window text,
so hash collisions cannot cause false positives.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.llm.corpus import (
    ROW_KEY,
    document_operator,
    join_on_row_key,
    with_row_key,
    replace_text,
)
from orderloom.llm.expressions import all_matches, ascii_lower, let, text_or_empty
from orderloom.plans.joins import join_lookup
from orderloom.plans.scratch import materialize
from orderloom.plans.shapes import with_column_no_pushdown

WINDOW_WORDS = 10

# Maximum hashes per broadcast, about 130 MB as a hash table. A larger benchmark is probed in
# several passes over the corpus, which is still far cheaper than shuffling the corpus's windows.
HASHES_PER_PASS = 2_000_000

# Matches a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java checks single characters with a lookup table but ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_WINDOWS_PER_CHUNK = 512


@document_operator
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hashes_per_pass: int = HASHES_PER_PASS,
) -> DataFrame:
    """Annotate documents with ``n_words``, ``n_hit``, ``hit_spans`` and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are compared after ASCII lowercasing.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Every document word inside an occurrence of a window counts as a hit. ``hit_spans`` are the
    maximal runs of hit words, as 0-based word indices with an exclusive ``end``.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    omitted from ``item_ids``; duplicate items are listed once. Each document row is evaluated on
    its own full text, regardless of its id or how often it is duplicated.
    """
    contaminated = _find_contaminated_rows(
        docs, benchmark, window_words, hashes_per_pass
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    annotated = join_on_row_key(
        docs.withColumn("n_words", n_words), contaminated, "left"
    ).fillna(0, "n_hit")
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")
    }
    return annotated.withColumns(array_columns)


@document_operator
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no hits."""
    contaminated = _find_contaminated_rows(
        docs, benchmark, window_words, HASHES_PER_PASS
    )
    return join_on_row_key(docs, contaminated.select(ROW_KEY), "left_anti")


@document_operator
def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each hit span from its first to last character, keeping all rows and other text."""
    contaminated = _find_contaminated_rows(
        docs, benchmark, window_words, HASHES_PER_PASS
    )
    annotated = join_on_row_key(docs, contaminated.select(ROW_KEY, "hit_spans"), "left")
    # Interleave separators and words, so that word i is token 2i + 1.
    words = all_matches(F.col("text"), WORD_PATTERN)
    tokens = F.flatten(
        F.zip_with(F.split("text", WORD_PATTERN), words, lambda a, b: F.array(a, b))
    )
    keep_starts = F.array_prepend(F.transform("hit_spans.end", lambda end: 2 * end), 0)
    keep_stops = F.transform("hit_spans.start", lambda start: 2 * start + 1)

    def remove_spans(all_tokens: Column) -> Column:
        def slice_tokens(start: Column, stop: Column) -> Column:
            return F.slice(
                all_tokens, start + 1, F.coalesce(stop, F.size(all_tokens)) - start
            )

        return F.array_join(
            F.flatten(F.zip_with(keep_starts, keep_stops, slice_tokens)), ""
        )

    return replace_text(
        annotated, F.isnotnull("hit_spans"), let(tokens, remove_spans)
    ).drop("hit_spans")


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, hashes_per_pass: int
) -> DataFrame:
    """Materialize ``n_hit``, ``hit_spans`` and ``item_ids`` for every row with a hit."""
    if window_words < 1:
        raise ConfigurationError("a window needs at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    n_windows, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    n_passes = max(1, math.ceil(n_windows / hashes_per_pass))
    hash_sets = (
        windows.filter(F.pmod("hash", F.lit(n_passes)) == n) for n in range(n_passes)
    )
    probes = (
        _find_candidate_windows(docs, hashes, sorted(lengths) or [window_words])
        for hashes in hash_sets
    )

    candidates = reduce(DataFrame.union, probes)
    hits = join_lookup(candidates, windows.drop("hash"), "window")
    hits_by_row = hits.groupBy(ROW_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    word_indices = F.transform(
        "hits", lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1)
    )
    hits_by_row = hits_by_row.withColumn(
        "hit_words", F.sort_array(F.array_distinct(F.flatten(word_indices)))
    )
    n_hit = F.size("hit_words").cast("bigint").alias("n_hit")
    spans = _collapse_to_ranges(F.col("hit_words")).alias("hit_spans")
    return materialize(hits_by_row.select(ROW_KEY, n_hit, spans, "item_ids"))


def _extract_words() -> Column:
    return all_matches(ascii_lower(text_or_empty()), WORD_PATTERN)


def _slice_window() -> Column:
    return F.slice("words", F.col("start") + 1, "length")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``length`` in words, ``hash`` and ``item_ids``."""
    return (
        with_column_no_pushdown(
            benchmark.select("item_id", "text"), "words", _extract_words()
        )
        .filter(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .withColumns(
            {
                "window": F.array_join(_slice_window(), " "),
                "hash": F.xxhash64(_slice_window()),
            }
        )
        .groupBy("window", "length", "hash")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, hash_set: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the ``start`` and text of each document window whose hash is in ``hash_set``."""

    # Overlapping chunks bound the row size regardless of document length.
    def split_into_chunks(words: Column) -> Column:
        chunk_size = _WINDOWS_PER_CHUNK + max(lengths) - 1
        offsets = F.sequence(F.lit(0), F.size(words), F.lit(_WINDOWS_PER_CHUNK))
        return F.transform(
            offsets, lambda offset: F.slice(words, offset + 1, chunk_size)
        )

    last_start = F.least(
        F.size("words") - F.col("length"), F.lit(_WINDOWS_PER_CHUNK - 1)
    )
    return (
        with_row_key(docs)
        .select(
            ROW_KEY,
            F.posexplode(let(_extract_words(), split_into_chunks)).alias(
                "stretch", "words"
            ),
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter(last_start >= 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("hash", F.xxhash64(_slice_window()))
        .join(F.broadcast(hash_set.select("hash")), "hash", "left_semi")
        .select(
            ROW_KEY,
            (F.col("stretch") * _WINDOWS_PER_CHUNK + F.col("start")).alias("start"),
            F.array_join(_slice_window(), " ").alias("window"),
        )
    )


def _collapse_to_ranges(indices: Column) -> Column:
    """Collapse sorted, distinct indices into ranges with a ``start`` and an exclusive ``end``."""
    run_starts = F.filter(
        indices, lambda n, i: ~F.get(indices, i - 1).eqNullSafe(n - 1)
    )
    run_ends = F.filter(indices, lambda n, i: ~F.get(indices, i + 1).eqNullSafe(n + 1))
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
