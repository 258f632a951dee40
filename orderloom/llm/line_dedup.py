"""Cross-document line deduplication, for menus, footers, notices and quoted passages."""

from itertools import pairwise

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
from orderloom.llm.expressions import ascii_lower, let, text_or_empty
from orderloom.llm.line_runs import LINE_HASH_COLUMNS, LineHashIndex
from orderloom.plans.joins import with_shuffle_join_hint
from orderloom.plans.scratch import frees_scratch, materialize, scratch_folder

MIN_KEY_CHARS = 10
N_BATCHES = 4

_WHITE_SPACE = " \t\n\v\f\r"
_MAX_ID = 2**63 - 1


@document_operator
def dedup_lines(
    docs: DataFrame,
    runs: LineHashIndex | None = None,
    first_batch: int | None = None,
    n_batches: int = N_BATCHES,
    min_key_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    The dedup key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A
    key of at least ``min_key_chars`` characters is owned by the first document that contains it.
    The owner keeps every occurrence, and the line is removed from all other documents. Documents
    are added to the ``runs`` index in ``n_batches`` ascending ``doc_id`` ranges, so within a call
    the smallest id comes first. Pass a persistent index as ``runs`` to also deduplicate against
    earlier loads, and reuse the same ``first_batch`` to retry an interrupted call idempotently.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id``
    are treated as one document and are all retained. Rows with a null id are treated as one
    document that sorts last.
    """
    if n_batches < 1:
        raise ConfigurationError("n_batches must be at least 1")
    lines = _hash_lines(docs, min_key_chars)
    if runs:
        duplicates_df = _find_duplicate_lines(lines, runs, first_batch, n_batches)
    else:
        with scratch_folder(docs.sparkSession, "line-runs") as folder:
            duplicates_df = _find_duplicate_lines(
                lines, LineHashIndex(docs.sparkSession, folder), 0, n_batches
            )

    counted_df = join_on_row_key(docs, duplicates_df, "left").withColumns(
        {
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "n_dropped": F.zeroifnull(F.array_size("dropped")).cast("bigint"),
        }
    )
    return replace_text(
        counted_df, F.isnotnull("dropped"), let(_split_lines(), _join_retained_lines)
    ).drop("dropped")


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")


def _hash_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    """Return one row per line of at least ``min_key_chars`` characters, with its hash.

    The hash is 128 bits, so collisions are negligible even at a trillion lines.
    """
    lines = with_row_key(docs).select(
        ROW_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    keyed_df = lines.filter(F.length(trimmed) >= min_key_chars).withColumn(
        "key", ascii_lower(trimmed)
    )
    return keyed_df.select(
        ROW_KEY,
        "line_no",
        F.coalesce(F.col(ROW_KEY)["doc_id"], F.lit(_MAX_ID)).alias("owner"),
        *(F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS),
    )


@frees_scratch
def _find_duplicate_lines(
    hashed: DataFrame, runs: LineHashIndex, first_batch: int | None, n_batches: int
) -> DataFrame:
    """Index the lines, then materialize each row's line numbers that another document owns."""
    lines = materialize(hashed)
    start_batch = runs.next_batch() if first_batch is None else first_batch
    batches = range(start_batch, start_batch + n_batches)
    for batch, batch_filter in zip(batches, _build_id_range_filters(lines, n_batches)):
        runs.add(lines.filter(batch_filter), batch)

    # Including the owner in the join key avoids skew from very common lines.
    owners_df = with_shuffle_join_hint(runs.first_seen_in(batches))
    duplicates_df = lines.join(owners_df, [*LINE_HASH_COLUMNS, "owner"], "left_anti")
    return materialize(
        duplicates_df.groupBy(ROW_KEY).agg(F.collect_set("line_no").alias("dropped"))
    )


def _build_id_range_filters(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters for ascending, equal-width ``owner`` ranges. The last has no upper bound."""
    doc_id = F.col(ROW_KEY)["doc_id"]
    owner = F.col("owner")
    min_id, max_id = (
        bound or 0 for bound in lines.agg(F.min(doc_id), F.max(doc_id)).first()
    )
    starts = [
        min_id + (max_id - min_id + 1) * index // n_ranges for index in range(n_ranges)
    ]
    bounded_filters = [
        (owner >= start) & (owner < stop) for start, stop in pairwise(starts)
    ]
    return [*bounded_filters, owner >= starts[-1]]
