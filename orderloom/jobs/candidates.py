"""Jobs that expand candidate lists into the product vectors that a ranking model reads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import DataCheckError
from orderloom.filesystem import Location
from orderloom.functions.text import first_field, is_present
from orderloom.functions.vectors import VECTOR_SIZE
from orderloom.operators.expansion import (
    MISSING_VECTOR,
    USER_SORT_COLUMNS,
    expand_or_reject,
    expand_to_vector_values,
    select_expanded_lines,
    select_rejected_lines,
    sort_lines_by_user,
)
from orderloom.operators.history import distinct_pairs
from orderloom.operators.sampling import (
    DEFAULT_NUM_NEGATIVES,
    format_candidate_lines,
    sample_candidates,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import count_rows
from orderloom.plans.sizing import ensure_parallelism
from orderloom.sinks.files import REPETITIVE_TEXT_OPTIONS
from orderloom.sources.candidates import parse_candidate_lists
from orderloom.sources.datasets import (
    CANDIDATE_LINES,
    TEST_ROWS,
    TRAIN_ROWS,
    VECTOR_LINES,
    Locations,
)
from orderloom.sources.vectors import usable_vectors, get_raw_vectors


@frees_scratch
def candidate_vector_export(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Export the candidate lists sorted by user, with each product replaced by its vector.

    Vector elements are passed through as unparsed text. Writes ``sorted_candidates`` and
    ``expanded`` as text, and lists with a missing user or vector to the ``set_aside`` table. With
    ``strict``, a missing vector fails the job before anything is written.
    """
    lines = CANDIDATE_LINES.read(spark, data)
    vector_lines = VECTOR_LINES.read(spark, data)
    return publish_expansion(lines, vector_lines, Output(spark, output), strict)


@frees_scratch
def candidate_lists_build(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    n_sampled: int = DEFAULT_NUM_NEGATIVES,
    seed: int = 0,
) -> DataFrame:
    """Build a candidate list for each test pair from its product and sampled negatives.

    Negatives are products the user has not ordered, sampled uniformly from the codes in the vector
    file. Writes ``candidate_lines`` in the input format of candidate expansion. A list whose user
    or test product contains a comma or a line break cannot be serialized in that format; it is
    still returned, and shows up as a difference between the reported list and line counts.
    """
    writer = Output(spark, output)
    train = TRAIN_ROWS.read(spark, data)
    test = TEST_ROWS.read(spark, data)
    codes = VECTOR_LINES.read(spark, data).select(
        first_field("line").alias("product_code")
    )
    product_pool = codes.filter(is_present("product_code")).distinct()
    sampled = sample_candidates(
        distinct_pairs(test), train.unionByName(test), product_pool, n_sampled, seed
    )
    candidate_lists = materialize(sampled)

    writer.report(
        n_lists=candidate_lists,
        n_lines=writer.write_lines(
            "candidate_lines", format_candidate_lines(candidate_lists)
        ),
    )
    return candidate_lists.withColumn("n_candidates", F.size("candidates"))


@frees_scratch
def candidate_vectors_skip_missing(
    spark: SparkSession, data: Locations, *, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Expand each candidate list into one numeric array, skipping products without a vector."""
    candidate_lists = parse_candidate_lists(
        ensure_parallelism(CANDIDATE_LINES.read(spark, data))
    )
    return expand_to_vector_values(
        candidate_lists, usable_vectors(VECTOR_LINES.read(spark, data), vector_size)
    )


def publish_expansion(
    lines: DataFrame,
    vector_lines: DataFrame,
    writer: Output,
    strict: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Write ``sorted_candidates``, ``expanded`` and ``set_aside``; return the expanded lines.

    The outputs share one vector lookup, so the join and sort run only once when the vector table
    is large. With ``compressed``, the expanded lines are written as a single-column Parquet table
    instead of plain text.
    """
    write_expanded = (
        partial(writer.store, **REPETITIVE_TEXT_OPTIONS)
        if compressed
        else writer.write_lines
    )
    lines, raw_vectors = run_concurrently(
        writer.spark,
        lines=lambda: sort_lines_by_user(lines),
        texts=lambda: materialize(get_raw_vectors(vector_lines)),
    ).values()
    expansion = expand_or_reject(lines, raw_vectors, sorted_by=USER_SORT_COLUMNS)
    rejected = select_rejected_lines(expansion)
    expanded = select_expanded_lines(expansion)
    if strict and (
        invalid_row := rejected.filter(F.col("reason") == MISSING_VECTOR).first()
    ):
        raise DataCheckError(
            f"no vector for {invalid_row.missing_codes} in line {invalid_row.line_id}"
        )

    counts = run_concurrently(
        writer.spark,
        lines=lambda: writer.write_lines("sorted_candidates", lines.select("line")),
        expanded=lambda: write_expanded("expanded", expanded.select("expanded")),
        counts=lambda: count_rows(
            n_lines=lines, n_set_aside=writer.store("set_aside", rejected)
        ),
    )["counts"]
    writer.report(**counts, n_expanded=counts["n_lines"] - counts["n_set_aside"])
    return expanded
