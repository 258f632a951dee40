"""Streaming expansion of candidate lists into product vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.filesystem import Location
from orderloom.operators.expansion import (
    expand_to_vector_values,
    find_unexpandable_lines,
)
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.sizing import ensure_parallelism
from orderloom.sinks.batches import AppendTable
from orderloom.sources.candidates import parse_candidate_lists
from orderloom.sources.datasets import CANDIDATE_LINES, VECTOR_LINES, Locations
from orderloom.sources.vectors import usable_vectors
from orderloom.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream


def expanded_lists_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of expanded lists, each stored as its concatenated product vectors."""
    return AppendTable(
        spark, path, "line_id bigint, user_no string, vector_values array<double>"
    )


def rejected_lines_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of lines that could not be expanded, with the rejection reason."""
    schema = "line_id bigint, reason string, missing_codes array<string>, line string"
    return AppendTable(spark, path, schema)


@frees_scratch
def stream_candidate_vectors(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW
) -> DataFrame:
    """Expand incoming candidate lists into numeric vectors and append them to ``expanded``.

    Lists with no user, or with any product lacking a valid vector, go to the ``set_aside``
    dead-letter table. The vector file is read once, when the stream starts.
    """
    writer = Output(spark, output)
    expanded_table = expanded_lists_table(spark, writer.path("expanded"))
    rejected_table = rejected_lines_table(spark, writer.path("set_aside"))
    vectors = materialize(usable_vectors(VECTOR_LINES.read(spark, data)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = ensure_parallelism(batch_df)
        expanded_df = expand_to_vector_values(
            parse_candidate_lists(lines), vectors
        ).filter(F.col("n_skipped") == 0)
        rejected_df = find_unexpandable_lines(lines, vectors)
        run_concurrently(
            spark,
            expanded=lambda: expanded_table.store(expanded_df, batch_id),
            set_aside=lambda: rejected_table.store(rejected_df, batch_id),
        )

    run_stream(
        CANDIDATE_LINES.stream(spark, data, pace.files_per_batch),
        process_batch,
        writer,
        pace,
    )
    return expanded_table.read()
