"""Run Structured Streaming queries and configure their triggers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.errors import ConfigurationError
from orderloom.output import Output
from orderloom.plans.scratch import materialize, temporary_scratch
from orderloom.sinks.batches import KeyedTable
from orderloom.sources.text_files import assign_line_ids

CHECKPOINT_FOLDER = "checkpoint"


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available files and stops, which suits scheduled jobs.
    With ``poll_seconds`` above 0 it polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    poll_seconds: int = 0


AVAILABLE_NOW = TriggerSettings()


def run_stream(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    output: Output,
    trigger: TriggerSettings,
    tables: Sequence[KeyedTable] = (),
    output_mode: str = "append",
) -> None:
    """Call ``on_batch`` with each micro-batch and its ID, blocking until the stream terminates.

    Plain-text lines are assigned a ``line_id`` first. After each batch, the ``tables`` expire
    the folders that this run has written and since compacted.
    """
    _validate_output_folder(output)
    merge_exprs = {"n_lines": F.sum("n_lines")}
    line_totals = KeyedTable(
        output.spark, output.path("line_totals"), "n_lines bigint", merge_exprs
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(output.spark):
            if "split_start" in batch_df.columns:
                batch_df = _assign_batch_line_ids(batch_df, batch_id, line_totals)
            on_batch(batch_df, batch_id)
        for table in (*tables, line_totals):
            table.expire()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if trigger.poll_seconds:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=output.path(CHECKPOINT_FOLDER))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_aggregation(
    totals_df: DataFrame, table: KeyedTable, output: Output, trigger: TriggerSettings
) -> None:
    """Run a stateful aggregation and upsert the totals updated by each micro-batch."""

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark only commits a batch's state once its rows are consumed, even on replay.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            table.store(updates_df, batch_id)

    run_stream(totals_df, upsert, output, trigger, [table], output_mode="update")


def _assign_batch_line_ids(
    batch_df: DataFrame, batch_id: int, line_totals: KeyedTable
) -> DataFrame:
    """Assign line IDs that continue from earlier batches. A replay yields the same IDs."""
    lines_per_file = dict(batch_df.groupBy("file_name").count().collect())
    n_lines = F.lit(sum(lines_per_file.values())).cast("bigint")
    line_totals.store(
        batch_df.sparkSession.range(1).select(n_lines.alias("n_lines")), batch_id
    )
    offset = sum(row.n_lines for row in line_totals.read(before=batch_id).collect())
    lines_df = assign_line_ids(batch_df, list(lines_per_file))
    return materialize(lines_df.withColumn("line_id", F.col("line_id") + offset))


def _validate_output_folder(output: Output) -> None:
    """Raise if the output folder contains data but no checkpoint.

    A new stream restarts batch IDs at 0, so existing tables would treat its batches as replays.
    """
    names = filesystem.list_names(output.spark, output.folder)
    if names and CHECKPOINT_FOLDER not in names:
        raise ConfigurationError(
            f"{output.folder} holds data, but no checkpoint to resume from"
        )
