"""Jobs that incrementally upsert new data into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.filesystem import Location
from orderloom.operators.deliveries import filter_new_lines, with_line_key
from orderloom.operators.features import latest_label_aggregates
from orderloom.operators.history import PAIR_KEY, identified, with_last_date
from orderloom.output import Output
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import union_with_label
from orderloom.sinks.batches import AppendTable, KeyedTable
from orderloom.sources.datasets import (
    LABEL_LINES,
    ORDER_LINES,
    ORDER_RECORDS,
    Locations,
)
from orderloom.sources.labels import STANDARD_LABEL_LAYOUT, LabelLayout, parse_labels
from orderloom.sources.orders import STANDARD_ORDER_LAYOUT, OrderLayout, parse_orders
from orderloom.sources.text_files import read_numbered_lines


def last_orders_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of last order dates per user and product. Merges keep the latest date."""
    schema = "user_no string, product_code string, last_date date"
    return KeyedTable(spark, folder, schema, merge={"last_date": F.max("last_date")})


def user_features_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of features per device. Merges keep the row with the highest ``line_id``."""
    schema = "device_no string, line_id bigint, features array<string>"
    return KeyedTable(spark, folder, schema, merge=latest_label_aggregates())


@frees_scratch
def last_orders_upsert(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: OrderLayout = STANDARD_ORDER_LAYOUT,
) -> DataFrame:
    """Upsert a new order export into the table of last order dates.

    The ``last_orders`` table is backfilled from the order history on the first run only. Returns
    the full table with each pair marked as inserted, updated or unchanged by this export.
    """
    writer = Output(spark, output)
    incoming = with_last_date(
        identified(parse_orders(ORDER_LINES.read(spark, data), layout))
    )
    table = last_orders_table(spark, writer.path("last_orders"))
    if table.next_batch() == 0:
        table.add(with_last_date(identified(ORDER_RECORDS.read(spark, data))))
    batch_id = table.next_batch()
    writer.report(batch=batch_id, n_export_pairs=table.add(incoming, batch_id))
    return _classify_changes(
        table.read_unmerged(before=batch_id), table.read_batch(batch_id)
    )


@frees_scratch
def user_features_upsert(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    layout: LabelLayout = STANDARD_LABEL_LAYOUT,
    n_batches: int = 2,
    line_offset: int = 0,
) -> DataFrame:
    """Upsert label lines into the table that holds the latest feature row per device.

    The lines are committed to ``user_features`` in ``n_batches`` consecutive ranges, so a large
    load becomes visible incrementally. The result depends only on ``line_id``, regardless of
    batching or redelivery. Text files have no ids, so their line numbers continue from earlier
    loads, and the ``delivered_lines`` table tracks ingested lines for deduplication. If each input
    table numbers its lines from 1, pass a higher ``line_offset`` for later ones. Returns the
    updated table.
    """
    if n_batches < 1:
        raise ConfigurationError("n_batches must be at least 1")
    writer = Output(spark, output)
    table = user_features_table(spark, writer.path("user_features"))

    def upsert_lines(lines: DataFrame) -> None:
        for batch_df in _split_by_line_id_range(lines, n_batches):
            offset_df = batch_df.withColumn("line_id", F.col("line_id") + line_offset)
            table.store(parse_labels(offset_df, layout), table.next_batch())

    if LABEL_LINES.is_text(spark, data):
        schema = "line_id bigint, file_name string, line_key bigint"
        delivered_table = AppendTable(spark, writer.path("delivered_lines"), schema)
        max_line_id = (
            delivered_table.read().agg(F.zeroifnull(F.max("line_id"))).first()[0]
        )
        raw_lines = read_numbered_lines(
            spark, LABEL_LINES.existing_location(spark, data)
        )
        new_lines = filter_new_lines(with_line_key(raw_lines), delivered_table)
        new_lines = materialize(
            new_lines.withColumn("line_id", F.col("line_id") + max_line_id)
        )
        # Record the lines last, so a retry after an earlier failure assigns them the same ids.
        upsert_lines(new_lines)
        delivered_table.add(new_lines)
    else:
        upsert_lines(LABEL_LINES.read(spark, data))
    table.expire()
    return table.read()


def _classify_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    is_stored = F.col("source") == "stored"
    pairs = (
        union_with_label("source", {"stored": stored, "incoming": incoming})
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("last_date").alias("last_date"),
            F.bool_or(is_stored).alias("was_stored"),
            F.max(F.when(is_stored, F.col("last_date"))).alias("stored_date"),
        )
    )
    change_kind = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("last_date").eqNullSafe(F.col("stored_date")), "unchanged")
        .otherwise("updated")
    )
    return pairs.select(*PAIR_KEY, "last_date", change_kind.alias("change_kind"))


def _split_by_line_id_range(lines: DataFrame, n_ranges: int) -> list[DataFrame]:
    """Split the lines into at most ``n_ranges`` equal-width ranges of ``line_id``."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if min_id is None:
        return []
    width = (max_id - min_id) // n_ranges + 1
    return [
        lines.filter(F.col("line_id").between(start, min(start + width - 1, max_id)))
        for start in range(min_id, max_id + 1, width)
    ]
