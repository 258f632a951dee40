"""Integer encoding of the train and test sets, using dictionaries that persist across runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import DataCheckError
from orderloom.filesystem import Location
from orderloom.functions.text import empty_to_null
from orderloom.operators.history import ORDER_COLUMNS, PAIR_KEY, identified
from orderloom.operators.users import split_by_side
from orderloom.output import Output
from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import rank_globally
from orderloom.plans.scratch import frees_scratch, materialize
from orderloom.plans.shapes import diff_rows, union_with_label
from orderloom.sinks.batches import AppendTable
from orderloom.sources.datasets import TEST_ROWS, TRAIN_ROWS, Locations

INDEX_COLUMN_BY_KEY = {"user_no": "user_index", "product_code": "product_index"}


def dictionary_table(spark: SparkSession, folder: str, key: str) -> AppendTable:
    """Return the table that maps each ``user_no`` or ``product_code`` to its integer index."""
    return AppendTable(
        spark, folder, f"{key} string, {INDEX_COLUMN_BY_KEY[key]} bigint"
    )


@frees_scratch
def indexed_split_build(
    spark: SparkSession, data: Locations, output: Location | None = None
) -> DataFrame:
    """Assign zero-based indices to users and products, and write the encoded train and test sets.

    New values are appended to the ``user_index`` and ``product_index`` tables, first from the train
    set and then from the test set. Indices are stable across runs. Writes ``train`` and ``test`` as
    user index,product index,date, and verifies that they decode back to the input rows.
    Rows without a user or a product are dropped.
    """
    writer = Output(spark, output)
    train = identified(TRAIN_ROWS.read(spark, data))
    test = identified(TEST_ROWS.read(spark, data))

    def extend_dictionary(key: str) -> DataFrame:
        table = dictionary_table(spark, writer.path(INDEX_COLUMN_BY_KEY[key]), key)
        n_indexed = table.read().count()
        for df in (train, test):
            new_keys = df.select(key).distinct().join(table.read(), key, "left_anti")
            new_index = (F.col("place") + n_indexed - 1).alias(INDEX_COLUMN_BY_KEY[key])
            n_indexed += table.add(
                rank_globally(new_keys, [key], "place").select(key, new_index)
            )
        return table.read()

    dictionaries = run_concurrently(
        spark, **{key: partial(extend_dictionary, key) for key in INDEX_COLUMN_BY_KEY}
    )
    indexed = input_rows = union_with_label("side", {"train": train, "test": test})
    for key, dictionary in dictionaries.items():
        indexed = join_lookup(indexed, dictionary, key)
    indexed = materialize(indexed)

    written = writer.write_all_csv(
        split_by_side(
            indexed.select("side", *INDEX_COLUMN_BY_KEY.values(), "order_date")
        )
    )
    decoded = union_with_label("side", written)
    for key, index_column in INDEX_COLUMN_BY_KEY.items():
        typed = decoded.withColumn(index_column, F.col(index_column).cast("bigint"))
        decoded = join_lookup(typed, dictionaries[key], index_column, "left")
    expected = input_rows.select(
        "side", *PAIR_KEY, empty_to_null("order_date").alias("order_date")
    )
    if n_mismatches := diff_rows(
        expected, decoded.select("side", *ORDER_COLUMNS)
    ).count():
        raise DataCheckError(
            f"{n_mismatches} distinct rows in {writer.folder} do not decode to the input"
        )
    writer.report(
        n_users=dictionaries["user_no"],
        n_products=dictionaries["product_code"],
        **written,
    )
    return indexed
