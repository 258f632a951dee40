"""Corpus table readers, and the row and column helpers shared by all operators."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.filesystem import Location
from orderloom.llm.kernels.batches import with_text_slicing
from orderloom.plans.joins import with_shuffle_join_hint
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.sizing import fits_broadcast, ensure_parallelism

# Composite key of document id and text hash. Identifies a row even if ids are null or duplicated.
ROW_KEY = "row_key"

_STANDARD_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def read_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data folder."""
    return spark.read.parquet(filesystem.join(str(folder), f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the ``documents`` table, repartitioning across cores if it is a single small file."""
    return ensure_parallelism(read_table(spark, folder, "documents"))


def document_operator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a document operator so its intermediate columns cannot collide with extra columns.

    Extra columns get temporary aliases during the call. Their names are then restored, unless a
    result column has the same name and replaces them. Scratch tables that the result does not read
    are dropped.
    """

    @frees_scratch
    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aliases = [
            name if name in _STANDARD_COLUMNS else f"_extra_{position}"
            for position, name in enumerate(docs.columns)
        ]
        original_names = {
            new: old
            for new, old in zip(aliases, docs.columns)
            if new not in _STANDARD_COLUMNS
        }
        result = operator(docs.toDF(*aliases), *args, **kwargs)
        reserved_names = {
            name.lower() for name in result.columns if name not in original_names
        }
        output_columns = (
            name
            for name in result.columns
            if original_names.get(name, "").lower() not in reserved_names
        )
        return result.select(
            *(
                F.col(name).alias(original_names.get(name, name))
                for name in output_columns
            )
        )

    return wrapper


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` column. Rows share a key only if they have the same id and text."""
    return docs.withColumn(
        ROW_KEY, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents with a materialized lookup table that has one row per ``ROW_KEY``.

    The lookup is broadcast if it passes the size check, which avoids shuffling the texts.
    Otherwise both sides come directly from a shuffle, so adaptive query execution can split the
    skewed partitions caused by heavily duplicated rows.
    """
    hinted_lookup = (
        F.broadcast(lookup)
        if fits_broadcast(lookup)
        else with_shuffle_join_hint(lookup)
    )
    return with_row_key(docs).join(hinted_lookup, ROW_KEY, how).drop(ROW_KEY)


def replace_text(docs: DataFrame, is_changed: Column, text: Column) -> DataFrame:
    """Replace ``text`` where ``is_changed`` is true, updating ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", F.when(is_changed, text).otherwise(F.col("text")))
    if "n_chars" not in docs.columns:
        return updated
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated.withColumn(
        "n_chars", F.when(is_changed, n_chars).otherwise(F.col("n_chars"))
    )


def apply_text_kernel(kernel: Callable, result_type: str, **kwargs) -> Column:
    """Apply a kernel to ``text`` as an Arrow UDF, a few MB at a time, treating null as empty."""
    return F.arrow_udf(with_text_slicing(partial(kernel, **kwargs)), result_type)(
        "text"
    )
