"""A restartable pipeline of the main data preparation stages.

Each stage writes its own Parquet directory. The success marker that Spark adds after a completed
write is the only state: a restart skips stages that have the marker and reruns all others.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import filesystem
from orderloom.errors import ConfigurationError, MissingInputError
from orderloom.filesystem import Location
from orderloom.operators.expansion import expand_or_reject, select_expanded_lines
from orderloom.operators.history import get_latest_catalog_products
from orderloom.operators.users import active_users, distinct_users, filter_by_users
from orderloom.output import Output
from orderloom.plans.scratch import frees_scratch
from orderloom.plans.shapes import union_with_label, summarize
from orderloom.plans.sizing import materialize_if_large, ensure_parallelism
from orderloom.sources.catalog import listed_codes
from orderloom.sources.datasets import (
    CANDIDATE_LINES,
    CATALOG_LINES,
    LABEL_LINES,
    ORDER_LINES,
    TEST_ROWS,
    TRAIN_ROWS,
    VECTOR_LINES,
    Dataset,
    Locations,
)
from orderloom.sources.labels import parse_labels
from orderloom.sources.orders import count_by_product_field, parse_orders
from orderloom.sources.vectors import get_raw_vectors

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``build`` receives the ``inputs``, then the ``upstream`` stage outputs."""

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[Dataset, ...]
    upstream: tuple[str, ...] = ()


def _build_last_products(order_lines: DataFrame, codes: DataFrame) -> DataFrame:
    return get_latest_catalog_products(parse_orders(order_lines), codes)


def _build_active_train(train: DataFrame) -> DataFrame:
    return filter_by_users(train, materialize_if_large(active_users(train)))


def _build_aligned_train(train: DataFrame, test: DataFrame) -> DataFrame:
    return filter_by_users(train, distinct_users(test))


def _build_expanded_candidates(
    candidate_lines: DataFrame, vector_lines: DataFrame
) -> DataFrame:
    lines = ensure_parallelism(candidate_lines)
    return select_expanded_lines(expand_or_reject(lines, get_raw_vectors(vector_lines)))


STAGES = (
    Stage("product_counts", count_by_product_field, (ORDER_LINES,)),
    Stage("catalog_codes", listed_codes, (CATALOG_LINES,)),
    Stage(
        "last_products",
        _build_last_products,
        (ORDER_LINES,),
        upstream=("catalog_codes",),
    ),
    Stage("user_features", parse_labels, (LABEL_LINES,)),
    Stage("active_train", _build_active_train, (TRAIN_ROWS,)),
    Stage("aligned_train", _build_aligned_train, (TRAIN_ROWS, TEST_ROWS)),
    Stage(
        "expanded_candidates",
        _build_expanded_candidates,
        (CANDIDATE_LINES, VECTOR_LINES),
    ),
)


@frees_scratch
def run_stages(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    only: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the pending preparation stages: all, those up to ``stop_after``, or ``only`` one.

    Nothing is written unless every input of those stages exists. Returns the output row count of
    each selected stage.
    """
    writer = Output(spark, output)
    selected = _select_stages(only, stop_after)
    pending = [stage for stage in selected if not _is_finished(stage.name, writer)]
    _check_upstream(pending, writer)
    input_dfs = {
        dataset: dataset.read(spark, data)
        for stage in pending
        for dataset in stage.inputs
    }
    for stage in pending:
        inputs = [input_dfs[dataset] for dataset in stage.inputs]
        upstream = [spark.read.parquet(writer.path(name)) for name in stage.upstream]
        writer.store(stage.name, stage.build(*inputs, *upstream))
        logger.info("stage %s is finished", stage.name)
    return _count_stored_rows([stage.name for stage in selected], writer)


@frees_scratch
def full_run_with_restart(
    spark: SparkSession,
    data: Locations,
    output: Location | None = None,
    *,
    stop_after: str = "last_products",
) -> DataFrame:
    """Simulate a restart: run the stages up to ``stop_after``, then resume and run the rest."""
    folder = Output(spark, output).folder
    run_stages(spark, data, folder, stop_after=stop_after)
    return run_stages(spark, data, folder)


def _select_stages(only: str | None, stop_after: str | None) -> list[Stage]:
    names = [stage.name for stage in STAGES]
    if only and stop_after:
        raise ConfigurationError("name either the only stage or the last one, not both")
    target_stage = only or stop_after or names[-1]
    if target_stage not in names:
        raise ConfigurationError(
            f"unknown stage {target_stage!r}; the stages are {', '.join(names)}"
        )
    index = names.index(target_stage)
    return list(STAGES[index if only else 0 : index + 1])


def _is_finished(name: str, writer: Output) -> bool:
    return filesystem.is_complete(writer.spark, writer.path(name))


def _check_upstream(pending: list[Stage], writer: Output) -> None:
    upstream = {name for stage in pending for name in stage.upstream}
    for name in upstream - {stage.name for stage in pending}:
        if not _is_finished(name, writer):
            raise MissingInputError(f"stage {name} has to finish first")


def _count_stored_rows(names: list[str], writer: Output) -> DataFrame:
    stage_outputs = {
        name: writer.spark.read.schema(StructType()).parquet(writer.path(name))
        for name in names
    }
    aggregates = {
        name: {"n_rows": F.count_if(F.col("stage") == name)} for name in names
    }
    return summarize(union_with_label("stage", stage_outputs), "stage", aggregates)
