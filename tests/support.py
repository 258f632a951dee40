"""Shared test helpers."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.concurrency import run_concurrently
from orderloom.plans.sizing import HOT_KEY_ROWS_SETTING
from orderloom.registry import Job, get_reference_sql
from orderloom.sources.datasets import ALL_DATASETS

# Force the large-data query plans: disable broadcast joins and salt hot keys.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 5}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    columns = [column.split() for column in schema.split(",")]
    arrays = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(columns)
    }
    return pa.table(arrays)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_line_ids(lines: Iterable[str]) -> list[tuple[int, str]]:
    """Pair each line with a 1-based ``line_id``."""
    return list(enumerate(lines, 1))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to a data directory; all other datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for dataset in ALL_DATASETS:
        table = make_arrow_table(tables.get(dataset.name, []), dataset.schema)
        pq.write_table(table, dataset.locate(str(data_dir)))
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    return [tuple(row.values()) for row in result.to_pylist()]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the datasets in a data directory."""
    with duckdb.connect() as connection:
        for dataset in ALL_DATASETS:
            connection.register(dataset.name, pq.read_table(dataset.locate(data_dir)))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_exact_sort_key)
    expected = sorted(expected, key=_exact_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the job's reference SQL."""
    expected = run_duckdb_query(data_dir, get_reference_sql(job))
    assert [(name, ARROW_TYPES[dtype]) for name, dtype in result_df.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(collect_rows(result_df), collect_rows(expected))


def run_checks_concurrently(
    spark: SparkSession, check: Callable[[str], None], names: Iterable[str]
) -> dict[str, Exception | None]:
    """Run a check for each name and map the name to the exception raised, or ``None``.

    A job on a tiny input uses only one core, so the checks run concurrently.
    """

    def run_check(name: str) -> Exception | None:
        try:
            check(name)
        except Exception as exc:
            return exc
        return None

    return run_concurrently(spark, **{name: partial(run_check, name) for name in names})


def read_text_lines(output_dir: Path) -> list[str]:
    """Read all lines from a text output directory, in part file name order."""
    text = "".join(
        part.read_text("utf-8") for part in sorted(output_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


def report(output_dir: Path) -> dict:
    """Load the metrics from a job's ``report.json``."""
    return json.loads((output_dir / "report.json").read_text("utf-8"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the Spark jobs run in the block; populated only on exit.

    ``read`` and ``shuffled`` are row counts, and ``bytes`` is shuffle write plus output bytes.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "counted work")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(bytes=stage.shuffleWriteBytes() + stage.outputBytes())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _exact_sort_key(value: object) -> str:
    if isinstance(value, (tuple, list)):
        return f"[{','.join(map(_exact_sort_key, value))}]"
    return "" if isinstance(value, float) else repr(value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
