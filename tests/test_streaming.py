"""Tests that streaming jobs match batch results regardless of arrival order, batching or restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.errors import ConfigurationError
from orderloom.jobs.upserts import last_orders_upsert
from orderloom.registry import discover_jobs
from orderloom.sinks.batches import BUCKET_BYTES_SETTING, BucketedTable
from orderloom.sources.datasets import ALL_DATASETS, CATALOG_LINES, VECTOR_LINES
from orderloom.streaming.activity import (
    stream_active_test_rows,
    stream_user_activation,
    pending_rows_table,
)
from orderloom.streaming.candidates import stream_candidate_vectors
from orderloom.streaming.history import (
    stream_catalog_orders,
    stream_last_order_per_pair,
)
from orderloom.streaming.runner import TriggerSettings
from tests.odd_rows import odd_tables, make_order_line
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    run_checks_concurrently,
    add_line_ids,
    collect_rows,
    settings,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
N_INPUT_BATCHES = 3


def write_input_batch(input_dir: Path, batch_id: int, **tables: list[tuple]) -> None:
    """Add one Parquet file to each of the named datasets."""
    for dataset in ALL_DATASETS:
        dataset_dir = Path(dataset.locate(input_dir))
        dataset_dir.mkdir(parents=True, exist_ok=True)
        if dataset.name in tables:
            table = make_arrow_table(tables[dataset.name], dataset.schema)
            pq.write_table(table, dataset_dir / f"{batch_id}.parquet")


def write_edge_case_batch(input_dir: Path, batch_id: int) -> None:
    """Write a random subset of the edge-case rows. Static tables are written in full in batch 0."""
    batch_tables = {}
    for name, rows in odd_tables().items():
        if name not in (CATALOG_LINES.name, VECTOR_LINES.name):
            batch_tables[name] = random.Random(0).sample(rows, len(rows))[
                batch_id::N_INPUT_BATCHES
            ]
        elif batch_id == 0:
            batch_tables[name] = rows
    write_input_batch(input_dir, batch_id, **batch_tables)


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch was written but before Spark committed it to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()


@pytest.fixture(scope="module")
def failures(spark, odd_data, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def check_crash_recovery(name: str) -> None:
        job = STREAMING_JOBS[name]
        input_dir = base_dir / name / "inbox"
        output_dir = base_dir / name / "output"
        write_edge_case_batch(input_dir, 0)
        job(spark, input_dir, output_dir)
        delete_checkpoint_commit(output_dir, 0)
        for batch_id in range(1, N_INPUT_BATCHES):
            write_edge_case_batch(input_dir, batch_id)
        result_df = job(
            spark, input_dir, output_dir, pace=TriggerSettings(files_per_batch=1)
        )
        assert (
            output_dir / "checkpoint" / "commits" / str(N_INPUT_BATCHES - 1)
        ).exists()
        assert_matches_sql(result_df, job, odd_data)

    return run_checks_concurrently(spark, check_crash_recovery, STREAMING_JOBS)


def test_pending_test_row_is_emitted_once_after_fourth_training_row(spark, tmp_path):
    def run_batch(batch_id: int, **tables: list[tuple]) -> list[tuple]:
        write_input_batch(tmp_path / "inbox", batch_id, **tables)
        return collect_rows(
            stream_active_test_rows(spark, tmp_path / "inbox", tmp_path / "output")
        )

    train_row = ("u", "A", "20180101")
    test_row = ("u", "B", "20181201")
    assert run_batch(0, train_rows=[train_row] * 3, test_rows=[test_row]) == []
    pending_table = pending_rows_table(spark, str(tmp_path / "output" / "waiting"))
    assert collect_rows(pending_table.read()) == [(*test_row, 1)]
    assert run_batch(1, train_rows=[train_row]) == [test_row]
    assert collect_rows(pending_table.read()) == []
    assert run_batch(2, train_rows=[train_row]) == [test_row]


@pytest.mark.parametrize("job", [stream_user_activation, stream_active_test_rows])
def test_small_batch_reads_only_a_fraction_of_state(spark, tmp_path, monkeypatch, job):
    def run_batch(
        batch_id: int, orders: list[tuple], test_rows: list[tuple]
    ) -> list[tuple]:
        records = [(*order, datetime(2018, 1, 1)) for order in orders]
        train_rows = [order for order in orders if order[1] != "A"]
        write_input_batch(
            tmp_path / "in",
            batch_id,
            order_records=records,
            train_rows=train_rows,
            test_rows=test_rows,
        )
        with settings(spark, {BUCKET_BYTES_SETTING: 2000}):
            return collect_rows(job(spark, tmp_path / "in", tmp_path / "out"))

    def read_near_spy(table, *args, **kwargs):
        state_df = original_read_near(table, *args, **kwargs)
        row_counts.append(state_df.count())
        return state_df

    users = [f"user {n}" for n in range(10_000)]
    orders = [(user, code, "") for user in users for code in "ABCD"]
    assert run_batch(0, orders, test_rows=[(user, "Z", "") for user in users]) == []

    row_counts = []
    original_read_near = BucketedTable.read_near
    monkeypatch.setattr(BucketedTable, "read_near", read_near_spy)
    assert [row[0] for row in run_batch(1, [("user 7", "E", "")], test_rows=[])] == [
        "user 7"
    ]
    assert 0 < sum(row_counts) < len(users) / 5


def test_streamed_text_line_ids_are_stable_after_crash_recovery(spark, tmp_path):
    def ingest_files(**users_by_file: str) -> list[tuple]:
        for name, users in users_by_file.items():
            lines = (make_order_line(user, "A", "20180101") + "\n" for user in users)
            (tmp_path / "inbox" / name).write_text("".join(lines))
        orders_df = stream_catalog_orders(spark, input_paths, tmp_path / "out")
        return sorted(collect_rows(orders_df.select("line_id", "user_no")))

    (tmp_path / "inbox").mkdir()
    (tmp_path / "catalogue").write_text("A\n")
    input_paths = {
        "order_lines": tmp_path / "inbox",
        "catalog_lines": tmp_path / "catalogue",
    }
    assert ingest_files(y="ab", z="c") == add_line_ids("abc")
    assert ingest_files(x="de") == add_line_ids("abcde")
    delete_checkpoint_commit(tmp_path / "out", 1)
    (tmp_path / "out" / "catalog_orders" / "batch-00000001" / "_SUCCESS").unlink()
    assert ingest_files(w="f") == add_line_ids("abcdef")


def test_streamed_candidate_text_gets_line_ids(spark, tmp_path):
    (tmp_path / "lists").write_text("u\nv\n")
    (tmp_path / "vectors").write_text("")
    input_paths = {
        "candidate_lines": tmp_path / "lists",
        "vector_lines": tmp_path / "vectors",
    }
    assert sorted(collect_rows(stream_candidate_vectors(spark, input_paths))) == [
        (1, "u", []),
        (2, "v", []),
    ]


def test_new_stream_rejects_existing_tables_without_checkpoint(
    spark, odd_data, tmp_path
):
    last_orders_upsert(spark, odd_data, tmp_path)
    with pytest.raises(ConfigurationError, match="no checkpoint"):
        stream_last_order_per_pair(spark, odd_data, tmp_path)
