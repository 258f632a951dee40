"""An LSM-style index of line hashes and their owning documents, stored as leveled sorted runs.

A run is an immutable Parquet folder, bucketed and sorted by hash, that becomes visible only after
its write completes. Each batch adds a run to level 0. A full level is compacted into a single run
at the next level, so read and write amplification are both logarithmic. A lookup shuffles only
the incoming batch, which is repartitioned to match the runs' buckets and sort-merge joined against
them. Concurrent writers are not supported.
"""

import re
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import filesystem
from orderloom.errors import ConfigurationError, DataCheckError
from orderloom.filesystem import Location
from orderloom.plans.sizing import get_shuffle_partitions
from orderloom.sinks.buckets import BucketSpec, read_bucketed, write_bucketed

LINE_HASH_COLUMNS = ("hash_high", "hash_low")
RUNS_PER_LEVEL = 3

_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint, batch int"
_RUN_NAME_TEMPLATE = "level-{}_batches-{}-{}_buckets-{}"


@dataclass(frozen=True)
class Run:
    """Metadata for a sorted run, which holds the hashes first seen in a range of batches."""

    level: int
    first_batch: int
    last_batch: int
    n_buckets: int

    def replaces(self, other: "Run") -> bool:
        """Return whether ``other`` was compacted into this run."""
        return (
            self.level > other.level
            and self.first_batch <= other.last_batch <= self.last_batch
        )


class LineHashIndex:
    """A line hash index backed by the sorted runs in one folder.

    ``n_buckets`` is fixed once the first batch is written, so choose it for the eventual size of
    the index. It defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        runs_per_level: int = RUNS_PER_LEVEL,
        n_buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ConfigurationError("a level has to hold at least two runs")
        self._spark = spark
        self._folder = str(folder)
        self._runs_per_level = runs_per_level
        self._written_here: set[Run] = set()
        bucket_counts = (run.n_buckets for run in self.live_runs())
        self._buckets = BucketSpec(
            LINE_HASH_COLUMNS,
            next(bucket_counts, n_buckets or get_shuffle_partitions(spark)),
        )

    def live_runs(self) -> list[Run]:
        """Return the live runs, oldest first. Together they contain each hash exactly once."""
        runs = self._finished_runs()
        live = (run for run in runs if not any(other.replaces(run) for other in runs))
        return sorted(live, key=lambda run: run.first_batch)

    def superseded_folders(self) -> list[str]:
        """Return the paths of already compacted runs from earlier jobs, for retention cleanup."""
        return sorted(
            map(self._path, set(self._finished_runs()) - set(self.live_runs()))
        )

    def next_batch(self) -> int:
        """Return the batch number after the last stored batch."""
        return max((run.last_batch + 1 for run in self.live_runs()), default=0)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the line hashes not yet in the index, each with its minimum ``owner``."""
        unseen_df = self._buckets.deal(
            lines.groupBy(*LINE_HASH_COLUMNS).agg(F.min("owner").alias("owner"))
        )
        for run in self.live_runs():
            unseen_df = unseen_df.join(
                self._read(run).hint("merge"), list(LINE_HASH_COLUMNS), "left_anti"
            )
        return unseen_df

    def add(self, lines: DataFrame, batch: int) -> None:
        """Write the ``unseen`` hashes as a new run.

        Adding an already stored batch is a no-op, so an interrupted job can be retried. Raises
        ``DataCheckError`` if the retried batch contains new lines, since they would have no owner.
        """
        if batch < self.next_batch():
            if not self.unseen(lines).isEmpty():
                raise DataCheckError(
                    f"batch {batch} of {self._folder} was stored with other lines"
                )
            return
        self.compact()
        run = Run(0, batch, batch, self._buckets.count)
        self._write(self.unseen(lines).withColumn("batch", F.lit(batch)), run)

    def compact(self) -> None:
        """Merge each full level into a single run at the next level.

        Only runs written by this instance are deleted after the merge.
        """
        for level in count():
            live = self.live_runs()
            if all(run.level < level for run in live):
                return
            level_runs = [run for run in live if run.level == level]
            if len(level_runs) < self._runs_per_level:
                continue
            merged_run = Run(
                level + 1,
                level_runs[0].first_batch,
                level_runs[-1].last_batch,
                self._buckets.count,
            )
            self._write(
                self._buckets.deal(
                    reduce(DataFrame.union, map(self._read, level_runs))
                ),
                merged_run,
            )
            for run in self._written_here.intersection(level_runs):
                filesystem.remove(self._spark, self._path(run))

    def first_seen_in(self, batches: range) -> DataFrame:
        """Return the hashes first seen in the given stored batches, with their ``owner``."""
        runs = [run for run in self.live_runs() if run.last_batch >= batches.start]
        entries_df = self._spark.read.schema(_SCHEMA).parquet(*map(self._path, runs))
        return entries_df.filter(F.col("batch").between(batches[0], batches[-1])).drop(
            "batch"
        )

    def _finished_runs(self) -> list[Run]:
        pattern = _RUN_NAME_TEMPLATE.replace("{}", "([0-9]+)")
        names = filesystem.list_complete_subfolders(self._spark, self._folder)
        matches = filter(None, (re.fullmatch(pattern, name) for name in names))
        return [Run(*map(int, match.groups())) for match in matches]

    def _read(self, run: Run) -> DataFrame:
        schema = StructType.fromDDL(_SCHEMA)
        return read_bucketed(self._spark, self._path(run), schema, self._buckets)

    def _write(self, entries_df: DataFrame, run: Run) -> None:
        write_bucketed(entries_df, self._path(run), self._buckets)
        self._written_here.add(run)

    def _path(self, run: Run) -> str:
        return filesystem.join(self._folder, _RUN_NAME_TEMPLATE.format(*astuple(run)))
