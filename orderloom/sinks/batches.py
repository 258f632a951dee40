"""Parquet tables written in numbered batches, for upserts, streaming and iterative jobs.

Each batch is a subfolder that becomes visible only once its write has committed. Files are never
modified in place, so a failure at any point leaves the previous table version readable. Writes are
idempotent: a replay of a committed batch ID is ignored. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import filesystem
from orderloom.plans.sizing import estimate_size_bytes
from orderloom.sinks.files import write_folder, write_parquet

BUCKET_BYTES_SETTING = "spark.orderloom.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 1024 * 1024

# Caps the number of subfolders per batch and the number of bucket IDs collected to the driver.
MAX_BUCKETS = 1 << 16

_BATCH_FOLDER_PATTERN = re.compile(r"(?:batch|merged-([0-9]+))-([0-9]+)")


class AppendTable:
    """An append-only table, read as the union of its committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._written_here: set[range] = set()

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        return max((span.stop for span in self._finished_spans()), default=0)

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return any(batch in span for span in self._finished_spans())

    def store(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has_batch(batch):
            self._write(df, range(batch, batch + 1))

    def add(self, df: DataFrame, batch: int | None = None) -> int:
        """Write ``df`` as the given batch (by default the next) and return the rows written."""
        if batch is None:
            batch = self.next_batch()
        if self.has_batch(batch):
            return 0
        self.store(df, batch)
        return self.read_batch(batch).count()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot from before the given batch."""
        return self._read_spans(self._live_spans(before))

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single committed batch."""
        return self._read_spans([range(batch, batch + 1)])

    def _write(self, df: DataFrame, span: range) -> None:
        self._write_files(df.select(*self._schema.names), self._path(span))
        self._written_here.add(span)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        write_parquet(df, folder)

    def _finished_spans(self) -> list[range]:
        """List each committed subfolder's batch range, compacted ones before those they replace."""
        names = filesystem.list_complete_subfolders(self._spark, self._folder)
        matches = filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, names))
        spans = (
            range(int(match[1] or match[2]), int(match[2]) + 1) for match in matches
        )
        return sorted(spans, key=lambda span: (span.start, -span.stop))

    def _live_spans(self, before: int | None = None) -> list[range]:
        live_spans: list[range] = []
        for span in self._finished_spans():
            is_superseded = live_spans and span.start < live_spans[-1].stop
            if not is_superseded and (before is None or span.stop <= before):
                live_spans.append(span)
        return live_spans

    def _path(self, span: range) -> str:
        prefix = "batch" if len(span) == 1 else f"merged-{span[0]:08d}"
        return filesystem.join(self._folder, f"{prefix}-{span[-1]:08d}")

    def _read_spans(self, spans: Sequence[range]) -> DataFrame:
        return self._read_folders([self._path(span) for span in spans])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            return self._spark.read.schema(self._schema).parquet(
                *folders, recursiveFileLookup=True
            )
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self._spark.range(0).select(*null_columns)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where adding a batch is an upsert.

    ``merge`` maps each non-key column to the aggregate that combines a key's rows, such as the
    latest date; merged rows that fail the ``keep`` predicate are dropped. Batches are merged on
    read, so the cost of an upsert scales with the batch rather than the table. Whenever the newest
    ``folders_per_merge`` folders hold the same number of batches, they are compacted into one. This
    tiered compaction keeps read and write amplification logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Mapping[str, Column],
        folders_per_merge: int = 8,
        keep: Column | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._merge = merge
        self._keys = [name for name in self._schema.names if name not in merge]
        self._folders_per_merge = max(2, folders_per_merge)
        self._keep = F.lit(True) if keep is None else keep

    def store(self, df: DataFrame, batch: int) -> None:
        while spans := self._due_for_merge(batch):
            self._write(
                self.merged(self._read_spans(spans)),
                range(spans[0].start, spans[-1].stop),
            )
        super().store(self.merged(df), batch)

    def read(self, before: int | None = None) -> DataFrame:
        spans = self._live_spans(before)
        df = self._read_spans(spans)
        return self.merged(df) if len(spans) > 1 else df

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read all stored row versions. Filter them by key, then pass the result to ``merged``."""
        return super().read(before)

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate a DataFrame with this table's schema to one row per key."""
        aggregates = (expr.alias(name) for name, expr in self._merge.items())
        return (
            df.groupBy(*self._keys)
            .agg(*aggregates)
            .filter(self._keep)
            .select(*self._schema.names)
        )

    def expire(self) -> None:
        """Delete superseded folders that this instance wrote. This invalidates earlier reads."""
        for span in self._written_here - set(self._live_spans()):
            self._written_here.remove(span)
            filesystem.remove(self._spark, self._path(span))

    def superseded_folders(self) -> list[str]:
        """List all folders superseded by compaction, for a retention job to expire."""
        return sorted(
            map(self._path, set(self._finished_spans()) - set(self._live_spans()))
        )

    def _due_for_merge(self, before: int) -> list[range]:
        latest_spans = self._live_spans(before)[-self._folders_per_merge :]
        should_compact = len(latest_spans) == self._folders_per_merge and len(
            latest_spans[0]
        ) <= len(latest_spans[-1])
        return latest_spans if should_compact else []


class BucketedTable(KeyedTable):
    """A keyed table that uses bucket pruning to look up first-column values without a full scan.

    Each folder is hash-partitioned on that column into a power-of-two number of buckets of about
    ``spark.orderloom.bucketBytes`` each. Bucket i of n is the subfolder ``bucket=<n + i>``. The
    bucket count comes from Spark's size estimate, so materialize a join result before adding it.
    """

    def read_near(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read_unmerged``, but pruned to the buckets of the bucket keys in ``lookup_df``."""
        get_lookup_buckets = cache(
            lookup_df.select(self._bucket(MAX_BUCKETS)).distinct().collect
        )
        folders = []
        for folder in map(self._path, self._live_spans(before)):
            names = filesystem.list_names(self._spark, folder)
            bucket_ids = {
                int(name.partition("=")[2])
                for name in names
                if name.startswith("bucket=")
            }
            if len(bucket_ids) > 1:
                n_buckets = 1 << max(bucket_ids).bit_length() - 1
                bucket_ids &= {
                    n_buckets + bucket % n_buckets for (bucket,) in get_lookup_buckets()
                }
            folders += (
                filesystem.join(folder, f"bucket={bucket_id}")
                for bucket_id in sorted(bucket_ids)
            )
        return self._read_folders(folders)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._schema.names[0]), F.lit(n_buckets))

    def _write_files(self, df: DataFrame, folder: str) -> None:
        target_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, None) or DEFAULT_BUCKET_BYTES
        )
        min_buckets = min(estimate_size_bytes(df) // target_bytes + 1, MAX_BUCKETS)
        n_buckets = 1 << math.ceil(math.log2(min_buckets))
        bucketed = df.withColumn("bucket", n_buckets + self._bucket(n_buckets))
        if n_buckets > 1:
            bucketed = bucketed.hint("rebalance", "bucket")
        write_folder(bucketed, folder, "parquet", partition_by="bucket")
