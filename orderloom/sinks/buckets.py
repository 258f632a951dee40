"""Parquet folders in Spark's bucketed layout, for joins and aggregations without a shuffle.

Spark reads bucketing metadata only from its catalog. An external table is therefore registered just
long enough to plan the write or the read, and dropping it leaves the data files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import filesystem
from orderloom.sinks.files import STATIC_OVERWRITE_OPTIONS


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned and sorted by ``keys``."""

    keys: tuple[str, ...]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so that each bucket becomes a single file."""
        return df.repartition(self.count, *self.keys)


def write_bucketed(
    df: DataFrame, folder: str, bucket_spec: BucketSpec, **options: str
) -> None:
    """Overwrite the folder with bucketed Parquet. Each task writes a file per non-empty bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(bucket_spec.count, *bucket_spec.keys).sortBy(
            *bucket_spec.keys
        )
        path = filesystem.qualify_path(df.sparkSession, folder)
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=path,
            **STATIC_OVERWRITE_OPTIONS,
            **options,
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    """Read a folder that ``write_bucketed`` wrote with the same ``bucket_spec``."""
    keys = ", ".join(bucket_spec.keys)
    location = (
        filesystem.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {bucket_spec.count} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"orderloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
