"""Pre-shuffled token shards that a trainer can read sequentially.

Documents are tokenised and packed into fixed-length sequences. A keyed Feistel permutation maps
each sequence number to a *slot*, its position in the training order, without a random sort or a
lookup table. Consecutive slots form a shard: one file of fixed-size records, each holding
little-endian token ids followed by ``RECORD_TERMINATOR``. Any slot's offset can therefore be
computed directly, and training can resume from a slot number alone.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.errors import ConfigurationError, DataCheckError
from orderloom.filesystem import Location
from orderloom.llm.kernels.sequences import (
    SEQUENCE_COLUMNS,
    Vocabulary,
    pack_sequences,
    permute,
)
from orderloom.plans.scratch import (
    ScratchTable,
    frees_scratch,
    without_leftover_shuffles,
)
from orderloom.sinks.files import STATIC_OVERWRITE_OPTIONS, write_parquet

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
DEFAULT_NUM_WAVES = 4

# Keeps records aligned for either token dtype and lets readers verify record boundaries.
RECORD_TERMINATOR = b"END\n"
MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. Written last, so it also marks the output as complete."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    end_id: int

    @property
    def stride(self) -> int:
        """The record size in bytes, including the terminator."""
        return self.sequence_length * np.dtype(self.token_type).itemsize + len(
            RECORD_TERMINATOR
        )

    @property
    def n_shards(self) -> int:
        """The number of shards. Only the last may be partially filled."""
        return math.ceil(self.n_sequences / self.sequences_per_shard)


@frees_scratch
def write_training_order(
    docs: DataFrame,
    folder: Location,
    rank_file: Location,
    key: str,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    n_waves: int = DEFAULT_NUM_WAVES,
) -> DataFrame:
    """Write ``shards``, an ``index`` and the manifest to ``folder``, and return the index.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``sequence`` (position
    before shuffling), ``n_tokens`` (excluding padding), the source ``doc_ids`` and the ``crc32`` of
    the tokens. ``rank_file`` is a tiktoken vocabulary. Shards are written in ``n_waves`` batches so
    that executor disks hold only one batch's shuffle data at a time.

    Documents are packed in input order, and only the last sequence of each input partition is
    padded. Output is deterministic for the same partitions and key. Null and empty texts are
    skipped, and long texts span multiple sequences. Only whitespace runs over 500,000 characters
    are tokenised in chunks of that length. Duplicate rows are not removed, null ids are listed as
    null, and other columns are ignored.
    """
    if min(sequence_length, sequences_per_shard, n_waves) < 1:
        raise ConfigurationError("lengths and counts must be at least 1")
    spark = docs.sparkSession
    vocabulary = Vocabulary(Path(rank_file).read_bytes())
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.col("text") != ""
    )
    packer = partial(pack_sequences, vocabulary=vocabulary, length=sequence_length)
    packed = ScratchTable(
        texts.mapInArrow(packer, SEQUENCE_COLUMNS), compression="zstd"
    )
    layout = ShardLayout(
        packed.n_rows,
        sequence_length,
        sequences_per_shard,
        vocabulary.token_type.str,
        vocabulary.end_id,
    )

    shards_dir, index_dir, manifest_path = _output_paths(folder)
    with_slots = _assign_slots(packed.rows, layout, key)
    _write_shards(with_slots, shards_dir, layout, n_waves)
    index_cols = "slot", "shard", "byte_offset", "sequence", "n_tokens", "doc_ids"
    index = with_slots.select(*index_cols, F.crc32("tokens").alias("crc32"))
    write_parquet(index, index_dir)
    filesystem.write_text_file(spark, manifest_path, json.dumps(asdict(layout)))
    return spark.read.schema(index.schema).parquet(index_dir)


def read_slots(spark: SparkSession, folder: Location, first_slot: int = 0) -> DataFrame:
    """Read each ``slot`` and its binary ``tokens`` from ``first_slot``, pruning earlier shards."""
    shards_dir, _, manifest_path = _output_paths(folder)
    layout = ShardLayout(**json.loads(filesystem.read_text_file(spark, manifest_path)))
    if first_slot >= layout.n_sequences:
        return spark.range(0).select(
            F.col("id").alias("slot"), F.lit(b"").alias("tokens")
        )
    files = spark.read.load(shards_dir, "binaryFile")
    files = files.filter(F.col("shard") >= first_slot // layout.sequences_per_shard)
    record_starts = F.sequence(F.lit(1), F.length("content"), F.lit(layout.stride))
    payload_size = F.lit(layout.stride - len(RECORD_TERMINATOR))
    records = F.transform(
        record_starts, lambda start: F.substr("content", start, payload_size)
    )
    exploded = files.select("shard", F.posexplode(records).alias("place", "tokens"))
    slot = F.col("shard").cast("bigint") * layout.sequences_per_shard + F.col("place")
    return exploded.select(slot.alias("slot"), "tokens").filter(
        F.col("slot") >= first_slot
    )


def iterate_sequences(folder: Location, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each slot's token ids from ``first_slot`` on, for trainers with ``folder`` mounted."""
    shards_dir, _, manifest_path = map(Path, _output_paths(folder))
    layout = ShardLayout(**json.loads(manifest_path.read_text("utf-8")))
    first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        (path,) = shards_dir.glob(f"shard={shard}/part-*")
        with path.open("rb") as shard_file:
            shard_file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while record := shard_file.read(layout.stride):
                if len(record) != layout.stride or not record.endswith(
                    RECORD_TERMINATOR
                ):
                    raise DataCheckError(
                        f"{path} is damaged before byte {shard_file.tell()}"
                    )
                yield np.frombuffer(record, layout.token_type, layout.sequence_length)


def _output_paths(folder: Location) -> tuple[str, str, str]:
    """Return the shards, index and manifest paths. Overwriting the shards removes the manifest."""
    shards_dir = filesystem.join(str(folder), "shards")
    return (
        shards_dir,
        filesystem.join(str(folder), "index"),
        filesystem.join(shards_dir, MANIFEST_FILE),
    )


def _assign_slots(packed: DataFrame, layout: ShardLayout, key: str) -> DataFrame:
    """Assign global sequence numbers and slots. Collects one count per partition to the driver."""
    sizes = dict(packed.groupBy("part").count().collect())
    offsets = np.cumsum(
        [0, *(sizes.get(part, 0) for part in range(max(sizes, default=0)))]
    )
    n_sequences = layout.n_sequences

    @F.arrow_udf("sequence bigint, slot bigint")
    def compute_slots(partition_ids: pa.Array, local_indices: pa.Array) -> pa.Array:
        sequence_ids = offsets[partition_ids.to_numpy()] + local_indices.to_numpy()
        slots = permute(sequence_ids, n_sequences, key)
        return pa.record_batch(
            {"sequence": sequence_ids, "slot": slots}
        ).to_struct_array()

    with_slots = packed.select("*", F.inline(F.array(compute_slots("part", "number"))))
    return with_slots.withColumns(
        {
            "shard": F.expr(f"slot div {layout.sequences_per_shard}").cast("int"),
            "byte_offset": F.col("slot") % layout.sequences_per_shard * layout.stride,
        }
    )


def _write_shards(
    sequences: DataFrame, folder: str, layout: ShardLayout, n_waves: int
) -> None:
    """Write the shards in waves, with one task per shard.

    Spark's text writer passes bytes through unchanged, and its commit protocol protects the output
    against failed and retried tasks on any file system.
    """
    shards_per_wave = max(1, math.ceil(layout.n_shards / n_waves))
    options = {
        **STATIC_OVERWRITE_OPTIONS,
        "lineSep": RECORD_TERMINATOR.decode(),
        "maxRecordsPerFile": 0,
    }
    for first_shard in range(0, max(1, layout.n_shards), shards_per_wave):
        records = (
            sequences.filter(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            .repartitionById(shards_per_wave, F.col("shard") - first_shard)
            .sortWithinPartitions("shard", "slot")
            .select("shard", F.col("tokens").cast("string"))
        )
        writer = records.write.mode(
            "append" if first_shard else "overwrite"
        ).partitionBy("shard")
        with without_leftover_shuffles(sequences.sparkSession):
            writer.options(**options).text(folder, compression="none")
