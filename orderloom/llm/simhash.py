"""SimHash near-duplicate detection, using Golay-code bucket keys to find candidate pairs.

Texts are fingerprinted in one pass, and fingerprints are deduplicated before the search. They are
then bucketed by locality-sensitive keys with no false negatives (``kernels/golay.py``), verified
by Hamming distance (``kernels/links.py``) and grouped into connected components.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.graph.components import find_roots
from orderloom.llm.corpus import (
    ROW_KEY,
    document_operator,
    apply_text_kernel,
    join_on_row_key,
    with_row_key,
)
from orderloom.llm.kernels.fingerprints import fingerprints
from orderloom.llm.kernels.golay import MAX_DISTANCE, bucket_members
from orderloom.llm.kernels.links import spanning_links
from orderloom.plans.joins import join_lookup
from orderloom.plans.ordering import top_k_per_group
from orderloom.plans.scratch import ScratchTable, materialize
from orderloom.plans.shapes import explode_salts, hash_salt
from orderloom.plans.sizing import get_hot_key_threshold, estimate_task_count

SHINGLE_WORDS = 4

_SAMPLED_ROWS_PER_PART = 100
_BUCKETS_PER_FINGERPRINT = 31


@document_operator
def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``n_members`` for each row.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A fingerprint bit is set
    if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each component
    is identified by its smallest ``doc_id``.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or empty texts have
    fingerprint zero, which is matched like any other. Duplicate rows count as separate members.
    ``component_id`` is null only if every id in the component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return members.select("doc_id", "fingerprint", component_id, "n_members")


@document_operator
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each of the ``simhash_components``.

    Null ids sort last. Ties on the id are broken by row content, and exact duplicate rows are
    reduced to one.
    """
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("n_members") > 1
    )
    duplicate_keys = materialize(
        duplicates.groupBy(
            ROW_KEY, (F.col(ROW_KEY) == F.col("leader")).alias("is_leader")
        )
        .count()
        .filter(~F.col("is_leader") | (F.col("count") > 1))
    )
    unique_docs = join_on_row_key(docs, duplicate_keys.select(ROW_KEY), "left_anti")
    tied_leader_keys = duplicate_keys.filter("is_leader").select(ROW_KEY)
    if tied_leader_keys.isEmpty():
        return unique_docs
    tied_docs = with_row_key(join_on_row_key(docs, tied_leader_keys, "left_semi"))
    tiebreaker = F.struct(*docs.drop("text").columns).cast("string")
    return unique_docs.unionByName(
        top_k_per_group(tied_docs, [ROW_KEY], [tiebreaker], 1).select(*docs.columns)
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each component of near-duplicate ``fingerprint`` values.

    Buckets too large for one task are split by salting. Each pair of salts is assigned its own
    tile, so every pair of fingerprints in the bucket is still compared.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigurationError(
            f"the keys cover distances from 0 to {MAX_DISTANCE} bits"
        )
    members = _assign_buckets(distinct_fingerprints).withColumn("tile", F.lit(0))
    skewed_buckets = ScratchTable(_find_skewed_buckets(distinct_fingerprints))
    if skewed_buckets.n_rows:
        salt = hash_salt("fingerprint", "n_parts")
        other_salt = F.col("other_part")
        members = (
            join_lookup(members, skewed_buckets.rows, "bucket", "left")
            .fillna(1, "n_parts")
            .withColumn("other_part", explode_salts("n_parts"))
            .withColumn(
                "tile",
                F.least(salt, other_salt) * F.col("n_parts")
                + F.greatest(salt, other_salt),
            )
        )
    tiles = members.select("bucket", "tile", "fingerprint").repartition(
        "bucket", "tile"
    )
    return tiles.sortWithinPartitions("bucket", "tile").mapInArrow(
        partial(spanning_links, max_distance=max_distance), "a bigint, b bigint"
    )


def _assign_buckets(distinct_fingerprints: DataFrame) -> DataFrame:
    return distinct_fingerprints.mapInArrow(
        bucket_members, "bucket bigint, fingerprint bigint"
    )


def _find_skewed_buckets(distinct_fingerprints: DataFrame) -> DataFrame:
    """Estimate ``n_parts`` for skewed buckets. Sampling affects partitioning, not correctness."""
    rows_per_part = get_hot_key_threshold(distinct_fingerprints.sparkSession)
    stride = max(1, rows_per_part // _SAMPLED_ROWS_PER_PART)
    sample = _assign_buckets(
        distinct_fingerprints.filter(F.xxhash64("fingerprint") % stride == 0)
    )
    n_parts = F.ceil(F.count("*") * stride / rows_per_part).alias("n_parts")
    return sample.groupBy("bucket").agg(n_parts).filter(F.col("n_parts") > 1)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint, component size and representative row key (``leader``)."""
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")
    fingerprint = apply_text_kernel(fingerprints, "bigint", shingle_words=shingle_words)
    hashed_docs = with_row_key(docs).select(
        "doc_id", ROW_KEY, fingerprint.alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs)

    vertices = hashed_docs.select("fingerprint").distinct()
    vertices = vertices.repartition(
        estimate_task_count(vertices, _BUCKETS_PER_FINGERPRINT), "fingerprint"
    )
    roots = find_roots(find_near_duplicate_edges(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = join_lookup(hashed_docs, roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    leader_key = F.min(F.struct(F.isnull("doc_id"), ROW_KEY))[ROW_KEY]
    components = with_roots.groupBy("root").agg(
        leader_key.alias("leader"), F.count("*").alias("n_members")
    )
    members = join_lookup(
        with_roots, materialize(components.filter("n_members > 1")), "root", "left"
    )
    return members.fillna(1, "n_members").withColumn(
        "leader", F.coalesce("leader", ROW_KEY)
    )
