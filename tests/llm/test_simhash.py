"""Tests that Golay bucketing finds all near duplicates and components match brute-force results."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from orderloom.errors import ConfigurationError
from orderloom.llm.kernels.golay import bucket_members, find_nearby_codewords
from orderloom.llm.kernels.links import spanning_links
from orderloom.llm.queries import near_duplicate_groups
from orderloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_components,
)
from orderloom.plans.sizing import HOT_KEY_ROWS_SETTING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    reference_components,
    documents,
    reference_simhash,
    near_groups,
    read_column_by_doc_id,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, settings

SEGMENT_BIT_RANGES = range(22), range(22, 43), range(43, 64)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flipped(value: int, bits) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def compute_links_locally(fingerprints: set[int], max_distance: int = 4) -> list[tuple]:
    batch = pa.record_batch({"fingerprint": list(fingerprints)})
    members = pa.Table.from_batches(bucket_members([batch]))
    tiles = members.append_column("tile", pa.repeat(0, len(members))).sort_by("bucket")
    return collect_rows(
        pa.Table.from_batches(spanning_links(tiles.to_batches(10_000), max_distance))
    )


def compute_expected_members(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    result = []
    for group in near_groups({value for _, value in fingerprints}):
        members = [row for row in fingerprints if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [
            (doc_id, value, min_doc_id, len(members)) for doc_id, value in members
        ]
    return result


def test_words_within_hamming_distance_two_share_a_codeword():
    # The code is linear, so testing one word for each of the 2,048 syndromes covers all words.
    words = np.arange(2048)
    original_pairs = set(zip(*find_nearby_codewords(words)))
    for bits in (*combinations(range(23), 1), *combinations(range(23), 2)):
        shared_pairs = original_pairs.intersection(
            zip(*find_nearby_codewords(words ^ flipped(0, bits)))
        )
        assert len({word for word, _ in shared_pairs}) == 2048


def test_links_only_pairs_within_max_distance_for_any_bit_flip_distribution():
    rng = random.Random(1)
    fingerprints = set()
    expected = set()
    for flip_counts, _ in product(product(range(6), repeat=3), range(40)):
        if 0 < sum(flip_counts) <= 5:
            a = to_signed_int64(rng.getrandbits(64))
            b = flipped(
                a,
                [
                    bit
                    for s, n in zip(SEGMENT_BIT_RANGES, flip_counts)
                    for bit in rng.sample(s, n)
                ],
            )
            fingerprints |= {a, b}
            expected |= {(min(a, b), max(a, b))} if sum(flip_counts) <= 4 else set()
    assert set(compute_links_locally(fingerprints)) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2, 4])
def test_connects_dense_cluster_without_emitting_all_pairs(max_distance):
    rng = random.Random(2)
    fingerprints = {
        flipped(-7, rng.sample(range(40), rng.randint(0, 6))) for _ in range(1500)
    }
    edges = compute_links_locally(fingerprints, max_distance)
    assert reference_components(fingerprints, edges) == near_groups(
        fingerprints, max_distance
    )
    assert len(edges) < len(fingerprints)


def test_tiling_skewed_buckets_preserves_components(spark):
    rng = random.Random(3)
    fingerprints = {flipped(99, rng.sample(range(22, 64), 5)) for _ in range(500)}
    with settings(spark, {HOT_KEY_ROWS_SETTING: 40}):
        edges = collect_rows(
            find_near_duplicate_edges(
                make_df(spark, [(v,) for v in fingerprints], "fingerprint bigint")
            )
        )
    assert 1 < len(near_groups(fingerprints)) < len(fingerprints)
    assert reference_components(fingerprints, edges) == near_groups(fingerprints)


def test_sample_document_components_match_brute_force(spark, small_data):
    expected = compute_expected_members(
        list(read_column_by_doc_id(small_data, "documents", "text").items())
    )
    expected_hex = [
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected
    ]
    assert_same_rows(
        collect_rows(near_duplicate_groups(spark, small_data)), expected_hex
    )


def test_assigns_edge_case_rows_to_components(spark, as_if_large):
    components_df = simhash_components(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (doc_id, to_signed_int64(v), *rest)
        for doc_id, v, *rest in compute_expected_members(EDGE_CASE_ROWS)
    ]
    assert_same_rows(collect_rows(components_df), expected)


def test_deduplication_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected_ids = [1, 4, 5, 6, 7, 8, 8, None, -5]
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in expected_ids],
    )
    assert_columns_pass_through(deduplicated_df)


def test_empty_input_has_no_components(spark):
    assert collect_rows(simhash_components(documents(spark, []))) == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ConfigurationError):
        find_near_duplicate_edges(
            make_df(spark, [], "fingerprint bigint"), max_distance=5
        )
