"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quayside.llm.hamming import assign_buckets, find_close_pairs, find_hamming_edges
from quayside.llm.queries import near_duplicate_groups
from quayside.llm.simhash import drop_near_duplicates, near_duplicates
from quayside.plans.tables import read_table
from tests.helpers import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array(
        [xxhash.xxh64(s, seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return set(groups.values())


def pairs_within_radius(fingerprints, radius: int) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def generate_fingerprint_cluster(n_points: int) -> list[int]:
    """Return distinct signed fingerprints within Hamming distance 4 of a common centre."""
    rng = random.Random(1)
    flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(n_points))
    return sorted(
        {(0x5A17C3E9B0D2468F ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips}
    )


def expected_groups(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    expected = Counter()
    for group in reference_components(distinct, pairs_within_radius(distinct, 2)):
        members = [row for row in doc_fingerprints if row[1] in group]
        ids = [doc_id for doc_id, _ in members]
        expected.update(
            (*member, None if None in ids else min(ids)) for member in members
        )
    return expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_distances_match_reference(radius):
    points = generate_fingerprint_cluster(300) + generate_fingerprint_cluster(5)
    stops = np.where(np.arange(len(points)) < 70, 70, len(points))
    actual = zip(*find_close_pairs(np.array(points).astype(np.uint64), stops, radius))
    candidates = ((i, j) for i, stop in enumerate(stops) for j in range(i + 1, stop))
    expected = [
        (i, j)
        for i, j in candidates
        if pairs_within_radius([points[i], points[j]], radius)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(0, 4096), (2, 4096), (2, 20), (3, 20)]
)
def test_bucketing_preserves_connected_components(spark, radius, bucket_size):
    points = generate_fingerprint_cluster(600)
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points], "fingerprint long"
    )
    edges = (
        find_hamming_edges(fingerprints_df, radius, bucket_size).distinct().collect()
    )
    assert reference_components(points, edges) == reference_components(
        points, pairs_within_radius(points, radius)
    )


def test_splits_oversized_buckets(spark, as_if_large):
    fingerprints_df = spark.range(4000).toDF("fingerprint")
    sizes_df = (
        assign_buckets(fingerprints_df, 2, bucket_size=20)
        .groupBy("mask", "shared")
        .count()
    )
    assert sizes_df.filter("count > 20").isEmpty()


ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (1000 - n, f"{generate_text(7, 600)} {generate_text(n, n % 7)}")
        for n in range(60)
    ),
]


def test_groups_match_all_pairs_reference(spark, either_size):
    actual = near_duplicates(corpus(spark, ROWS)).collect()
    assert Counter(
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in actual
    ) == expected_groups(ROWS)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = corpus(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    expected_ids = [
        (doc_id,) for doc_id, _, group_id in expected_groups(ROWS) if doc_id == group_id
    ]
    assert deduped_df.columns == docs_df.columns and row_multiset(
        deduped_df, "doc_id"
    ) == Counter(expected_ids)


def test_empty_corpus(spark):
    assert near_duplicates(corpus(spark, [])).count() == 0


def test_sample_document_groups_match_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in expected_groups(rows)
    )
    assert row_multiset(near_duplicate_groups(spark, sample_dir)) == expected
