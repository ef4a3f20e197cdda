"""Test the shuffle behaviour of n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from quayside.llm import ngram_counts
from quayside.llm.ngram_counts import (
    CountedCorpus,
    follower_count_query,
    ngram_count_query,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import corpus

# Synthetic texts with few repeated words per block, so that requests are large.
TEXTS = [
    [f"w{n}" for n in random.Random(seed).choices(range(3000), k=400)]
    for seed in range(20)
]


@pytest.fixture
def counted(spark) -> CountedCorpus:
    docs_df = corpus(spark, [(n, " ".join(words)) for n, words in enumerate(TEXTS)])
    return CountedCorpus(
        docs_df, lit(True), least=2, block_bytes=2000, tokens_per_owner=1000
    )


def test_large_requests_use_multiple_passes_and_preserve_counts(counted, monkeypatch):
    keys_sent, map_blocks = [], counted.map_blocks

    def map_blocks_spy(function, schema):
        df = map_blocks(function, schema)
        if "keys" in df.columns:
            keys_sent.append(df.agg(F.sum(length("keys") / 8)).first()[0])
        return df

    monkeypatch.setattr(counted, "map_blocks", map_blocks_spy)
    counted.exchange([ngram_count_query(0)])
    assert max(keys_sent) < 0.6 * sum(keys_sent)

    actual_df = map_blocks(
        lambda b: pa.table({"n": b.counts(0)[b.grams(0).indices]}), "n long"
    )
    counts = Counter(word for words in TEXTS for word in [*words, ""])
    assert Counter(n for (n,) in actual_df.collect()) == Counter(
        map(counts.get, counts.elements())
    )


def test_previous_responses_are_not_reshuffled(counted, capsys):
    counted.exchange([ngram_count_query(0)])
    counted.exchange([ngram_count_query(1)])
    counts_df = counted.map_blocks(
        lambda block: pa.table({"n": block.counts(1)}), "n long"
    )
    assert "Exchange" not in get_physical_plan(counts_df, capsys)


@pytest.mark.parametrize(
    "numbers", [[], [7], [3, 1, 2**64 - 1, 2, 1, 2**64 - 2, 3, 2**40]]
)
def test_hashes_differing_in_low_bits_remain_distinct(numbers):
    keys, indices = ngram_counts._unique_with_inverse(np.array(numbers, np.uint64))
    assert keys.tolist() == sorted(set(numbers)) and keys[indices].tolist() == numbers


def binary_bytes(df) -> int:
    sizes = [length(name) for name, dtype in df.dtypes if dtype == "binary"]
    return df.agg(F.sum(sum(sizes))).first()[0] or 0


def test_context_requests_use_compact_keys_and_preserve_follower_counts(
    spark, monkeypatch
):
    docs_df = corpus(spark, [(n, " ".join(words)) for n, words in enumerate(TEXTS)])
    counted = CountedCorpus(
        docs_df, lit(True), least=2, block_bytes=8000, tokens_per_owner=4000
    )
    counted.exchange([ngram_count_query(0)])
    counted.exchange([ngram_count_query(1)])
    bytes_sent, map_blocks = [], counted.map_blocks

    def map_blocks_spy(function, schema):
        df = map_blocks(function, schema)
        if "keys" in df.columns:
            bytes_sent.append(binary_bytes(df))
        return df

    monkeypatch.setattr(counted, "map_blocks", map_blocks_spy)
    counted.exchange([follower_count_query(1)])
    n_requested = map_blocks(
        lambda b: pa.table({"n": b.followers(1)}), "n long"
    ).count()
    assert 0 < sum(bytes_sent) < 3 * n_requested

    actual_df = map_blocks(
        lambda b: pa.table({"n": b.followers(1)[b.grams(1).contexts]}), "n long"
    )
    bigrams = [pair for words in TEXTS for pair in zip(["", *words], [*words, ""])]
    totals, followers = (
        Counter(word for word, _ in pairs) for pairs in (bigrams, set(bigrams))
    )
    expected = Counter(followers[word] for word, _ in bigrams if totals[word] >= 2)
    assert Counter(n for (n,) in actual_df.collect()) == expected


def test_blocks_drop_word_hashes_after_counting(counted):
    counted.exchange([ngram_count_query(0)])
    assert binary_bytes(counted._blocks) < 3 * sum(map(len, TEXTS))


@pytest.mark.parametrize("numbers", [[], [2**63, 2**40, 2**63], [3, 1, 2**40, 2, 1, 3]])
def test_inverse_indices_reconstruct_hashes(numbers):
    distinct = sorted(set(numbers))
    indices = ngram_counts._inverse_indices(np.array(numbers, np.uint64), len(distinct))
    assert [distinct[index] for index in indices] == numbers


@pytest.mark.parametrize("n_owners", [1, 3, 64, 211])
def test_boundary_keys_belong_to_exactly_one_owner_range(n_owners):
    boundaries = {
        ((n << 32) // n_owners + delta) << 32
        for n in range(1, n_owners)
        for delta in (0, 1)
    }
    keys = np.array(
        sorted({0, 2**64 - 1, *boundaries, *(key - 1 for key in boundaries)}), np.uint64
    )
    owner_ranges = [
        ngram_counts.OwnerRange(n, n + 1, n_owners) for n in range(n_owners)
    ]
    keys_by_range = [
        keys[owner_range.holds(keys)].tolist() for owner_range in owner_ranges
    ]
    assert keys_by_range == [
        keys[owner_range.among(keys)].tolist() for owner_range in owner_ranges
    ]
    assert [key for range_keys in keys_by_range for key in range_keys] == keys.tolist()
