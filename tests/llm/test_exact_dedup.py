"""Tests for Golomb coding, the fingerprint exchange and exact deduplication."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from quayside.llm import golomb
from quayside.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    flag_duplicate_candidates,
)
from quayside.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparison import assert_matches_sql
from tests.helpers import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, lower_ascii

ROWS = [
    *EDGE_CASE_ROWS,
    (200, "Élan"),
    (201, "élan"),
    (202, "ÉLAN"),
    *((n, "A hot text" if n % 2 else "a HOT text") for n in range(300, 400)),
    *((n, f"text {n}") for n in range(400, 600)),
]


def expected_groups(rows) -> Counter:
    expected = Counter()
    normalised = [(doc_id, lower_ascii(text)) for doc_id, text in rows]
    for doc_id, text in normalised:
        group = [other_id for other_id, other_text in normalised if other_text == text]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        expected[doc_id, keep_id, len(group), doc_id == keep_id, digest] += 1
    return expected


@settings(database=None, deadline=None)
@given(st.data(), st.integers(1, 2**50))
def test_golomb_encoding_round_trips(data, universe):
    values = np.array(
        sorted(data.draw(st.sets(st.integers(0, universe - 1)))), np.int64
    )
    encoded = golomb.encode(values, universe)
    assert golomb.decode(encoded, len(values), universe).tolist() == values.tolist()


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 2**24, 2**12))
    assert 8 * len(golomb.encode(values, 2**24)) / len(values) < 12 + 1.7


@pytest.mark.parametrize("false_alarm_rate", [1e-6, 4.0])
def test_duplicate_groups_match_brute_force(spark, either_size, false_alarm_rate):
    groups_df = exact_duplicates(
        corpus(spark, ROWS, 5), false_alarm_rate, fingerprints_per_owner=40
    )
    assert row_multiset(groups_df) == expected_groups(ROWS)


def test_only_duplicates_are_flagged_as_candidates(spark):
    candidates_df = flag_duplicate_candidates(
        corpus(spark, ROWS, 5), 1e-6, 1000
    ).filter("suspect")
    n_duplicates = sum(
        n for (_, _, size, _, _), n in expected_groups(ROWS).items() if size > 1
    )
    assert candidates_df.count() == n_duplicates


def test_deduplication_keeps_one_complete_row_per_group(spark, either_size):
    docs_df = corpus(spark, ROWS).withColumn("tags", create_map(lit("a"), lit(1)))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected_groups(ROWS) if row[3]
    )
    assert row_multiset(deduplicated_df, "count", "row_key").keys() == {
        ("count", "row_key")
    }


def test_empty_corpus_returns_no_rows(spark):
    assert exact_duplicates(corpus(spark, [])).count() == 0
    assert drop_exact_duplicates(corpus(spark, [])).count() == 0


def test_sample_duplicate_groups_match_reference_sql(spark, sample_dir):
    groups_df = exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
