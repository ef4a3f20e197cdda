"""Test prefix hashing against direct string comparisons."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quayside.llm.fingerprints import (
    BASE,
    PRIMES,
    SpanIndex,
    longest_common_extension,
    compare,
    fingerprint,
    span_fingerprints,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, evaluate_on_texts


def plain_fingerprint(text: str | None) -> str:
    hex_digest = ""
    for prime in PRIMES:
        value = 0
        for character in reversed(text or ""):
            value = (value * BASE + ord(character) + 1) % prime
        hex_digest += f"{value:08x}"
    return hex_digest


def reference_similarity(a: str, b: str) -> float:
    if a == b:
        return 1.0
    max_len = max(len(a), len(b))
    prefix = len(commonprefix([a, b]))
    suffix = len(commonprefix([a[prefix:][::-1], b[prefix:][::-1]]))
    a = a[prefix : len(a) - suffix]
    b = b[prefix : len(b) - suffix]
    width = min(max(len(a) // 2, len(b) // 2, 1), 12)

    def count_covered(source: str, other: str) -> int:
        unmatched = Counter(other[n : n + width] for n in range(len(other) - width + 1))
        positions = set()
        for n in range(len(source) - width + 1):
            if unmatched[source[n : n + width]]:
                unmatched[source[n : n + width]] -= 1
                positions.update(range(n, n + width))
        return len(positions)

    return (
        min(
            prefix + suffix + min(count_covered(a, b), count_covered(b, a)), max_len - 1
        )
        / max_len
    )


def compute_similarities(spark, pairs) -> list[float]:
    comparisons_df = spark.createDataFrame(pairs, "a string, b string").select(
        compare("a", "b")
    )
    return [comparison.likeness for (comparison,) in comparisons_df.collect()]


def test_fingerprints_match_reference_polynomial_hash(spark):
    texts = [*EDGE_CASE_TEXTS, "a", "a\0"]
    assert evaluate_on_texts(spark, texts, fingerprint("text")) == [
        *map(plain_fingerprint, texts)
    ]
    assert evaluate_on_texts(spark, [], fingerprint("text")) == []


@settings(database=None, deadline=None, max_examples=50)
@given(st.text("ab\0😀", max_size=30))
def test_extensions_match_direct_comparison(text):
    index = SpanIndex(pa.array([text]))
    left, right = np.indices((len(text) + 1,) * 2).reshape(2, -1)
    forward_lengths = index.extension(left, right, len(text) - np.maximum(left, right))
    backward_lengths = index.extension(
        left, right, np.minimum(left, right), backward=True
    )
    for i, j, forward, backward in zip(left, right, forward_lengths, backward_lengths):
        assert forward == len(commonprefix([text[i:], text[j:]]))
        assert backward == len(commonprefix([text[:i][::-1], text[:j][::-1]]))


def test_thue_morse_words_do_not_collide(spark):
    word = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    first, second = evaluate_on_texts(
        spark, [word, word.translate({97: 98, 98: 97})], fingerprint("text")
    )
    assert first != second


def test_span_fingerprints_match_substring_fingerprints(spark):
    starts = [0, 3, 16_380, 900_000, 10**9, -4, None]
    actual = evaluate_on_texts(
        spark, EDGE_CASE_TEXTS, span_fingerprints("text", lit(starts), 9)
    )
    spans = [
        [(text or "")[max(n or 0, 0) :][:9] for n in starts] for text in EDGE_CASE_TEXTS
    ]
    assert actual == [[*map(plain_fingerprint, row)] for row in spans]
    assert evaluate_on_texts(
        spark, ["a"], span_fingerprints("text", lit(None).cast("array<int>"), 1)
    ) == [[]]


def test_longest_common_extension(spark):
    texts = ["xxabcdef", "xxabd", "xx", None]
    assert evaluate_on_texts(
        spark, texts, longest_common_extension("text", 2, lit("yabcd"), 1)
    ) == [4, 2, 0, 0]


def test_compare_locates_edit(spark):
    n = len(LONG_TEXT)
    cases = [
        ("abcdef", "abXXef", 2, 2, 4 / 6),
        ("aaaa", "aaaaaa", 4, 0, 4 / 6),
        ("😀b", "b", 0, 1, 1 / 2),
        ("same", "same", 4, 0, 1.0),
        ("same", "same", 4, 0, 1.0),
        ("text", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
        (
            LONG_TEXT,
            f"{LONG_TEXT[:70_000]}!{LONG_TEXT[70_001:]}",
            70_000,
            n - 70_001,
            (n - 1) / n,
        ),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "prefix string, suffix string"
    )
    for (actual,), case in zip(
        pairs_df.select(compare("prefix", "suffix")).collect(), cases
    ):
        assert actual[2:] == case[2:]
        assert (actual.fingerprint == actual.other_fingerprint) == (
            actual.likeness == 1
        )


def test_similarity_counts_matches_between_scattered_edits(spark):
    text = "".join(f"{n:03} " for n in range(250))
    cases = [
        ("(abcd)", "[abcd]", 4 / 6),
        (text, f"!{text[1:-1]}!", 998 / 1000),
        (text, f"!{text[:300]}😀😀{text[300:600]}{text[640:]}!", 960 / 1000),
        (text, text[500:] + text[:500], 999 / 1000),
        ("a" * 80 + "b" * 20, "b" * 80 + "a" * 20, 40 / 100),
        (f"({LONG_TEXT})", f"[{LONG_TEXT}]", len(LONG_TEXT) / (len(LONG_TEXT) + 2)),
    ]
    assert compute_similarities(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_similarity_matches_reference(spark):
    rng = random.Random(0)
    parts = ["a", "b", "😀", "the red fox runs ", "an old dog sleeps "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(500)]
    pairs = list(zip(texts, texts[1:]))
    assert compute_similarities(spark, pairs) == [
        reference_similarity(*pair) for pair in pairs
    ]
