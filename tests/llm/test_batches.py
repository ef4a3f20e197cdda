"""Tests for size-bounded batching and the array helpers shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quayside.llm.arrays import binary_column, flat_values, split_words
from quayside.llm.batches import rebatch, sanitize_text

TEXTS = st.lists(st.text("ab \t\n\x0b\x1cé", max_size=12), max_size=8)


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, max_size=5), st.integers(1, 2000))
def test_rebatch_preserves_rows_and_order(batches, n_bytes):
    source = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    rebatched = list(rebatch(source, n_bytes))
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(0 < len(batch) <= n_bytes // 256 + 1 for batch in rebatched)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    vocabulary, indices, offsets = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        vocabulary.take(row).to_pylist() for row in np.split(indices, offsets[1:])[:-1]
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_flat_values_decodes_sliced_binary_column():
    column = binary_column(np.arange(6, dtype=np.int32), np.array([0, 1, 1, 4, 6]))
    values, offsets = flat_values(column[1:3], np.int32)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Intentionally invalid UTF-8.
    invalid_text = lit(b"a\xffb").cast("string")
    assert spark.range(1).select(sanitize_text(invalid_text)).first()[0] == "a\ufffdb"
