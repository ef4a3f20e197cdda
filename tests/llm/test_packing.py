"""Test token ids against the reference tokenizer, and sequence packing with exact round trips."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.packing import assemble_sequences, bin_pack, pack_documents
from quayside.llm.queries import PACKING_TOKENIZER, packed_pieces
from quayside.llm.token_ids import TextEncoder, resolve_tokenizer_path
from quayside.plans.tables import read_table
from quayside.storage.scratch import store
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, corpus


def reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = TextEncoder(Path(resolve_tokenizer_path(name)).read_text())
    ref_encode = reference_encoder(name)

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text("ast'l1. \n\t\xa0\x85\x1c\u2003\u3000é€😀") | st.text(), max_size=6
        )
    )
    def assert_ids_match(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            *map(ref_encode, texts)
        ]

    assert_ids_match()


def assert_contiguous(spans, total: int) -> None:
    starts, lengths = zip(*sorted(spans))
    assert [*starts, total] == [0, *np.cumsum(lengths)] and min(lengths) > 0


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for document, start, length, sequence, offset in bin_pack(lengths, capacity, 0.1):
        by_document[document].append((start, length))
        by_sequence[sequence].append((offset, length))
    for document, length in enumerate(lengths):
        assert_contiguous(by_document[document], length)
    for spans in by_sequence.values():
        assert_contiguous(spans, min(sum(length for _, length in spans), capacity))
    assert len(by_sequence) == math.ceil(sum(lengths) / capacity)


def test_bin_pack_prefers_lowest_cost_sequence_over_emptiest():
    lengths = [10, 6, 5, 1]
    assert bin_pack(lengths, 16, attention=0.0)[:, 3].tolist() == [0, 1, 1, 0]
    assert bin_pack(lengths, 16, attention=1.0)[:, 3].tolist() == [0, 1, 1, 1]


def test_bin_pack_balances_costs_better_than_concatenation():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1000) for _ in range(4000)]
    pieces = bin_pack(lengths, 2048, attention=1.0)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    concat_costs = np.bincount(boundaries[:-1] // 2048, np.diff(boundaries) ** 2)
    assert np.bincount(pieces[:, 3], pieces[:, 2] ** 2).std() < 0.7 * concat_costs.std()


def test_edge_case_texts_round_trip(spark):
    docs_df = corpus(spark, enumerate(EDGE_CASE_TEXTS))
    ref_encode = reference_encoder(PACKING_TOKENIZER)
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 1, 64, pool_bytes=1000
    )
    ids_by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert ids_by_doc == {
        n: [*ref_encode(text), 1] for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    for spans in by_sequence.values():
        assert_contiguous(spans, min(sum(length for _, length in spans), 64))


def test_sequences_preserve_duplicate_rows_and_null_ids(spark):
    pieces_df = pack_documents(
        corpus(spark, EDGE_CASE_ROWS), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    ref_encode = reference_encoder(PACKING_TOKENIZER)
    actual = Counter()
    expected = Counter()
    for sequence in assemble_sequences(pieces_df).collect():
        token_doc_ids = np.repeat(sequence.doc_ids, sequence.lengths).tolist()
        actual.update(
            zip(token_doc_ids, np.frombuffer(sequence.ids, "<u4").tolist(), strict=True)
        )
    for doc_id, text in EDGE_CASE_ROWS:
        expected.update((doc_id, token) for token in [*ref_encode(text), 1])
    assert actual == expected


def test_packing_is_independent_of_row_order(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    ascending_df, descending_df = (
        pack_documents(
            store(docs_df.coalesce(1).sortWithinPartitions(order)).rows, path, 1
        )
        for order in (docs_df.text.asc(), docs_df.text.desc())
    )
    assert row_multiset(ascending_df) == row_multiset(descending_df)


def test_empty_corpus_yields_no_pieces_and_no_shuffle(spark, sample_dir, capsys):
    docs_df = read_table(spark, sample_dir, "documents").filter("doc_id < 0")
    pieces_df = pack_documents(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 1)
    assert pieces_df.count() == 0 and "Exchange" not in get_physical_plan(
        pieces_df, capsys
    )


def test_sample_documents_pack_losslessly_with_high_utilization(spark, sample_dir):
    ref_encode = reference_encoder(PACKING_TOKENIZER)
    docs = read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        doc.doc_id: np.array([*ref_encode(doc.text), 1], "<u4") for doc in docs
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
        assert doc_tokens == len(ids_by_doc[doc_id])
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, ids_by_doc.values()))
    assert n_tokens > 0.95 * 2048 * len({piece.sequence_id for piece in pieces})
