"""Test SentencePiece token ids against the reference encoder and with round trips."""

from __future__ import annotations

import random
import struct
from itertools import product

import pytest
from pyspark.sql.functions import count
from sentencepiece import SentencePieceProcessor

from quayside.llm.piece_codec import PieceCodec
from quayside.llm.queries import PIECE_MODEL, piece_round_trips
from quayside.llm.token_ids import resolve_tokenizer_path
from quayside.plans.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, evaluate_on_texts


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL))


def random_texts(parts, n_texts: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n_texts)]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with `<unk>`, the given pieces and default settings."""
    entries = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    model = b""
    for piece, score, piece_type in entries:
        encoded = piece.encode()
        entry = bytes(
            [
                0x0A,
                len(encoded),
                *encoded,
                0x15,
                *struct.pack("<f", score),
                0x18,
                piece_type,
            ]
        )
        model += bytes([0x0A, len(entry), *entry])
    return model


def test_bpe_ids_match_sentencepiece(spark, processor, codec):
    pieces = [processor.id_to_piece(n).replace("▁", " ") for n in range(259, 32_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(pieces, 500),
        *random_texts("aab  -=.\n▁\U00013000", 500),
    ]
    texts += ["".join(random_texts("aeinrst", 200)), "a" * 300_000]
    expected = processor.encode([text or "" for text in texts])
    assert evaluate_on_texts(spark, texts, codec.encode("text")) == expected


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("▁abé", repeat=n)
    ]
    scores = {
        piece: -rng.randint(4, 40) / 4 for piece in [*"▁abé", *rng.sample(ngrams, 90)]
    }
    (tmp_path / "model").write_bytes(build_unigram_model(scores))
    texts = random_texts([*"aabbé ", "a?b"], 500) + ["".join(random_texts("abé", 200))]
    expected = SentencePieceProcessor(model_file=f"{tmp_path}/model").encode(texts)
    assert (
        evaluate_on_texts(spark, texts, PieceCodec(f"{tmp_path}/model").encode("text"))
        == expected
    )


def test_edge_case_texts_round_trip(spark, codec):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    assert evaluate_on_texts(spark, texts, codec.decode(codec.encode("text"))) == [
        text or "" for text in texts
    ]
    assert evaluate_on_texts(spark, [None, ""], codec.decode(codec.encode("text"))) == [
        "",
        "",
    ]
    assert evaluate_on_texts(spark, [], codec.encode("text")) == []


def test_encode_checked_flags_lossy_round_trips(spark, codec):
    is_lossless = codec.encode_checked("text")["round_trip"]
    assert evaluate_on_texts(spark, ["a b", "a▁b", None], is_lossless) == [
        True,
        False,
        True,
    ]


def test_decodes_edge_case_ids(spark, processor, codec):
    word_id, lead_byte_id = processor.piece_to_id(["▁a", "<0xC5>"])
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, None],
        [word_id, 10**6],
        [2],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    text_with_unk = processor.decode([word_id, 0])
    decoded = [text for (text,) in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == ["", "", "a a", "a\ufffd", text_with_unk, text_with_unk, ""]


def test_sample_documents_round_trip_and_match_sentencepiece(
    spark, processor, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    for row in piece_round_trips(spark, sample_dir).join(docs_df, "doc_id").collect():
        assert row.round_trip and row.ids == processor.encode(row.text)
    assert (
        piece_round_trips(spark, sample_dir).agg(count("ids")).first()[0]
        == docs_df.count()
    )
