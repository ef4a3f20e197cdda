"""Test k-nearest-neighbour quality scores against brute-force search and on held-out documents."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from quayside.llm.quality import count_terms, embed, fit_quality_model
from quayside.llm.queries import quality_scores
from quayside.plans.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    corpus,
    evaluate_on_texts,
    generate_text,
)


def generate_corrupted_text(seed: int) -> str:
    """Generate low-quality synthetic text in uppercase with excessive punctuation."""
    return generate_text(seed, 30).upper().replace(" ", "!! ")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


ROWS = [
    (n, generate_text(n, 30) if n % 2 else generate_corrupted_text(n))
    for n in range(200, 300)
]
LABELS = [(n, n % 2) for n, _ in ROWS]


def test_scores_match_brute_force_knn(spark):
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (1, 0),
        (13, 1),
        (100, 1),
        (100, 0),
        (3, None),
        (999, 1),
    ]
    labels_df = create_labels_df(spark, LABELS + edge_case_labels)
    model = fit_quality_model(
        corpus(spark, ROWS + EDGE_CASE_ROWS), labels_df, dimensions=8, neighbours=5
    )
    projection, examples, labels = model.space.value
    assert len(examples) == len(ROWS) + 5

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 2 * n)} {generate_corrupted_text(n)}"
            for n in range(150)
        ),
    ]
    expected = []
    for vector in embed(
        count_terms(pa.array([text or "" for text in texts])), projection
    ):
        ranked = sorted(zip(examples @ vector, labels), reverse=True)
        neighbours = [
            pair for pair in ranked if pair[0] > max(ranked[4][0] - 1e-9, 1e-9)
        ]
        total_weight = sum(cosine for cosine, _ in neighbours)
        expected.append(
            sum(cosine * label for cosine, label in neighbours) / (total_weight or 1)
        )
    scores = evaluate_on_texts(spark, texts, model.score("text"))
    assert scores == pytest.approx(expected, abs=1e-8)
    assert scores[:3] == [0, 0, 0] and any(0.1 < score < 0.9 for score in scores)


def test_score_includes_all_tied_neighbours(spark):
    docs_df = corpus(spark, [(n, "the same text") for n in range(4)])
    labels_df = create_labels_df(spark, [(0, 1), (1, 1), (2, 1), (3, 0)])
    model = fit_quality_model(docs_df, labels_df, neighbours=1)
    assert evaluate_on_texts(spark, ["the same text"], model.score("text")) == [0.75]


def test_max_examples_limits_training_set(spark):
    model = fit_quality_model(
        corpus(spark, ROWS * 3), create_labels_df(spark, LABELS), max_examples=40
    )
    assert len(model.space.value[1]) == 40
    clean_score, corrupted_score = evaluate_on_texts(
        spark, [generate_text(1, 50), generate_corrupted_text(1)], model.score("text")
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_empty_training_set_and_empty_input(spark):
    model = fit_quality_model(corpus(spark, []), create_labels_df(spark, []))
    assert evaluate_on_texts(spark, ["some text", None], model.score("text")) == [0, 0]
    assert evaluate_on_texts(spark, [], model.score("text")) == []


def test_held_out_accuracy_in_both_classes(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out")
        .groupBy("quality")
        .agg(avg("predicted"))
        .collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.15
