"""Test language identification against reference n-gram counts and on held-out documents."""

from __future__ import annotations

from collections import Counter

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import avg, col

from quayside.llm.language import fit_profiles, filter_by_language
from quayside.llm.queries import predicted_languages
from quayside.plans.tables import read_table
from tests.helpers import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    corpus,
    evaluate_on_texts,
    generate_text,
)

# Synthetic languages, each defined by a set of syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sa vo ne",
    "bb": "sch ür pf ung eit zw",
    "cc": "ща до жи ру",
}
TRAINING = [
    (generate_text(n, 300, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(3)
]


def ranked_ngrams(text: str, top_k: int) -> list[str]:
    normalized = "".join(c if c.isalpha() else " " for c in pc.utf8_lower(text).as_py())
    counts = Counter()
    for word, frequency in Counter(normalized.split()).items():
        padded = f" {word} "
        ngrams = [padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)]
        for ngram in [*word, *ngrams]:
            counts[ngram] += frequency
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def nearest(text: str | None) -> tuple[str, float]:
    doc_profile = ranked_ngrams(text or "", 30)
    if not doc_profile:
        return "und", 0.0
    distances = {}
    for lang in SYLLABLES:
        profile = ranked_ngrams(
            " ".join(text for text, label in TRAINING if label == lang), 50
        )
        rank_diffs = (
            abs(profile.index(g) - n) if g in profile else 50
            for n, g in enumerate(doc_profile)
        )
        distances[lang] = sum(rank_diffs)
    best_lang = min(distances, key=distances.get)
    return best_lang, 1 - distances[best_lang] / (50 * len(doc_profile))


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [("no label", None), (None, "aa"), ("123", "dd")]
    return spark.createDataFrame(TRAINING + invalid_rows, "text string, lang string")


def test_profile_distances_match_reference(spark, labelled):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(9, 20, syllables) for syllables in SYLLABLES.values()),
    ]
    profiles = fit_profiles(labelled, language_size=50, document_size=30)
    assert list(
        map(tuple, evaluate_on_texts(spark, texts, profiles.identify("text")))
    ) == [*map(nearest, texts)]


def test_filter_keeps_known_languages_and_preserves_columns(spark, labelled):
    docs_df = corpus(
        spark, [*EDGE_CASE_ROWS, (200, generate_text(5, 40, SYLLABLES["bb"]))]
    )
    profiles = fit_profiles(labelled)
    filtered_df = filter_by_language(docs_df, profiles, wanted=("aa",))
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df, "doc_id") == {
        (13,): 1,
        (100,): 2,
        (101,): 2,
        (None,): 1,
    }
    assert (200,) in row_multiset(filter_by_language(docs_df, profiles), "doc_id")


def test_language_ties_break_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("same text", "b"), ("same text", "a")], ["text", "lang"]
    )
    assert evaluate_on_texts(
        spark, ["same text"], fit_profiles(tied_df).identify("text")
    ) == [("a", 1.0)]


def test_empty_training_set_yields_undetermined_language(spark, labelled):
    profiles = fit_profiles(labelled.limit(0))
    assert evaluate_on_texts(spark, ["some text"], profiles.identify("text")) == [
        ("und", 0.0)
    ]
    assert filter_by_language(corpus(spark, []), profiles).count() == 0


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(labelled, max_languages=2)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = predicted_languages(spark, data_dir).join(docs_df, "doc_id")
    accuracy = avg((col("lang") == col("lang_pred")).cast("int"))
    assert predictions_df.filter("held_out").agg(accuracy).first()[0] > 0.98
