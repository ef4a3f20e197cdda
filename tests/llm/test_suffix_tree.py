"""Test the distributed suffix tree against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.llm.ngram_counts import CountedCorpus
from quayside.llm.queries import language_model_scores
from quayside.llm.suffix_tree import TreeSettings, score_documents
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, split_words

END = " "
SETTINGS = TreeSettings(min_count=3, block_bytes=2000, tokens_per_owner=500)


class ReferenceTree:
    def __init__(self, texts, settings: TreeSettings) -> None:
        self.settings = settings
        self.after = defaultdict(Counter)
        events = [event for text in texts for event in self.events(text)]
        for history, word in events:
            for start in range(len(history) + 1):
                self.after[history[start:]][word] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        min_count = settings.min_count
        frequent = [
            context for context, n in self.totals.items() if context and n >= min_count
        ]
        self.retained = {(), *filter(self.diverges, frequent)}

    def events(self, text):
        tokens = (END, *split_words(text), END)
        depth = self.settings.max_depth
        return [
            (tokens[max(n - depth, 0) : n], tokens[n]) for n in range(1, len(tokens))
        ]

    def probability(self, context, word, leave_one_out=0):
        counts = self.after[context]
        discount = self.settings.discount
        count = counts[word] - leave_one_out
        total = self.totals[context] - leave_one_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(counts) + 1))
        n_followers = len(counts) - (leave_one_out and not count)
        backoff_prob = self.probability(context[1:], word, leave_one_out)
        return (
            max(count - discount, 0) + discount * n_followers * backoff_prob
        ) / total

    def diverges(self, context):
        def log_likelihood(suffix):
            counts = self.after[context].items()
            return sum(
                n * math.log(self.probability(suffix, word, 1)) for word, n in counts
            )

        gain = log_likelihood(context) - max(
            log_likelihood(context[n:]) for n in range(1, len(context) + 1)
        )
        return gain >= self.settings.min_divergence * self.totals[context]

    def state(self, history):
        return next(
            history[n:] for n in range(len(history) + 1) if history[n:] in self.retained
        )

    def figures(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(word in self.after[()] for _, word in events),
            self.totals[()],
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(
                math.log10(self.probability(self.state(history), word))
                for history, word in events
            ),
        )


def sentences(seed: int) -> str:
    """Generate synthetic text in which some words depend on up to three preceding words."""
    phrases = [
        "the red fox runs",
        "a red fox sleeps",
        "The old dog",
        *"xyz",
        f"w{seed % 50}",
    ]
    rng = random.Random(seed)
    return " ".join(rng.choices(phrases, k=rng.randint(1, 12)))


ROWS = [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT]
ROWS += [(n, sentences(n)) for n in range(200, 400)]


@pytest.mark.parametrize(
    "change", [{}, {"max_depth": 0}, {"min_count": 41, "block_bytes": 1 << 20}]
)
def test_scores_match_reference_tree(spark, change):
    settings = replace(SETTINGS, **change)
    tree = ReferenceTree(
        [text for doc_id, text in ROWS if doc_id and doc_id % 3], settings
    )
    assert max(map(len, tree.retained)) == settings.max_depth
    scored_rows = score_documents(
        corpus(spark, ROWS), col("doc_id") % 3 > 0, settings
    ).collect()
    actual = sorted((row.doc_id or 0, *row[2:]) for row in scored_rows)
    expected = sorted((doc_id or 0, *tree.figures(text)) for doc_id, text in ROWS)
    assert actual == [pytest.approx(row) for row in expected]


def test_retains_rare_context_in_large_corpus(spark):
    rows = [*enumerate(["rare pair"] * 5 + ["filler " * 100_000] * 6)]
    tree = ReferenceTree([text for _, text in rows], TreeSettings())
    assert ("rare",) in tree.retained
    rare_row = min(score_documents(corpus(spark, rows), lit(True)).collect())
    assert rare_row[2:] == pytest.approx(tree.figures("rare pair"))


def test_two_pass_scores_match_reference_tree(spark, monkeypatch):
    monkeypatch.setattr(CountedCorpus, "_count_passes", lambda self, queries: 2)
    settings = replace(SETTINGS, tokens_per_owner=5000)
    rows = [*enumerate([*map(sentences, range(60)), *[""] * 20])]
    tree = ReferenceTree([text for doc_id, text in rows if doc_id % 3], settings)
    scored_rows = score_documents(
        corpus(spark, rows), col("doc_id") % 3 > 0, settings
    ).collect()
    expected = [pytest.approx(tree.figures(text)) for _, text in rows]
    assert [row[2:] for row in sorted(scored_rows)] == expected


def test_tree_retains_informative_contexts_and_probabilities_sum_to_one():
    tree = ReferenceTree(map(sentences, range(400)), SETTINGS)
    assert ("a", "red", "fox") in tree.retained and ("x", "y") not in tree.retained
    for context in tree.retained:
        outcomes = [*tree.after[()], "unknown"]
        assert sum(
            tree.probability(context, word) for word in outcomes
        ) == pytest.approx(1)


def test_long_text_and_skewed_word_frequency(spark):
    rows = [(1, LONG_TEXT), (2, "hot " * 100_000)]
    long_row, skewed_row = sorted(
        score_documents(corpus(spark, rows), lit(True)).collect()
    )
    assert (long_row.n_tokens, long_row.n_known, skewed_row.train_tokens) == (
        200_001,
        200_001,
        300_002,
    )
    assert skewed_row.base_score < -40_000 and -20 < skewed_row.score < 0


def test_empty_training_set_and_empty_corpus(spark):
    scored_df = score_documents(corpus(spark, [(1, "a b")]), lit(None).cast("boolean"))
    assert scored_df.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(corpus(spark, []), lit(True)).count() == 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = language_model_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert 0.98 * base_score < score < 0
