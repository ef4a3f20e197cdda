"""Text scoring with a word-level probabilistic suffix tree.

Each node is a variable-length context with a next-word distribution:

1. Frequent n-grams are the candidate contexts, extended one word at a time.
2. Each distribution is smoothed towards that of the context's suffix by absolute discounting.
3. A candidate is retained if its distribution diverges enough from those of all its suffixes.
4. Each token is predicted from the longest retained suffix of the preceding tokens.

See Ron, Singer and Tishby, "The power of amnesia", 1996. The contexts and their distributions grow
with the corpus and stay partitioned across the cluster. Each task reads only those for its own
documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.batches import MIB
from quayside.llm.ngram_counts import (
    TokenBlock,
    CountedCorpus,
    AggregationQuery,
    OwnerRange,
    follower_count_query,
    ngram_count_query,
)
from quayside.session import defaults

# Additive smoothing pseudocount for every unigram, including the unknown word.
PRIOR_COUNT = 0.5

_ALL = slice(None)
_SCORES_SCHEMA = """
    doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""
# Each step is materialized before the next begins, so its shuffle files can be cleaned up.
_ENABLE_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the suffix tree.

    A candidate context has up to ``max_depth`` words and occurs at least ``min_count`` times in
    the training set, regardless of that set's size.
    ``min_divergence`` is in nats per token. ``block_bytes`` and ``tokens_per_owner`` bound per-task
    memory and do not affect the result.
    """

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 0.01
    discount: float = 0.9
    block_bytes: int = 6 * MIB
    tokens_per_owner: int = 1 << 21

    def __post_init__(self) -> None:
        if self.min_count < 2 or not 0 < self.discount < 1:
            raise ValueError("A tree needs min_count >= 2 and 0 < discount < 1")


def _root(block: TokenBlock, left_out: int) -> np.ndarray:
    """Return the unigram probabilities of a block's distinct words."""
    total = (
        block.grams(0).totals[0] - left_out + PRIOR_COUNT * (block.followers(0)[0] + 1)
    )
    return (block.counts(0) - left_out + PRIOR_COUNT) / total


def _smooth_probabilities(
    block: TokenBlock,
    depth: int,
    selection: np.ndarray | slice,
    backoff_probs: np.ndarray,
    discount: float,
    left_out: int,
) -> np.ndarray:
    """Return the selected tokens' probabilities at ``depth``, interpolated with the lower order."""
    ngrams = block.grams(depth)
    contexts = ngrams.contexts[selection].astype(np.intp)
    counts = block.counts(depth).take(ngrams.indices[selection])
    totals = ngrams.totals.take(contexts)
    followers = block.followers(depth).take(contexts)
    if left_out:
        followers -= counts == 1
        counts -= left_out
        totals -= left_out
    return (
        np.maximum(counts - discount, 0) + discount * followers * backoff_probs
    ) / totals


def _context_pruning_query(depth: int, settings: TreeSettings) -> AggregationQuery:
    """Build the query that applies the divergence test to contexts. Requires follower counts.

    For each context, blocks sum the log-likelihood ratios of its training tokens against each
    suffix. The mean log ratio is the Kullback-Leibler divergence between the two distributions.
    Estimates are leave-one-out; otherwise every rare context would appear to diverge.
    All occurrences of an n-gram have the same ratio, so a single block reports their total.
    """

    def compute_margins(
        block: TokenBlock, owners: OwnerRange
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = block.grams(depth)
        key_slice = owners.among(ngrams.context_keys)
        keys = ngrams.context_keys[key_slice]
        reported = block.reported(depth, key_slice)
        positions = ngrams.places[reported]
        contexts = ngrams.contexts[reported] - key_slice.start
        estimates = [
            _root(block, left_out=1).take(block.grams(0).indices.take(positions))
        ]
        for length in range(1, depth + 1):
            selection = block.locate(length, positions) if length < depth else reported
            backoff_probs = estimates[-1]
            estimates.append(
                _smooth_probabilities(
                    block,
                    length,
                    selection,
                    backoff_probs,
                    settings.discount,
                    left_out=1,
                )
            )
        context_probs = estimates.pop()
        counts = block.counts(depth).take(ngrams.indices[reported])
        margins = np.empty((len(keys), depth))
        for suffix_len, suffix_probs in enumerate(estimates):
            excess = counts * (
                np.log(context_probs / suffix_probs) - settings.min_divergence
            )
            margins[:, suffix_len] = np.bincount(contexts, excess, len(margins))
        return keys, margins

    def flag_retained_contexts(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
        passed = [
            np.bincount(indices, margins) >= 0 for margins in rows.view(np.float64).T
        ]
        return np.all(passed, axis=0)[indices].astype(np.int64)

    return AggregationQuery("retained", depth, compute_margins, flag_retained_contexts)


def _scores(block: TokenBlock, max_depth: int, discount: float) -> pa.Table:
    """Score a block's documents, predicting each token from its longest retained context."""
    unigrams = block.grams(0)
    unigram_probs = _root(block, left_out=0)
    backoff_probs = unigram_probs.take(unigrams.indices)
    token_probs = backoff_probs.copy()
    for depth in range(1, max_depth + 1):
        ngrams = block.grams(depth)
        smoothed = _smooth_probabilities(
            block, depth, _ALL, backoff_probs.take(ngrams.places), discount, left_out=0
        )
        backoff_probs[ngrams.places] = smoothed
        retained = np.flatnonzero(
            (block.reply("retained", depth) > 0).take(ngrams.contexts)
        )
        token_probs[ngrams.places.take(retained)] = smoothed.take(retained)
    starts = lengths_to_offsets(block.lengths)[:-1]
    is_known = (block.counts(0) > 0)[unigrams.indices]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": block.lengths.astype(np.int64),
            "n_known": np.add.reduceat(is_known, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), unigrams.totals[0]),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs).take(unigrams.indices), starts
            ),
            "score": np.add.reduceat(np.log10(token_probs), starts),
        }
    )


def score_documents(
    docs: DataFrame, training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train a suffix tree on the rows where ``training`` is true, then score every text in full.

    ASCII letters are lowercased, text is split on ASCII whitespace and an end token is appended,
    so null or empty text has only the end token. Duplicate rows are counted and scored each time.
    Ids are passed through, and a null ``training`` is treated as false.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (training set size), and the text's log10 probability under the unigram model
    (``base_score``) and the full tree (``score``). Without training rows, every token is unknown
    and both scores are 0.
    """
    with defaults(docs.sparkSession, _ENABLE_SHUFFLE_CLEANUP):
        corpus = CountedCorpus(
            docs,
            training,
            settings.min_count,
            settings.block_bytes,
            settings.tokens_per_owner,
        )
        # Each depth takes three steps: n-gram counts, follower counts and pruning. The steps are
        # pipelined so that three depths share each exchange.
        step, depth = 0, settings.max_depth
        while step <= depth + 2:
            queries = [ngram_count_query(step)] if step <= depth else []
            if 0 <= step - 1 <= depth:
                queries.append(follower_count_query(step - 1))
            if step - 2 > 0:
                queries.append(_context_pruning_query(step - 2, settings))
            if queries and corpus.exchange(queries) < step <= depth:
                depth = step - 1
            step += 1
    return corpus.map_blocks(
        lambda block: _scores(block, depth, settings.discount), _SCORES_SCHEMA
    )
