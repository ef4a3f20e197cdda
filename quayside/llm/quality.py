"""Score document quality with a k-nearest-neighbours (kNN) vote over labelled documents.

Texts are compared using latent semantic analysis (LSA): they are projected onto the top singular
vectors of the labelled documents' TF-IDF matrix. The labelled vectors are broadcast, and each task
computes exact cosine similarity against all of them, one block at a time, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from quayside.llm.arrays import (
    hash_strings,
    list_column,
    offsets_to_row_indices,
    split_words,
    struct_column,
)
from quayside.llm.batches import make_batched_udf, sanitize_text
from quayside.storage.scratch import store

# Each word produces up to three terms: its hashed spelling, its hashed shape ("Word!!" is "Aa!!"),
# and an indicator if it repeats the previous word.
_SPELLING_TERMS = 1536
_SHAPE_TERMS = 511
_REPEAT_TERM = _SPELLING_TERMS + _SHAPE_TERMS
N_TERMS = _REPEAT_TERM + 1
_SHAPES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "9"),
)

_BLOCK_ROWS = 128
_SVD_OVERSAMPLES = 16
_POWER_ITERATIONS = 4
# Tolerance for comparing similarities, since floating-point rounding depends on summation order.
_EPSILON = 1e-9


def count_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's term frequencies as a list of (``term`` id, ``count``) structs."""
    words = split_words(texts)
    shapes = words.distinct
    for pattern, symbol in _SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    spelling_terms = hash_strings(pc.utf8_lower(words.distinct)) % _SPELLING_TERMS
    shape_terms = _SPELLING_TERMS + hash_strings(shapes) % _SHAPE_TERMS

    row_starts = offsets_to_row_indices(words.offsets) * N_TERMS
    is_repeat = (np.diff(words.indices) == 0) & (np.diff(row_starts) == 0)
    flat_indices = [
        row_starts + spelling_terms.astype(np.int64)[words.indices],
        row_starts + shape_terms.astype(np.int64)[words.indices],
        row_starts[1:][is_repeat] + _REPEAT_TERM,
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    entries = struct_column(
        term=(flat_indices % N_TERMS).astype(np.int16), count=counts.astype(np.int32)
    )
    return list_column(
        entries, np.searchsorted(flat_indices, np.arange(len(texts) + 1) * N_TERMS)
    )


def _term_matrix(term_counts: pa.ListArray) -> np.ndarray:
    """Build a dense document-term matrix, with square-root scaling to dampen frequent terms."""
    term_ids, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
    matrix = np.zeros((len(term_counts), N_TERMS), np.float32)
    matrix[term_counts.value_parent_indices().to_numpy(), term_ids] = np.sqrt(counts)
    return matrix


def _normalise(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1)[:, None]
    return matrix


def _fit_latent_projection(term_counts: pa.ListArray, dimensions: int) -> np.ndarray:
    """Fit an IDF-weighted LSA projection using randomized SVD with power iteration.

    See Halko, Martinsson and Tropp, "Finding structure with randomness", 2011.
    """
    matrix = _term_matrix(term_counts)
    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    matrix *= idf
    _normalise(matrix)
    shape = (N_TERMS, dimensions + _SVD_OVERSAMPLES)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    _, singular_values, singular_vectors = np.linalg.svd(
        matrix @ basis, full_matrices=False
    )
    components = singular_vectors[singular_values > 1e-4][:dimensions]
    return idf[:, None] * (basis @ components.T)


def embed(term_counts: pa.ListArray, projection: np.ndarray) -> np.ndarray:
    """Project each text's term counts to a unit vector in the latent space."""
    vectors = np.empty((len(term_counts), projection.shape[1]))
    for start in range(0, len(term_counts), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        vectors[block] = _term_matrix(term_counts[block]) @ projection
    return _normalise(vectors)


def _knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    threshold = _EPSILON
    if len(labels) > neighbours:
        kth_similarity = np.partition(similarities, -neighbours, axis=1)[
            :, -neighbours, None
        ]
        threshold = np.maximum(kth_similarity - _EPSILON, threshold)
    rows, neighbour_indices = np.nonzero(similarities >= threshold)
    weights = similarities[rows, neighbour_indices]
    weight_sums = np.bincount(rows, weights, len(similarities))
    return np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    ) / np.maximum(weight_sums, _EPSILON)


@dataclass(frozen=True)
class QualityModel:
    """A kNN quality model. ``space`` holds the projection, example unit vectors and labels."""

    space: Broadcast
    neighbours: int

    def score(self, text: Column | str) -> Column:
        """Return the mean label of the full text's neighbours, weighted by cosine similarity.

        All examples tied with the k-th nearest neighbour are included, and only those with positive
        similarity count. Text that is null, has no words or has no similar example scores 0.
        """

        def score_quality(texts: pa.Array) -> pa.Array:
            projection, example_vectors, labels = self.space.value
            vectors = embed(count_terms(texts), projection)
            blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
            scores = [
                _knn_vote(block @ example_vectors.T, labels, self.neighbours)
                for block in blocks
            ]
            return pa.array(np.concatenate(scores).round(9))

        return make_batched_udf(score_quality, "double")(sanitize_text(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on the documents with a 0 or 1 ``label`` in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` documents are sampled by id hash, which bounds the data collected and
    broadcast. Other label values and null ids are skipped, and multiple labels for the same id are
    averaged. With no training examples, every text scores 0.
    """
    sampled_labels = store(
        labels.select(col("doc_id").cast("long"), col("label").cast("double"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    ).rows
    count_terms_udf = make_batched_udf(
        count_terms, "array<struct<term: short, count: int>>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "label",
            xxhash64("doc_id", "text").alias("lot"),
            count_terms_udf(sanitize_text("text")),
        )
        .toDF("label", "lot", "terms")
    )
    examples = store(examples).rows.orderBy("lot").limit(max_examples).toArrow()
    term_counts = examples["terms"].combine_chunks()
    projection = _fit_latent_projection(term_counts, dimensions)
    latent_space = (
        projection,
        embed(term_counts, projection),
        examples["label"].to_numpy(),
    )
    return QualityModel(
        docs.sparkSession.sparkContext.broadcast(latent_space), neighbours
    )
