"""Detect and redact credentials in text using only built-in Spark functions.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters
out false positives. Both steps run within each document's row, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.forest import ALWAYS_POSITIVE_FOREST, Forest, fit_forest
from quayside.llm.secret_features import CANDIDATE, DICTIONARY, features
from quayside.storage.scratch import stored_briefly


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute inclusive prefix sums of an array of ``size`` values with a Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, step).cast("int")), sums)
        return zip_with(sums, F.slice(shifted, 1, size), lambda x, y: x + y)

    return aggregate(sequence(lit(0), floor(log2(size))), values, add_shifted)


@dataclass(frozen=True)
class SecretScanner:
    """Flags a candidate as a secret if the fraction of positive tree votes is >= ``threshold``."""

    forest: Forest
    dictionary: tuple[str, ...] = DICTIONARY
    threshold: float = 0.5

    def _scanned(self, docs: DataFrame, path: Column | None) -> DataFrame:
        """Return each ``document`` with its candidate ``values``, their ``scores`` and ``gaps``.

        ``gaps`` holds the text before each value and after the last. A document without candidates
        is scanned only once, and its gaps and scores are null.
        """
        text = col("document.text")
        n_values = F.size("values")
        candidates = arrays_zip(
            F.slice(array_prepend("values", ""), 1, n_values).alias("previous"),
            F.slice("gaps", 1, n_values).alias("gap"),
            col("values").alias("value"),
            F.slice("gaps", 2, n_values).alias("after"),
        )

        def extract_features(candidate: Column) -> Column:
            before = concat(candidate.previous, candidate.gap)
            return features(
                candidate.value, before, candidate.after, col("path"), self.dictionary
            )

        return (
            docs.select(
                struct("*").alias("document"), lit(path).cast("string").alias("path")
            )
            .withColumn("values", regexp_extract_all(text, lit(CANDIDATE), 0))
            .withColumn("gaps", when(n_values > 0, split(text, CANDIDATE)))
            .withColumn(
                "scores",
                transform(transform(candidates, extract_features), self.forest.vote),
            )
        )

    def findings(self, docs: DataFrame, path: Column | None = None) -> DataFrame:
        """Scan each text in full and classify its candidates; ``path`` is the text's source path.

        Returns ``doc_id``, the candidate's ``start`` (zero-based, in code points), ``length`` and
        ``value``, its ``score`` from 0 to 1, and ``is_secret``. Null or empty text has no
        candidates. Duplicate rows are reported separately, and null ids are preserved.
        """
        span_lengths = zip_with(
            "gaps", "values", lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = _prefix_sums(span_lengths, F.size("gaps"))
        candidates = arrays_zip("values", "scores", end_offsets.alias("end"))
        length = F.length("values").cast("long")
        return (
            self._scanned(docs, path)
            .select("document.doc_id", inline(candidates))
            .filter(col("values").isNotNull())
            .select(
                "doc_id",
                (col("end") - length).alias("start"),
                length.alias("length"),
                col("values").alias("value"),
                col("scores").alias("score"),
                (col("scores") >= self.threshold).alias("is_secret"),
            )
        )

    def redact(
        self, docs: DataFrame, path: Column | None = None, mask: str = "[SECRET]"
    ) -> DataFrame:
        """Return all rows and columns, with each secret in ``text`` replaced by ``mask``.

        Text that is null or contains no secrets is left unchanged.
        """
        masked_values = zip_with(
            "values",
            "scores",
            lambda value, score: when(score >= self.threshold, mask).otherwise(value),
        )
        parts = zip_with(
            "gaps", masked_values, lambda gap, value: concat_ws("", gap, value)
        )
        text = coalesce(array_join(parts, ""), "document.text")
        redacted = col("document").withField("text", text)
        return (
            self._scanned(docs, path)
            .select(redacted.alias("document"))
            .select("document.*")
        )

    def rescore(self, findings: DataFrame) -> DataFrame:
        """Set ``score`` on findings with the ``fit_scanner`` input schema, for model evaluation."""
        feature_array = features(
            *map(col, ("value", "before", "after", "path")), self.dictionary
        )
        return findings.withColumn(
            "score", transform(array(feature_array), self.forest.vote)[0]
        )


def fit_scanner(
    findings: DataFrame,
    dictionary: tuple[str, ...] = DICTIONARY,
    max_examples: int = 100_000,
    n_trees: int = 25,
    max_depth: int = 9,
) -> SecretScanner:
    """Fit a scanner on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    At most ``max_examples`` rows are sampled by hash. Rows with a null value or label are dropped;
    if none remain, the scanner classifies every candidate as a secret.
    """
    input_columns = ("value", "before", "after", "path")
    examples = (
        findings.select(*input_columns, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .orderBy(xxhash64(*input_columns, "is_secret"))
        .limit(max_examples)
        .select(
            features(*map(col, input_columns), dictionary).alias("features"),
            col("is_secret").cast("boolean").alias("label"),
        )
    )
    with stored_briefly(examples) as stored:
        forest = (
            fit_forest(stored.rows, n_trees, max_depth)
            if stored.n_rows
            else ALWAYS_POSITIVE_FOREST
        )
    return SecretScanner(forest, dictionary)
