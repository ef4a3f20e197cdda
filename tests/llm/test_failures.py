"""Tests that operators with state across batches return the same rows when tasks are retried."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.language import fit_profiles
from quayside.llm.packing import pack_documents
from quayside.llm.queries import PACKING_TOKENIZER
from quayside.llm.simhash import near_duplicates
from quayside.llm.suffix_tree import score_documents
from quayside.llm.token_ids import resolve_tokenizer_path
from quayside.plans.tables import read_table
from quayside.session import defaults
from quayside.storage.scratch import store
from tests.helpers import row_multiset
from tests.test_task_failures import fail_first_task_attempt

OPERATORS = {
    "exact copies": exact_duplicates,
    "near copies": near_duplicates,
    "languages": lambda df: df.select("doc_id", fit_profiles(df).identify("text")),
    "suffix tree": lambda df: score_documents(df, col("doc_id") % 5 > 0),
    "packing": lambda df: pack_documents(
        df, resolve_tokenizer_path(PACKING_TOKENIZER), 1
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_unchanged_by_task_retries_and_small_arrow_batches(
    spark, sample_dir, name
):
    docs_df = store(read_table(spark, sample_dir, "documents").repartition(3)).rows
    expected = row_multiset(OPERATORS[name](docs_df))
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert (
            row_multiset(
                fail_first_task_attempt(
                    OPERATORS[name](fail_first_task_attempt(docs_df))
                )
            )
            == expected
        )
