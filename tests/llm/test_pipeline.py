"""Test the corpus pipeline by stage and end to end, and every query on edge-case tables."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, nullif, when
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.token_ids import resolve_tokenizer_path
from quayside.plans.tables import read_table
from tests.helpers import row_multiset
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, generate_text

# Fake credential, used only for testing.
FAKE_SECRET = 'token = "5be19c07d3a84f62e0b7c9146a2df8305c7e1b94"'
ROWS = [
    (1, None),
    (2, "12 345"),
    (3, "Ελληνικά χωρίς ετικέτα"),
    (4, generate_text(1, 80)),
    (5, generate_text(1, 80).upper()),
    (6, generate_text(2, 3000)),
    (7, f"{generate_text(2, 3000)} ka"),
    (8, f"{generate_text(3, 200)} {FAKE_SECRET}"),
    (9, LONG_TEXT),
    (10, generate_text(4, 80)),
    (10, generate_text(4, 80)),
    (None, generate_text(5, 80)),
]
QUERIES = [
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.predicted_languages,
    queries.exact_duplicate_groups,
    queries.piece_round_trips,
]


def write_folder(spark, data_dir, rows) -> str:
    docs_df = corpus(spark, rows).withColumns(
        {
            "lang": when(col("doc_id") > 3, "aa"),
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
        }
    )
    tables = {
        "documents": docs_df,
        "labels": docs_df.select(
            "doc_id", nullif(col("doc_id") % 3, lit(2)).alias("quality")
        ),
        "pages": docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "url"}),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_stage_outputs_and_end_to_end_run(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path, ROWS)
    input_df = docs_df = read_table(spark, data_dir, "documents")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in docs_df.select("doc_id").collect())
        )
    assert doc_ids_by_stage[:4] == [
        [0, 4, 5, 6, 7, 8, 9, 10, 10],
        [0, 5, 6, 7, 8, 9, 10],
        [0, 5, 6, 8, 9, 10],
        [0, 5, 6, 8, 9, 10],
    ]
    masked_row = (
        spark.read.parquet(f"{tmp_path}/secret_scan").filter("doc_id = 8").first()
    )
    assert masked_row.text == f'{generate_text(3, 200)} token = "[SECRET]"'
    assert masked_row.n_chars == len(masked_row.text)

    ids = b"".join(
        piece.ids for piece in sorted(docs_df.filter("doc_id = 8").collect())
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == masked_row.text
    corpus_pipeline.main([data_dir, f"{tmp_path}/whole"])
    output_df = spark.read.parquet(f"{tmp_path}/whole")
    assert (
        row_multiset(output_df, "doc_id", "doc_tokens").keys()
        == row_multiset(docs_df, "doc_id", "doc_tokens").keys()
    )


def test_clean_sample_documents_pass_language_identification(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    filtered_df = corpus_pipeline.identify_language(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    clean_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    assert clean_df.join(filtered_df, "doc_id", "left_anti").isEmpty()


def test_readme_example(spark, sample_dir, capsys):
    readme = Path(corpus_pipeline.__file__).with_name("README.md").read_text()
    example = re.search("## Training data.*?```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"spark": spark, "root": sample_dir})
    assert re.search(r"\|good\|\D+1\d\d\|", capsys.readouterr().out)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("nothing"), [])


@pytest.mark.parametrize("query", QUERIES)
def test_queries_preserve_row_count_on_edge_cases(spark, odd_folder, query):
    table = "pages" if query is queries.url_verdicts else "documents"
    assert (
        len(query(spark, odd_folder).collect())
        == read_table(spark, odd_folder, table).count()
    )


@pytest.mark.parametrize(
    "query",
    [*QUERIES, queries.packed_pieces, queries.secret_findings, corpus_pipeline.run],
)
def test_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
