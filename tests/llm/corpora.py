"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    score fingerprint count row_key document values gaps features path partition training label
    component first block rank n bytes digest ids
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sa vo ne"
) -> str:
    """Generate ``n_words`` pseudo-random words from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Two words",
    "two  WORDS ",
    "12 345 !?",
    "ÉCOLE école İstanbul ǅ ß",
    "日本語のテキスト 😀😀 \U0010ffff",
    "nul\0byte\x0bvertical\x0cfeed\x1cfile\x85next\xa0 \xa0hard \u2003em \u3000",
    "it's  they'll   <|endoftext|> <s>\n\n  indented\r\n",
    "x" * 3000,
    "again " * 500,
    LONG_TEXT,
]
# Includes a duplicate row, an ID shared by two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_text(1, 40)),
    (100, generate_text(1, 40)),
    (101, generate_text(2, 40)),
    (101, generate_text(3, 40)),
    (None, generate_text(4, 40)),
    (None, None),
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: lit(name) for name in CLASHING_NAMES}
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def evaluate_on_texts(
    spark: SparkSession, texts: Iterable[str | None], expr: Column
) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    rows = corpus(spark, enumerate(texts)).select("doc_id", expr).collect()
    return [result for _, result in sorted(rows, key=lambda row: row[0])]


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall("[^\x20\x09-\x0d]+", lower_ascii(text))
