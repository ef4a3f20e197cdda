"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory.

All stages accept arbitrary rows. A null id or source is treated as a regular value, and null text
is treated as empty. Duplicate rows are handled identically, and both deduplication stages keep a
single copy. Extra columns pass through all stages but the last, and empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quayside.llm.batches import prefer_small_batches
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.language import fit_profiles, filter_by_language
from quayside.llm.packing import pack_documents
from quayside.llm.queries import END_ID, PACKING_TOKENIZER
from quayside.llm.secret_scan import fit_scanner
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.starter_findings import generate_synthetic_findings
from quayside.llm.token_ids import resolve_tokenizer_path
from quayside.plans.tables import read_table
from quayside.session import build_session, repartition_small_scan
from quayside.storage.scratch import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Documents whose text is null or has no letters are dropped. Unlabelled documents can be kept,
    but if the corpus has no labels at all, no language can be identified and the result is empty.
    """
    prefer_small_batches(spark)
    docs = repartition_small_scan(docs)
    return filter_by_language(docs, fit_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    prefer_small_batches(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per cluster."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped."""
    redacted_df = fit_scanner(generate_synthetic_findings(spark)).redact(
        docs, path=col("source")
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids."""
    prefer_small_batches(spark)
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, capacity=2048
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most one stage. The output is deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = store(stage(spark, docs, sf_dir))
        if previous:
            previous.folder.remove()
        docs, previous = materialized.rows, materialized
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Pack the documents of a data folder into a new Parquet folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
