"""Corpus queries over the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size, when

from quayside.llm.batches import prefer_small_batches
from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.language import fit_profiles
from quayside.llm.packing import pack_documents
from quayside.llm.piece_codec import PieceCodec
from quayside.llm.quality import fit_quality_model
from quayside.llm.secret_scan import fit_scanner
from quayside.llm.simhash import near_duplicates
from quayside.llm.starter_findings import generate_synthetic_findings
from quayside.llm.suffix_tree import score_documents
from quayside.llm.token_ids import resolve_tokenizer_path
from quayside.llm.url_filter import (
    ALLOW,
    BLOCK,
    MALFORMED_URL_RULE,
    BLOCKLIST_RULES,
    UrlRule,
    classify_url,
    sort_rules_by_precedence,
    url_host,
    url_path,
)
from quayside.plans.tables import read_table
from quayside.session import repartition_small_scan

GOOD_QUALITY = 0.7
SITE_RULES = (
    UrlRule(ALLOW, "com/"),
    UrlRule(BLOCK, "example.com/en/"),
    UrlRule(ALLOW, "www.example.com/en/"),
    UrlRule(BLOCK, "net/es/"),
    UrlRule(BLOCK, "net/fr/"),
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALISED_TEXT_SQL = _LOWER_ASCII_SQL.format("coalesce(text, '')")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if there are too few files to use all cores."""
    prefer_small_batches(spark)
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    scores = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= GOOD_QUALITY).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word-trigram SimHash fingerprints are within Hamming distance 2."""
    groups = near_duplicates(read_documents(spark, data_dir), shingle_words=3, radius=2)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id,
        {_LOWER_ASCII_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules AS (
    SELECT rule, split_part(rule, '/', 1) AS site, rule[strpos(rule, '/'):] AS folder
    FROM unnest({[rule.pattern for rule in SITE_RULES]}) AS listed(rule)
)
SELECT page_id, host, path, (
    SELECT arg_max(rule, length(rule)) FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)
) AS rule
FROM parts
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, falling back to block wildcards."""
    classification = classify_url(
        "url",
        [*sort_rules_by_precedence(SITE_RULES), MALFORMED_URL_RULE, *BLOCKLIST_RULES],
    )
    is_site_rule = classification["pattern"].isin([rule.pattern for rule in SITE_RULES])
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        when(is_site_rule, classification["pattern"]).alias("rule"),
        classification["verdict"].alias("verdict"),
        when(~is_site_rule, classification["pattern"]).alias("wildcard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum for each piece's ids."""
    docs = read_documents(spark, data_dir)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, capacity=2048
    )
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree, holding out one of five folds from training."""
    scores = score_documents(read_documents(spark, data_dir), training=~in_fold(1, 5))
    return scores.select(
        "doc_id", (~col("training")).alias("held_out"), *scores.columns[2:]
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    prediction = fit_profiles(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_NORMALISED_TEXT_SQL} AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids and check whether decoding restores its text."""
    encoded = PieceCodec(resolve_tokenizer_path(PIECE_MODEL)).encode_checked("text")
    return read_documents(spark, data_dir).select(
        "doc_id",
        encoded["ids"].alias("ids"),
        size(encoded["ids"]).cast("long").alias("n_pieces"),
        encoded["round_trip"].alias("round_trip"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify candidate secrets in the documents, replacing each value with its SHA-256 digest."""
    scanner = fit_scanner(generate_synthetic_findings(spark))
    findings = scanner.findings(
        read_table(spark, data_dir, "documents"), path=col("source")
    )
    return findings.withColumn("value_sha256", sha2("value", 256)).drop("value")
