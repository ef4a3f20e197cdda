"""Test every named query against its reference SQL."""

from __future__ import annotations

import pytest

from quayside.plans.listing import discover_queries
from tests.comparison import check_query

QUERIES = discover_queries()

# These queries return estimates, predictions or random data and are tested separately.
WITHOUT_SQL = [
    "approx_distinct_products",
    "approx_frequent_products",
    "approx_price_quantiles",
    "extract_free_form_fields",
    "generate_text_feed",
    "predict_missing_category",
    "predict_missing_price",
]
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]

# These queries use different plans depending on input size and skew.
SIZE_DEPENDENT = [
    "category_price_index",
    "current_products_upsert",
    "fill_missing_fields",
    "lake_compact",
    "lake_standardize",
    "late_files",
    "merge_rewritten_files",
    "price_outliers",
    "price_tiers",
    "product_identity_groups",
    "product_price_history",
    "reconcile_feeds_with_lake",
    "resent_files",
    "stream_cross_feed_match",
    "stream_enrich_from_lake",
    "stream_price_alerts",
    "withdraw_delivery",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_sample_tables(spark, sample_dir, name):
    check_query(spark, name, sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_case_tables(spark, awkward_dir, name):
    check_query(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_hot_keys_without_broadcasts(spark, awkward_dir, as_if_large, name):
    check_query(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        check_query(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
