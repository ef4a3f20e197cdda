"""Tests for the Bloom filter and for filtering documents by a key set too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import avg, coalesce, col, lit

from quayside.llm.bloom import build_bloom_filter
from quayside.llm.groups import row_key, filter_by_keys
from quayside.operators.joins import BROADCAST_BYTES_SETTING, fits_broadcast
from quayside.session import defaults
from quayside.storage.scratch import store
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, corpus

ROWS = [*EDGE_CASE_ROWS, *((n, f"text {n}") for n in range(200, 2200))]


def probe_pass_rates(spark, bloom) -> dict[bool, float]:
    """Return the filter's pass rates for multiples of five (True) and other IDs (False)."""
    probed_df = bloom.probe(spark.range(100_000), "id", "passes")
    pass_rate = avg(col("passes").cast("int"))
    return dict(probed_df.groupBy(col("id") % 5 == 0).agg(pass_rate).collect())


def test_no_false_negatives_and_few_false_positives(spark):
    pass_rates = probe_pass_rates(
        spark, build_bloom_filter(store(spark.range(0, 100_000, 5)), "id")
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.002


def test_size_capped_filter_fits_broadcast_without_false_negatives(spark):
    with defaults(spark, {BROADCAST_BYTES_SETTING: 20_000}):
        bloom = build_bloom_filter(store(spark.range(0, 100_000, 5)), "id")
        assert fits_broadcast(store(bloom.blocks))
    pass_rates = probe_pass_rates(spark, bloom)
    assert pass_rates[True] == 1 and 0.002 < pass_rates[False] < 0.3


def test_empty_filter_rejects_all_keys(spark):
    assert probe_pass_rates(spark, build_bloom_filter(store(spark.range(0)), "id")) == {
        True: 0,
        False: 0,
    }


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bloom_filter_is_applied_before_shuffle(spark, capsys, how):
    docs_df = store(corpus(spark, ROWS)).rows
    is_selected = coalesce("doc_id", lit(0)) % 2 == 0
    keys = store(docs_df.filter(is_selected).select(row_key().alias("row_key")))
    broadcast_limits = {
        BROADCAST_BYTES_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with defaults(spark, broadcast_limits):
        filtered_df = filter_by_keys(docs_df, keys, how)
        plan_nodes = re.findall(
            r"(\w+Join|\bExchange).*\(\d+\)\n", get_physical_plan(filtered_df, capsys)
        )
        assert plan_nodes[:3] == ["ShuffledHashJoin", "Exchange", "BroadcastHashJoin"]
        assert row_multiset(filtered_df) == row_multiset(
            docs_df.filter(is_selected == (how == "left_semi"))
        )
