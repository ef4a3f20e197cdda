"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from quayside.operators.joins import lookup_join
from quayside.plans import (
    audits,
    cataloging,
    extraction,
    ingestion,
    repairs,
    reporting,
    scans,
)
from quayside.plans.tables import landing
from quayside.products import NAME_LABEL, PRODUCTS
from quayside.sources.decoding import FEEDS
from quayside.sources.repair import read_repaired
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        ingestion.union_sources,
        extraction.parse_documents,
        extraction.render_documents,
        scans.flatten_nested_json,
        repairs.csv_bind_by_header,
        repairs.recover_json_lines,
        repairs.reroute_misfiled_files,
        repairs.split_multi_product_documents,
    ],
)
def test_decoding_avoids_shuffles_and_python_udfs(spark, sample_dir, capsys, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, sample_dir), capsys)
    )


def test_each_file_is_parsed_once(spark, sample_dir, capsys):
    plan = get_physical_plan(
        ingestion.union_sources(spark, sample_dir).dropna(), capsys
    )
    assert (
        plan.count("from_json(ArrayType(StructType(StructField")
        == plan.count("split(")
        == 1
    )


def count_table_scans(table: str, plan: str) -> int:
    return len(re.findall(rf"Location: .*{table}", plan))


def test_no_redundant_table_scans(spark, sample_dir, capsys):
    repaired_df = read_repaired(landing(sample_dir).files(spark), PRODUCTS, NAME_LABEL)
    assert [
        count_table_scans(f"{feed}_files", get_physical_plan(repaired_df, capsys))
        for feed in FEEDS
    ] == [1, 1, 1]
    assert (
        count_table_scans(
            "bronze", get_physical_plan(cataloging.lake_sql(spark, sample_dir), capsys)
        )
        == 2
    )


def test_struct_extractor_udf_is_evaluated_once(spark, sample_dir, capsys):
    plan = get_physical_plan(
        extraction.custom_struct_extractor(spark, sample_dir), capsys
    )
    assert "ArrowEvalPython" in plan and plan.count("read_size(") == 1


def test_late_files_prunes_file_text_column(spark, sample_dir, capsys):
    assert "file_text" not in get_physical_plan(
        audits.late_files(spark, sample_dir), capsys
    )


def test_filters_are_pushed_down(spark, sample_dir, capsys):
    plan = get_physical_plan(reporting.expiring_products(spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(p_expiry_date", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_physical_plan(reporting.top_priced_products(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan


def test_conflicts_are_counted_without_a_join(spark, sample_dir, capsys):
    assert "Join" not in get_physical_plan(
        reporting.overlapping_price_conflicts(spark, sample_dir), capsys
    )


def test_table_over_size_threshold_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.quayside.broadcastBytes", 10_000)
    for n_rows, is_broadcast in ((10, True), (1000, False)):
        plan = get_physical_plan(
            lookup_join(session.range(5), session.range(n_rows), ["id"]), capsys
        )
        assert ("Broadcast" in plan) == is_broadcast
