"""Tests that lake maintenance jobs preserve unaffected data and are safe to rerun."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when, year

from quayside.lake import maintenance
from quayside.lake.cleaning import standardize
from quayside.lake.documents import DocumentTable
from quayside.lake.history import PriceHistory
from quayside.lake.loading import LineageTable
from quayside.lake.maintenance import TieredLake, compact, creation_month
from quayside.plans import ingestion, repairs, upkeep
from quayside.plans.tables import feed_files, landing, read_lake, read_table, table_path
from quayside.storage.filesystem import FileSystem
from quayside.storage.scratch import store
from tests.comparison import assert_matches_sql
from tests.helpers import NOON, row_multiset, data_files

WHOLE_LAKE = "FROM bronze_products"


def test_compaction_preserves_all_rows_and_source_files(spark, awkward_dir, tmp_path):
    source_files = data_files(awkward_dir)
    target = str(tmp_path / "table")
    compact(spark, table_path(awkward_dir, "bronze_products"), target, creation_month())
    assert_matches_sql(
        spark.read.parquet(target).drop("create_month"), WHOLE_LAKE, awkward_dir
    )
    assert data_files(awkward_dir) == source_files
    with pytest.raises(FileExistsError):
        compact(
            spark, table_path(awkward_dir, "bronze_products"), target, creation_month()
        )


def test_compaction_splits_skewed_partition_of_identical_rows(
    spark, tmp_path, either_size
):
    lake = str(tmp_path / "lake")
    target = str(tmp_path / "table")
    create_date = when(col("id") < 100, lit(date(2025, 1, 1))).alias("p_create_date")
    spark.range(10_100).select(create_date).write.parquet(lake)
    compact(
        spark,
        lake,
        target,
        creation_month(),
        target_file_bytes=1,
        min_rows_per_file=1000,
    )
    files = data_files(target)
    files_per_partition = Counter(path.parent.name for path in files)
    assert files_per_partition == {
        "create_month=2025-01": 1,
        "create_month=unknown": 10,
    }
    assert max(pq.read_metadata(path).num_rows for path in files) < 1200


def test_repeated_compaction_preserves_column_added_in_newer_files(spark, tmp_path):
    lake, first_target, second_target = (
        str(tmp_path / name) for name in ("lake", "once", "twice")
    )
    old_schema_df = spark.range(1).select(lit(date(2025, 1, 1)).alias("p_create_date"))
    for df in (old_schema_df, old_schema_df.withColumn("currency", lit("INR"))):
        df.write.mode("append").parquet(lake)
    compact(spark, lake, first_target, creation_month())
    compact(spark, first_target, second_target, creation_month())
    compacted = row_multiset(
        spark.read.parquet(second_target), "create_month", "currency"
    )
    assert compacted == Counter([("2025-01", None), ("2025-01", "INR")])


def test_compaction_with_missing_rows_is_not_published(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "one_task_per_file", lambda df, *_: df.limit(5))
    lake = table_path(awkward_dir, "bronze_products")
    with pytest.raises(RuntimeError, match="wrote 5 rows"):
        compact(spark, lake, str(tmp_path / "table"), creation_month())
    assert not list(tmp_path.iterdir())


def test_archiving_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    lake = TieredLake(spark, str(tmp_path))
    cutoff_date = date(2025, 6, 1)
    lake.append(read_lake(spark, awkward_dir))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "publish_text", lambda *_: 1 / 0)
        lake.archive_expired(cutoff_date)
    assert_matches_sql(lake.read(lake.LIVE).drop("store_name"), WHOLE_LAKE, awkward_dir)

    for _ in range(2):
        TieredLake(spark, str(tmp_path)).archive_expired(cutoff_date)
    for tier, predicate in ((lake.ARCHIVE, "IS TRUE"), (lake.LIVE, "IS NOT TRUE")):
        expected_sql = (
            f"{WHOLE_LAKE} WHERE (p_expiry_date < DATE '{cutoff_date}') {predicate}"
        )
        assert_matches_sql(
            lake.read(tier).drop("store_name"), expected_sql, awkward_dir
        )


def test_reload_overwrites_only_requested_partitions(spark, awkward_dir, tmp_path):
    files_df = landing(awkward_dir).files(spark)
    table = LineageTable(spark, str(tmp_path))
    table.load(files_df)
    loaded_paths = set(table.read().inputFiles())
    table.reload(files_df.limit(0), [date(2025, 6, 16)])
    assert table.read().filter("landed_day = '2025-06-16'").isEmpty()

    table.reload(files_df, [date(2025, 6, 16)])
    replaced_paths = loaded_paths - set(table.read().inputFiles())
    assert replaced_paths and replaced_paths == {
        path for path in loaded_paths if "2025-06-16" in path
    }
    reloaded_df = table.read().drop("landed_at")
    assert_matches_sql(reloaded_df, ingestion.BACKFILL_WITH_LINEAGE_SQL, awkward_dir)


def test_merging_rewrites_is_idempotent(spark, awkward_dir, tmp_path):
    table = DocumentTable(spark, str(tmp_path))
    initial_version = table.build(feed_files(spark, awkward_dir, "text"))
    for _ in range(2):
        table.merge(read_table(spark, awkward_dir, "text_rewrites"))
    merged_df = table.compared_with(initial_version)
    assert_matches_sql(merged_df, repairs.MERGE_REWRITTEN_FILES_SQL, awkward_dir)


def test_merge_ignores_stale_rewrites(spark, tmp_path):
    def make_rewrites(day_offset: int, texts: dict[str, str]):
        rows = [
            (name, NOON + timedelta(day_offset), text) for name, text in texts.items()
        ]
        return spark.createDataFrame(rows, ["file_name", "rewritten_at", "file_text"])

    table = DocumentTable(spark, str(tmp_path))
    table.build(
        make_rewrites(
            0, {"edited": "Pr0", "emptied": "Pr0", "tied": "Pr0", "other": "Pr0"}
        )
    )
    table.merge(make_rewrites(9, {"edited": "Pr9", "emptied": "", "tied": "Pr8"}))
    table.merge(make_rewrites(2, {"edited": "Pr2", "emptied": "Pr2", "other": "Pr2"}))
    table.merge(make_rewrites(9, {"tied": "Pr7"}))
    merged = dict(table.read().select("file_name", "p_id").collect())
    assert merged == {"edited": "Pr9", "tied": "Pr8", "other": "Pr2"}


def test_price_history_merges_out_of_order_rows_idempotently(
    spark, awkward_dir, tmp_path
):
    lake_df = read_lake(spark, awkward_dir)
    history = PriceHistory(spark, str(tmp_path))
    is_recent = year("written_at") == 2025
    history.build(lake_df.filter(is_recent))
    for _ in range(2):
        history.merge(lake_df.filter(~is_recent))
    assert_matches_sql(history.read(), upkeep.PRODUCT_PRICE_HISTORY_SQL, awkward_dir)


def test_standardize_is_idempotent(spark, awkward_dir):
    standardized_df = store(standardize(read_lake(spark, awkward_dir))).rows
    assert_matches_sql(
        standardize(standardized_df), upkeep.LAKE_STANDARDIZE_SQL, awkward_dir
    )
