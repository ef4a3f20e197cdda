"""Tests for registering lakes as catalog tables and querying them with SQL."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from quayside import DRAIN, LakeDatabase, ingest
from quayside.audits.columns import profile_columns
from quayside.lake.loading import append_to_lake
from quayside.plans.tables import create_temp_database
from quayside.storage.catalog import SchemaConflict
from quayside.streaming.sinks import COMMIT_LOG
from tests.helpers import (
    row_multiset,
    data_files,
    create_empty_landing,
    remove_last_log_entry,
    values,
)


@pytest.fixture
def lake(spark, tmp_path) -> str:
    path = str(tmp_path / "it's a lake")
    append_to_lake(spark.range(2), path)
    return path


@pytest.fixture
def database(spark, lake) -> LakeDatabase:
    database = create_temp_database(spark)
    database.register("things", lake)
    return database


def test_register_is_idempotent_across_sessions(spark, lake, database):
    files = data_files(lake)
    new_session_db = LakeDatabase(spark.newSession(), database.name)
    new_session_db.register("things", lake)
    assert new_session_db.columns("things") == {"id": "bigint"}
    assert values(new_session_db.table("things"), "id") == [0, 1]
    assert data_files(lake) == files


def test_drop_table_preserves_data_files(lake, database):
    files = data_files(lake)
    database.sql("DROP TABLE things")
    assert data_files(lake) == files


def test_each_query_sees_the_latest_rows(spark, lake, database):
    assert values(database.sql("SELECT id FROM things"), "id") == [0, 1]
    append_to_lake(spark.newSession().range(2, 3), lake)
    assert values(database.sql("SELECT id FROM things"), "id") == [0, 1, 2]
    assert spark.catalog.currentDatabase() == "default"


def test_query_parameters_prevent_sql_injection(database):
    # Synthetic SQL injection payload.
    payload = "x' OR 1 = 1 --"
    result_df = database.sql(
        "SELECT :text FROM things WHERE id = :id", {"text": payload, "id": 1}
    )
    assert result_df.collect() == [(payload,)]


def test_added_column_is_null_in_older_files(spark, lake, database):
    original_files = data_files(lake)
    append_to_lake(spark.range(2, 3).withColumn("unit", lit("kg")), lake)
    database.register("things", lake)
    assert database.columns("things") == {"id": "bigint", "unit": "string"}
    assert set(row_multiset(database.table("things"))) == {
        (0, None),
        (1, None),
        (2, "kg"),
    }
    assert original_files.items() < data_files(lake).items()


def test_register_rejects_conflicting_column_types(spark, tmp_path, lake, database):
    string_id_df = spark.range(1).select(col("id").cast("string"))
    for path in (str(tmp_path / "other"), lake):
        append_to_lake(string_id_df, path)
        with pytest.raises(SchemaConflict):
            database.register("things", path)
    assert database.columns("things") == {"id": "bigint"}


def test_new_partitions_are_discovered(spark, tmp_path, database):
    lake = str(tmp_path / "partitioned")
    for day in (1, 2):
        spark.range(1).withColumn("day", lit(day)).write.parquet(lake, "append", "day")
        if day == 1:
            database.register("daily", lake)
        assert database.sql("SELECT max(day) FROM daily").first()[0] == day


def test_register_updates_partitioned_table_location(spark, tmp_path, database):
    for version in (1, 2):
        lake = str(tmp_path / f"compacted-{version}")
        df = spark.range(version, version + 1).withColumn("day", lit(1))
        df.write.partitionBy("day").parquet(lake)
        database.register("daily", lake)
        assert values(database.table("daily"), "id") == [version]


def test_register_at_same_location_does_not_drop_table(lake, database):
    database.sql("ALTER TABLE things SET TBLPROPERTIES (team = 'pricing')")
    database.register("things", lake + "/")
    assert database.sql("SHOW TBLPROPERTIES things (team)").first().value == "pricing"


def test_profile_covers_all_columns_of_wide_table(spark):
    wide_df = spark.range(100).select(
        *((col("id") % n).alias(f"mod.{n}") for n in range(1, 71))
    )
    profile = row_multiset(
        profile_columns(wide_df), "column_name", "n_rows", "n_distinct", "max_number"
    )
    assert profile == {(f"mod.{n}", 100, n, n - 1): 1 for n in range(1, 71)}


def test_views_are_queryable_and_not_replaced_by_register(lake, database):
    database.sql("CREATE VIEW odd AS SELECT id FROM things WHERE id = 1")
    assert values(database.sql("SELECT id FROM odd"), "id") == [1]
    with pytest.raises(ValueError, match="not a table over a lake"):
        database.register("odd", lake)


@pytest.mark.parametrize("partition_by", [[], ["p_id"]])
def test_table_reads_only_committed_streaming_batches(
    spark, tmp_path, database, partition_by
):
    landing = create_empty_landing(tmp_path)
    lake = str(tmp_path / "streamed")
    checkpoint = str(tmp_path / "checkpoint")
    for p_id in ("Pr1", "Pr2"):
        (tmp_path / "text" / p_id).write_text(p_id)
        query = ingest(
            spark, landing, lake, checkpoint, DRAIN, partition_by=partition_by
        )
        query.awaitTermination()
    remove_last_log_entry(f"{lake}/{COMMIT_LOG}")
    database.register("products", lake)
    assert values(database.table("products"), "p_id") == ["Pr1"]
