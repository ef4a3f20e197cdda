"""Test that results are unchanged when tasks fail midway and are retried, as on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayside.lake.cleaning import fill_from_earlier
from quayside.lake.maintenance import deduplicate_records
from quayside.plans import reporting, upkeep
from quayside.plans.tables import read_lake
from quayside.products import PRODUCT_COLUMNS
from quayside.reports.prices import outlying_prices
from quayside.sources.unpacking import write_files
from quayside.storage.scratch import store
from quayside.storage.versioned import VersionedTable
from tests.comparison import assert_matches_sql


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Make the first attempt of every task fail after emitting some of its rows."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(inject_failure, df.schema)


def test_stored_rows_are_written_and_counted_once(spark):
    stored = store(fail_first_task_attempt(spark.range(1000)))
    assert stored.n_rows == stored.rows.count() == 1000


def test_published_table_has_each_row_exactly_once(spark, awkward_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(
        fail_first_task_attempt(
            deduplicate_records(read_lake(spark, awkward_dir), PRODUCT_COLUMNS)
        )
    )
    assert_matches_sql(table.read(), upkeep.LAKE_DEDUP_SQL, awkward_dir)


def test_unpacked_files_are_complete(spark, tmp_path):
    files_df = spark.range(40).selectExpr(
        "string(id) AS file_name", "repeat(id, 99) AS file_text"
    )
    write_files(fail_first_task_attempt(files_df), str(tmp_path))
    written = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert written == {str(number): str(number) * 99 for number in range(40)}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            fill_from_earlier, upkeep.FILL_MISSING_FIELDS_SQL, id="split windows"
        ),
        pytest.param(outlying_prices, reporting.PRICE_OUTLIERS_SQL, id="salted join"),
    ],
)
def test_hot_keys_are_split_without_data_loss(
    spark, awkward_dir, as_if_large, job, sql
):
    result_df = fail_first_task_attempt(
        job(fail_first_task_attempt(read_lake(spark, awkward_dir)))
    )
    assert_matches_sql(result_df, sql, awkward_dir)
