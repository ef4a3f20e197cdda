"""Maintain each product's price history (SCD Type 2) from new and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lag

from quayside.functions.values import is_finite
from quayside.operators.ordered import max_row_per_key
from quayside.storage.keyed import KeyedTable

_VERSIONS_SQL = """
SELECT p_id, version_no, p_price, p_create_date AS valid_from, valid_until FROM {rows} WHERE starts
"""


def _get_latest_daily_prices(rows: DataFrame) -> DataFrame:
    """Return the most recently written price for each product and date."""
    valid_rows = rows.filter(
        col("p_id").isNotNull()
        & col("p_create_date").isNotNull()
        & is_finite(col("p_price"))
    )
    return max_row_per_key(
        valid_rows, ["p_id", "p_create_date"], ["written_at", "p_price"]
    )


def _flag_version_starts(daily_prices: DataFrame) -> DataFrame:
    """Flag the dates that start a version. A product's window has at most one row per day."""
    date_window = Window.partitionBy("p_id").orderBy("p_create_date")
    running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    next_start = expr("lead(CASE WHEN starts THEN p_create_date END) IGNORE NULLS")
    is_version_start = ~lag("p_price").over(date_window).eqNullSafe(col("p_price"))
    return daily_prices.withColumn("starts", is_version_start).withColumns(
        {
            "version_no": count_if("starts").over(running_window).cast("int"),
            "valid_until": next_start.over(date_window),
        }
    )


class PriceHistory:
    """A stored history in which consecutive dates with equal prices form one version.

    A late-arriving row can split, merge or reprice versions. To support this without rescanning
    the lake, the table stores every priced date of a version, not just its start date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["p_id"], shown_as=_VERSIONS_SQL)

    def build(self, lake: DataFrame) -> None:
        """Initialize the history from lake rows."""
        self.table.replace(_flag_version_starts(_get_latest_daily_prices(lake)))

    def merge(self, rows: DataFrame) -> None:
        """Merge lake rows into the history. The operation is idempotent and order-independent.

        Only the affected products are recomputed.
        """

        def rebuild_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return _flag_version_starts(
                _get_latest_daily_prices(
                    updates.union(existing.select(*updates.columns))
                )
            )

        self.table.merge(_get_latest_daily_prices(rows), rebuild_versions)

    def read(self) -> DataFrame:
        """Return one row per version; ``valid_until`` is exclusive, and null for the latest."""
        return self.table.read()
