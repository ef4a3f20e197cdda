"""Roll back a sender's faulty files from the tables they were loaded into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct

from quayside.lake.current import CurrentProducts, current_records
from quayside.lake.loading import LineageTable
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.shaping import first_match
from quayside.products import PRODUCT_COLUMNS
from quayside.storage.scratch import store


def roll_back_files(
    file_filter: Column,
    lineage: LineageTable,
    current: CurrentProducts,
    lake: DataFrame,
) -> DataFrame:
    """Roll back the matching files from both tables and return a report per affected product.

    ``file_filter`` is a condition on ``feed``, ``file_name`` and ``landed_at``. Affected products
    are recomputed from ``lake`` and the remaining files. The lineage table is updated last, so a
    retry after a partial failure finds the same files.

    The report has the ``n_withdrawn`` and ``n_kept`` record counts, the product's corrected row,
    and an ``outcome`` of ``deleted``, ``reverted`` or ``unchanged``.
    """
    file_filter = file_filter.eqNullSafe(True)
    loaded_records = lineage.read()
    affected = store(
        loaded_records.filter(col("p_id").isNotNull())
        .groupBy("p_id")
        .agg(
            count_if(file_filter).alias("n_withdrawn"),
            count_if(~file_filter).alias("n_kept"),
        )
        .filter(col("n_withdrawn") > 0)
    )
    remaining_records = (
        prefilter_by_keys(rows, affected, ["p_id"]).select(
            *PRODUCT_COLUMNS, col(time_column).alias("seen_at")
        )
        for rows, time_column in (
            (lake, "written_at"),
            (loaded_records.filter(~file_filter), "landed_at"),
        )
    )
    restored = current_records(*remaining_records)

    previous_rows = current.table.rows_of(affected)
    current.table.merge(
        affected.rows, lambda _, ids: restored.join(ids, "p_id", "left_semi")
    )
    lineage.remove(file_filter)

    values = struct(*previous_rows.drop("p_id").columns)
    outcome_conditions = {
        "deleted": col("now").isNull(),
        "reverted": col("now") != col("before"),
    }
    outcome = first_match(outcome_conditions, "unchanged").alias("outcome")
    return (
        affected.rows.join(
            previous_rows.select("p_id", values.alias("before")), "p_id", "left"
        )
        .join(
            current.table.rows_of(affected).select("p_id", values.alias("now")),
            "p_id",
            "left",
        )
        .select("p_id", "n_withdrawn", "n_kept", outcome, "now.*")
    )
