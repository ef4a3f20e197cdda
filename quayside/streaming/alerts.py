"""Streaming alerts on price jumps.

Spark's stateful operators would send all rows for a hot product key through one task. Instead,
each micro-batch is compared using window functions that split skewed keys, and the latest price
of each product is kept in a state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.values import is_positive
from quayside.operators.ordered import with_preceding_max, max_row_per_key
from quayside.operators.shaping import union_by_position
from quayside.storage.keyed import KeyedTable
from quayside.storage.scratch import stored_briefly
from quayside.streaming.sinks import DEFAULT_TRIGGER, BatchLake, for_each_batch


def detect_price_jumps(observations: DataFrame, tolerance: float) -> DataFrame:
    """Return observations where a product's relative price change exceeds ``tolerance``."""
    with_previous_df = with_preceding_max(
        observations,
        ["p_id"],
        unix_micros("written_at"),
        {"previous": struct("written_at", "p_price")},
    )
    price = col("p_price")
    previous_price = col("previous.p_price")
    return with_previous_df.filter(
        (price > previous_price * (1 + tolerance))
        | (price < previous_price * (1 - tolerance))
    ).select(
        *observations.columns,
        previous_price.alias("previous_price"),
        col("previous.written_at").alias("previous_at"),
    )


def _get_latest_prices(*observations: DataFrame) -> DataFrame:
    return max_row_per_key(
        union_by_position(*observations), ["p_id"], ["written_at", "p_price"]
    )


def alert_on_price_jumps(
    lake_rows: DataFrame,
    alerts: BatchLake,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    tolerance: float = 0.25,
) -> StreamingQuery:
    """Append an alert whenever a product's price changes by more than the fraction ``tolerance``.

    Rows must arrive in ``written_at`` order, with equal timestamps in the same micro-batch.
    An observation is a product's maximum positive price at one timestamp. The latest observations
    are stored under the checkpoint directory and updated only after a batch's alerts are committed,
    so a crash at any point neither loses nor duplicates an alert.
    """
    alerts.resume(checkpoint)
    last_prices = KeyedTable(
        lake_rows.sparkSession, f"{checkpoint}/last_prices", ["p_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations_df = batch_df.groupBy("p_id", "written_at").agg(
            F.max("p_price").alias("p_price")
        )
        with stored_briefly(observations_df) as new_prices:
            history_df = new_prices.rows.withColumn("is_new", lit(True))
            if last_prices.exists():
                previous_df = last_prices.rows_of(new_prices)
                history_df = history_df.unionByName(
                    previous_df.withColumn("is_new", lit(False))
                )
            alerts.append(
                detect_price_jumps(history_df, tolerance)
                .filter("is_new")
                .drop("is_new"),
                batch_id,
            )
            last_prices.upsert(_get_latest_prices(new_prices.rows), _get_latest_prices)

    valid_prices_df = lake_rows.select("p_id", "written_at", "p_price").filter(
        col("p_id").isNotNull() & is_positive(col("p_price"))
    )
    return for_each_batch(valid_prices_df, process_batch, checkpoint, trigger)
