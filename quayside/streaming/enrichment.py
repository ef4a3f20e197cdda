"""Enrich streaming records with product price history from the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.values import is_finite
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.ordered import as_of_join, max_row_per_key
from quayside.storage.scratch import store, stored_briefly
from quayside.streaming.sinks import DEFAULT_TRIGGER, BatchLake, for_each_batch

_MIN_EPOCH_DAY = -(2**31)


def _to_epoch_day(date_col: str) -> Column:
    return coalesce(unix_date(date_col), lit(_MIN_EPOCH_DAY))


def build_price_history(lake: DataFrame) -> DataFrame:
    """Return the latest price per product and day, plus a null-date sentinel row per product.

    The sentinel sorts before every date, so the as-of join always matches a known product.
    """
    products_df = lake.filter(col("p_id").isNotNull())
    valid_prices_df = products_df.filter(
        col("p_create_date").isNotNull() & is_finite(col("p_price"))
    )
    daily_df = max_row_per_key(
        valid_prices_df, ["p_id", "p_create_date"], ["written_at", "p_price"]
    ).select(
        "p_id",
        col("p_price").alias("lake_price"),
        col("p_create_date").alias("lake_date"),
    )
    history_df = daily_df.unionByName(
        products_df.select("p_id").distinct(), allowMissingColumns=True
    )
    return history_df.select(
        "p_id", lit(True).alias("known_id"), "lake_price", "lake_date"
    )


def with_lake_prices(records: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add ``known_id``, plus the ``lake_price`` and ``lake_date`` as of ``p_create_date``."""
    enriched_df = as_of_join(
        records,
        prices_df,
        ["p_id"],
        _to_epoch_day("p_create_date"),
        _to_epoch_day("lake_date"),
    )
    return enriched_df.withColumn("known_id", col("known_id").isNotNull())


def enrich_from_lake(
    records: DataFrame,
    lake: DataFrame,
    output: BatchLake,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Enrich a stream using ``with_lake_prices`` and append the results to ``output``.

    The price history is built once at startup and materialized in product ID order. Each
    micro-batch scans its ID range once and shuffles only the history rows that match its IDs.
    """
    output.resume(checkpoint)
    prices_df = store(build_price_history(lake).orderBy("p_id")).rows

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        id_bounds = {"least": F.min("p_id"), "greatest": F.max("p_id")}
        with (
            stored_briefly(batch_df) as batch,
            stored_briefly(
                batch.rows.select("p_id").distinct(), **id_bounds
            ) as product_ids,
        ):
            in_range_df = prices_df.filter(
                col("p_id").between(*product_ids.figures.values())
            )
            with stored_briefly(
                prefilter_by_keys(in_range_df, product_ids, ["p_id"])
            ) as batch_prices:
                output.append(with_lake_prices(batch.rows, batch_prices.rows), batch_id)

    return for_each_batch(records, process_batch, checkpoint, trigger)
