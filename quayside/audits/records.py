"""Pre-load audits of landed records. Each takes the output of ``Landing.records``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.text import trim_to_null
from quayside.functions.values import any_of, finite, utc_date
from quayside.operators.joins import lookup_join, estimate_subset_size
from quayside.operators.shaping import first_match
from quayside.products import PRODUCT_COLUMNS
from quayside.sources.decoding import FEEDS
from quayside.storage.scratch import store

# Doubles this large have no fractional part and may overflow the integer that ``floor`` returns.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53


def field_completeness(records: DataFrame, schema: StructType) -> DataFrame:
    """Count null and blank (empty or only spaces) values per feed, UTC day and field."""

    def count_missing(field: StructField) -> Column:
        value = col(field.name)
        is_blank = (
            trim(value) == "" if isinstance(field.dataType, StringType) else lit(False)
        )
        return struct(
            lit(field.name).alias("field_name"),
            count("*").alias("n_records"),
            count_if(value.isNull()).alias("n_null"),
            count_if(is_blank).alias("n_blank"),
        )

    n_populated = col("n_records") - col("n_null") - col("n_blank")
    return (
        records.groupBy("feed", utc_date(col("landed_at")).alias("landed_day"))
        .agg(array(*map(count_missing, schema)).alias("fields"))
        .select("feed", "landed_day", inline("fields"))
        .withColumn("filled_share", n_populated / col("n_records"))
    )


def find_feed_conflicts(records: DataFrame) -> DataFrame:
    """Find product versions, keyed by id and creation date, with conflicting values across feeds.

    Prices are compared as integers, because text documents drop the decimals.
    """
    key_columns = ["p_id", "p_create_date"]
    price = finite(col("p_price"))
    compare_exprs = {
        "n_names": trim_to_null(col("p_name")),
        "n_categories": trim_to_null(col("p_category")),
        "n_prices": when(
            F.abs(price) < _DOUBLE_EXACT_INT_LIMIT, floor(price)
        ).otherwise(price),
        "n_expiries": col("p_expiry_date"),
    }
    feed_bit = coalesce(
        *(when(col("feed") == feed, 2**i) for i, feed in enumerate(FEEDS))
    )
    variants_df = (
        records.dropna(subset=key_columns)
        .groupBy(
            *key_columns, *(value.alias(name) for name, value in compare_exprs.items())
        )
        .agg(bit_or(feed_bit).alias("feeds"), count("*").alias("copies"))
    )
    return (
        variants_df.groupBy(*key_columns)
        .agg(
            bit_count(bit_or("feeds")).alias("n_feeds"),
            F.sum("copies").alias("n_records"),
            *(count_distinct(name).alias(name) for name in compare_exprs),
        )
        .filter((col("n_feeds") > 1) & any_of(col(name) > 1 for name in compare_exprs))
    )


def reconcile(records: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Classify each distinct record as ``present`` in the lake, ``revised`` or ``new``.

    The lake is far larger than an incoming batch, so it is first filtered to the incoming ids.
    The join key is a hash of the id, so null ids match too.
    """
    source_counts = store(
        records.groupBy(*PRODUCT_COLUMNS).agg(count("*").alias("n_in_feeds"))
    )
    id_hash = xxhash64("p_id").alias("id_hash")
    source_keys_df = estimate_subset_size(
        source_counts, source_counts.rows.select(id_hash).distinct()
    )
    lake_counts = store(
        lookup_join(
            lake_df.select(*PRODUCT_COLUMNS, id_hash),
            source_keys_df,
            ["id_hash"],
            "inner",
        )
        .groupBy(*PRODUCT_COLUMNS)
        .agg(count("*").alias("n_in_lake"))
    )
    counts_df = (
        source_counts.rows.unionByName(lake_counts.rows, allowMissingColumns=True)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.max("n_in_feeds").alias("n_in_feeds"),
            coalesce(F.max("n_in_lake"), lit(0)).alias("n_in_lake"),
        )
        .filter(col("n_in_feeds").isNotNull())
    )
    existing_ids_df = estimate_subset_size(
        lake_counts,
        lake_counts.rows.select("p_id", lit(True).alias("is_known")).distinct(),
    )
    status = first_match(
        {"present": col("n_in_lake") > 0, "revised": col("is_known")}, "new"
    )
    return lookup_join(
        counts_df, existing_ids_df, ["p_id"], sample_from=source_counts.rows
    ).select(*counts_df.columns, status.alias("verdict"))
