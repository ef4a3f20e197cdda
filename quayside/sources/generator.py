"""Synthetic product documents for demos and ingestion load tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, lit, pmod, row_number, xxhash64

from quayside.operators.joins import lookup_join
from quayside.products import ID_PREFIX, format_product_document
from quayside.sources.unpacking import write_files
from quayside.storage.scratch import store

# Ranges of the generated values; all bounds are inclusive.
ID_OFFSET = 1000
MIN_PRICE = 1000
MAX_PRICE = 10000
MAX_START_OFFSET_DAYS = 365
VALID_DAYS = 365


def generate_products(
    vocabulary: DataFrame,
    count: int,
    seed: int,
    base_day: date,
    folder: str | None = None,
) -> DataFrame:
    """Generate ``count`` products, each with a ``file_name`` and its document in ``file_text``.

    ``vocabulary`` holds ``p_category`` and ``p_name`` pairs. A category is sampled first, then a
    name within it. Each sample is a hash of the seed and the product's sequence number, so the
    output does not depend on partitioning. If ``folder`` is set, the documents are written there.
    """
    choices = vocabulary.select("p_category", "p_name").dropna().distinct()
    category_window = Window.partitionBy("p_category").orderBy("p_name")
    names = choices.withColumn("name_no", row_number().over(category_window) - 1)
    categories = store(
        choices.groupBy("p_category")
        .agg(F.count("*").alias("n_names"))
        .withColumn("category_no", row_number().over(Window.orderBy("p_category")) - 1)
    )
    if count and not categories.n_rows:
        raise ValueError("The vocabulary has no category with a name")

    def sample_int(salt: str, n_values: Column | int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "id"), lit(n_values)).cast("int")

    sampled = vocabulary.sparkSession.range(1, count + 1)
    sampled = sampled.withColumn(
        "category_no", sample_int("category", categories.n_rows)
    )
    sampled = lookup_join(sampled, categories, ["category_no"])
    sampled = sampled.withColumn("name_no", sample_int("name", col("n_names")))
    sampled = lookup_join(sampled, names, ["p_category", "name_no"])

    create_date = date_add(
        lit(base_day), sample_int("start", MAX_START_OFFSET_DAYS + 1)
    )
    price = MIN_PRICE + sample_int("price", MAX_PRICE - MIN_PRICE + 1)
    products = sampled.select(
        concat(lit("product_details_"), "id", lit(".txt")).alias("file_name"),
        concat(lit(ID_PREFIX), col("id") + ID_OFFSET).alias("p_id"),
        "p_name",
        "p_category",
        price.cast("double").alias("p_price"),
        create_date.alias("p_create_date"),
        date_add(create_date, VALID_DAYS).alias("p_expiry_date"),
    ).withColumn("file_text", format_product_document())
    if folder:
        write_files(products, folder)
    return products
