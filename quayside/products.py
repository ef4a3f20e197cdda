"""Product record schema, text document parsing and formatting, and data quality rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, when
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from quayside.functions.extractors import (
    GROUPED_NUMBER,
    date_range,
    labeled_number,
    labeled_text,
    leading_token,
)
from quayside.functions.text import trim_to_null
from quayside.functions.values import all_of, is_positive
from quayside.operators.shaping import apply_extractors
from quayside.records import RecordSpec

# Field labels in a product document.
NAME_LABEL = "Product:"
CATEGORY_LABEL = "Category:"
PRICE_LABEL = ("Costs", "Rs.")
VALIDITY_LABEL = "Best From"
VALIDITY_SEPARATOR = "to"

ID_PREFIX = "Pr"
VALIDITY_COLUMNS = ("p_create_date", "p_expiry_date")

# Prices with an absolute value at or above this limit are omitted from documents.
_PRINTABLE_PRICE_LIMIT = 1e15

extract_id = leading_token()
extract_name = labeled_text(NAME_LABEL)
extract_category = labeled_text(CATEGORY_LABEL)
extract_price = labeled_number(PRICE_LABEL, adjacent=True)
extract_validity = date_range(VALIDITY_LABEL, VALIDITY_SEPARATOR)

PRODUCTS = RecordSpec(
    schema=StructType(
        [
            StructField("p_id", StringType()),
            StructField("p_name", StringType()),
            StructField("p_category", StringType()),
            StructField("p_price", DoubleType()),
            StructField("p_create_date", DateType()),
            StructField("p_expiry_date", DateType()),
        ]
    ),
    extractors={
        "p_id": extract_id,
        "p_name": extract_name,
        "p_category": extract_category,
        "p_price": extract_price,
        VALIDITY_COLUMNS: extract_validity,
    },
    feed_names={"p_create_date": "p_created_date"},
)

# With this spec, an invalid date in a document fails the batch instead of parsing to null.
STRICT_PRODUCTS = replace(
    PRODUCTS,
    extractors={
        **PRODUCTS.extractors,
        VALIDITY_COLUMNS: date_range(VALIDITY_LABEL, VALIDITY_SEPARATOR, strict=True),
    },
)

# This spec parses document prices in full, including sign, digit grouping and decimals.
FULL_PRICE_PRODUCTS = replace(
    PRODUCTS,
    extractors={
        **PRODUCTS.extractors,
        "p_price": labeled_number(PRICE_LABEL, GROUPED_NUMBER),
    },
)

PRODUCT_COLUMNS = tuple(PRODUCTS.columns)


def is_product_id(text: Column) -> Column:
    """Check whether a string is exactly the id prefix followed by ASCII digits; false for null."""
    return text.isNotNull() & text.rlike(rf"^{ID_PREFIX}[0-9]+\z")


def product_rejection_rules() -> dict[str, Column]:
    """Return product rejection conditions keyed by reason, most severe first."""
    price = col("p_price")
    created = col("p_create_date")
    expires = col("p_expiry_date")
    return {
        "unreadable": all_of(col(name).isNull() for name in PRODUCT_COLUMNS),
        "bad_id": ~is_product_id(col("p_id")),
        "no_name": trim_to_null(col("p_name")).isNull(),
        "no_category": trim_to_null(col("p_category")).isNull(),
        "bad_price": price.isNull() | ~is_positive(price),
        "no_dates": created.isNull() | expires.isNull(),
        "reversed_dates": expires < created,
    }


def format_product_document() -> Column:
    """Format the six product columns as an eight-line document.

    Lines with a null value are omitted. The price is truncated to an integer because only the
    integer part is parsed back from a document.
    """
    price = when(F.abs("p_price") < _PRINTABLE_PRICE_LIMIT, col("p_price")).cast("long")
    blank_line = lit("")

    def format_field(label: str, value: Column) -> Column:
        return concat(lit(label), value.cast("string"))

    return concat_ws(
        "\n",
        col("p_id"),
        format_field(f"{NAME_LABEL} ", col("p_name")),
        blank_line,
        format_field(f"{CATEGORY_LABEL} ", col("p_category")),
        blank_line,
        format_field(" ".join(PRICE_LABEL), price),
        blank_line,
        concat(
            format_field(f"{VALIDITY_LABEL} ", col("p_create_date")),
            format_field(f" {VALIDITY_SEPARATOR} ", col("p_expiry_date")),
        ),
    )


def render_products(records: DataFrame) -> DataFrame:
    """Add ``doc_text`` and a ``survives`` flag for whether all six values round-trip through it."""
    rendered = records.select(
        struct("*").alias("original"), format_product_document().alias("doc_text")
    )
    reparsed = apply_extractors(rendered, PRODUCTS.extractors, text="doc_text")
    is_lossless = all_of(
        col(name).eqNullSafe(col("original")[name]) for name in PRODUCT_COLUMNS
    )
    return reparsed.select("original.*", "doc_text", is_lossless.alias("survives"))
