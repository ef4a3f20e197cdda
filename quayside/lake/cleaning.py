"""Cleaning transformations for the lake. Both preserve the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    regexp_replace,
    struct,
    unix_micros,
    when,
)

from quayside.functions.text import tidy
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import with_preceding_max
from quayside.products import ID_PREFIX
from quayside.storage.scratch import store


def get_canonical_spellings(lake: DataFrame, column: str) -> DataFrame:
    """Map each value of a column to ``usual``, its most frequent case variant after normalization.

    Ties go to the spelling that sorts first. Values are pre-aggregated, so each is normalized once.
    """
    value_counts = lake.groupBy(column).agg(count("*").alias("n_rows"))
    normalized = value_counts.withColumn("spelling", tidy(col(column)))
    spellings = store(normalized.withColumn("folded", lower("spelling"))).rows
    canonical = (
        spellings.groupBy("folded", "spelling")
        .agg((-F.sum("n_rows")).alias("rank"))
        .groupBy("folded")
        .agg(F.min(struct("rank", "spelling"))["spelling"].alias("usual"))
    )
    return lookup_join(spellings, canonical, ["folded"], "inner").select(
        column, "usual"
    )


def standardize(lake: DataFrame) -> DataFrame:
    """Normalize whitespace, case and Unicode composition in ids, names and categories.

    Names keep their case. The operation is idempotent.
    """
    id_prefix_pattern = rf"^(?i:{ID_PREFIX})(?=[0-9]+\z)"
    cleaned = lookup_join(
        lake, get_canonical_spellings(lake, "p_category"), ["p_category"]
    ).withColumns(
        {
            "p_id": regexp_replace(tidy(col("p_id")), id_prefix_pattern, ID_PREFIX),
            "p_name": tidy(col("p_name")),
            "p_category": col("usual"),
        }
    )
    return cleaned.select(*lake.columns)


def fill_from_earlier(
    lake: DataFrame, fields: Sequence[str] = ("p_name", "p_category", "p_price")
) -> DataFrame:
    """Forward-fill null fields from each product's last non-null value and add ``n_filled``.

    Only original values from rows with a strictly earlier ``written_at`` are used, and ties go to
    the greatest value. Rows without an id are never filled.
    """
    has_id = col("p_id").isNotNull()
    fill_candidates = {
        f"earlier_{name}": when(
            has_id & col(name).isNotNull(), struct("written_at", name)
        )
        for name in fields
    }
    rows = with_preceding_max(
        lake, ["p_id"], unix_micros("written_at"), fill_candidates
    )
    is_filled = (
        col(name).isNull() & col(f"earlier_{name}").isNotNull() for name in fields
    )
    return rows.withColumns(
        {
            **{name: coalesce(name, col(f"earlier_{name}")[name]) for name in fields},
            "n_filled": sum(flag.cast("int") for flag in is_filled),
        }
    ).drop(*fill_candidates)
