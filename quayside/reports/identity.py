"""Entity resolution: find records that refer to the same product under different names and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from quayside.functions.text import normalize_for_comparison
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.operators.one_edit import one_edit_pairs
from quayside.products import is_product_id
from quayside.session import repartition_small_scan
from quayside.storage.scratch import store


def find_misspelled_names(lake: DataFrame) -> DataFrame:
    """Return all pairs of trimmed, lowercased names at edit distance 1, with their row counts."""
    name_counts = (
        lake.groupBy(normalize_for_comparison(F.col("p_name")).alias("name"))
        .agg(count("*").alias("n_rows"))
        .filter(F.col("name").isNotNull())
    )
    return one_edit_pairs(
        repartition_small_scan(store(name_counts).rows), "name"
    ).select(
        *(
            F.col(side)[col].alias(f"{col}_{side}")
            for col in name_counts.columns
            for side in "ab"
        )
    )


def build_identity_groups(lake: DataFrame, min_rows: int = 2) -> DataFrame:
    """Group valid product ids into connected components, linked transitively by shared names.

    An (id, name) pair must occur in at least ``min_rows`` rows, so one misparsed row cannot merge
    two products. Each id is linked only to the minimum id for that name, avoiding all-pairs edges.
    """
    id_name_counts = store(
        lake.filter(is_product_id(F.col("p_id")))
        .groupBy(
            F.col("p_id").alias("node"),
            normalize_for_comparison(F.col("p_name")).alias("name"),
        )
        .agg(count("*").alias("n_rows"))
    ).rows
    frequent_pairs = id_name_counts.filter(
        F.col("name").isNotNull() & (F.col("n_rows") >= min_rows)
    )
    shared_names = (
        frequent_pairs.groupBy("name")
        .agg(F.min("node").alias("other"), count("*").alias("n_bearers"))
        .filter(F.col("n_bearers") > 1)
    )
    components = connected_components(
        lookup_join(frequent_pairs, shared_names, ["name"], "inner")
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_assignments = lookup_join(components, groups, ["component"])
    return (
        id_name_counts.select("node")
        .distinct()
        .join(group_assignments, "node", "left")
        .select(
            F.col("node").alias("p_id"),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
