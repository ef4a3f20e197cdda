"""Maintain a table of each product's current record and detect changes since a point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.ordered import max_row_per_key
from quayside.operators.shaping import union_by_position
from quayside.products import PRODUCT_COLUMNS, PRODUCTS
from quayside.sources.landing import Landing
from quayside.storage.keyed import KeyedTable
from quayside.streaming.sinks import DEFAULT_TRIGGER, for_each_batch

# Prefer the latest creation date, then the latest seen_at. The remaining columns break ties, so
# the result is deterministic regardless of arrival order or duplicate records.
_PRECEDENCE_COLUMNS = (
    "p_create_date",
    "seen_at",
    "p_price",
    "p_expiry_date",
    "p_name",
    "p_category",
)

_CHANGE_DETECTION_COLUMNS = ("p_name", "p_category", "p_price", "p_expiry_date")


def current_records(*sightings: DataFrame) -> DataFrame:
    """Return the highest-precedence record for each product. Inputs need a ``seen_at`` column."""
    records_with_id = union_by_position(*sightings).filter(col("p_id").isNotNull())
    return max_row_per_key(records_with_id, ["p_id"], _PRECEDENCE_COLUMNS).select(
        *PRODUCT_COLUMNS, "seen_at"
    )


class CurrentProducts:
    """A stored table with one row per product."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, path, ["p_id"])

    def build(self, lake: DataFrame) -> None:
        """Initialize the table from the lake."""
        self.table.replace(
            current_records(lake.withColumnRenamed("written_at", "seen_at"))
        )

    def merge(self, sightings: DataFrame) -> None:
        """Upsert product records. The operation is idempotent."""
        self.table.upsert(current_records(sightings), current_records)

    def follow(
        self, landing: Landing, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Upsert each micro-batch from the three feeds, using ``landed_at`` as ``seen_at``."""
        records = landing.records(self.spark, PRODUCTS, streaming=True)
        updates = records.select(*PRODUCT_COLUMNS, col("landed_at").alias("seen_at"))
        return for_each_batch(
            updates, lambda batch, _: self.merge(batch), checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Read the table."""
        return self.table.read()


def get_changes_since(lake: DataFrame, since: datetime) -> DataFrame:
    """Return the products ``added`` or ``changed`` by rows written at or after ``since``.

    Both states come from one scan and one aggregation, so the two snapshots are never joined.
    """
    record = struct(*_PRECEDENCE_COLUMNS)
    earlier_record = when(col("seen_at") < since, record)
    states = (
        lake.filter(col("p_id").isNotNull())
        .withColumnRenamed("written_at", "seen_at")
        .groupBy("p_id")
        .agg(F.max(earlier_record).alias("old"), F.max(record).alias("new"))
    )
    old, new = col("old"), col("new")
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name)
        for name in _CHANGE_DETECTION_COLUMNS
    )
    return states.select(
        "p_id",
        when(old.isNull(), "added").otherwise("changed").alias("change_kind"),
        when(old.isNotNull(), concat_ws(",", *changed_fields)).alias("changed_fields"),
        old["p_price"].alias("old_price"),
        new["p_price"].alias("new_price"),
    ).filter(~col("changed_fields").eqNullSafe(""))
