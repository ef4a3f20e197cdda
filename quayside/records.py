"""Record type specification: the lake schema and how each source format maps to it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType

from quayside.operators.shaping import Extractors

# Lineage columns that the readers add to identify a record's source.
_LINEAGE_COLUMNS = {
    "feed",
    "file_name",
    "file_text",
    "landed_at",
    "modified_at",
    "record_no",
}


@dataclass(frozen=True)
class RecordSpec:
    """Schema and parsing configuration for ingesting one record type.

    Attributes:
        schema: The lake schema. CSV fields are mapped to its columns by position.
        extractors: Per-column extractors for text documents; columns without one are null.
        feed_names: The JSON key and CSV header for each column named differently in the source.
        json_options: Additional options for Spark's JSON parser.
        csv_options: Additional CSV options, using Spark's CSV reader option names.
    """

    schema: StructType
    extractors: Extractors
    feed_names: Mapping[str, str] = field(default_factory=dict)
    json_options: Mapping[str, str] = field(default_factory=dict)
    csv_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        """Fail fast on unknown or reserved names, so a typo cannot fill the lake with nulls."""
        referenced_columns = set(self.feed_names)
        for names in self.extractors:
            referenced_columns.update([names] if isinstance(names, str) else names)
        if unknown := referenced_columns.difference(self.columns):
            raise ValueError(f"The schema has no columns {sorted(unknown)}")
        if reserved := _LINEAGE_COLUMNS.intersection(
            [*self.columns, *self.feed_names.values()]
        ):
            raise ValueError(
                f"The names {sorted(reserved)} are reserved for a record's origin"
            )

    @property
    def columns(self) -> list[str]:
        """The column names in the lake schema."""
        return self.schema.fieldNames()

    @property
    def feed_schema(self) -> StructType:
        """The schema with the source field names used by the JSON and CSV feeds."""
        return StructType(
            [
                StructField(
                    self.feed_names.get(column.name, column.name), column.dataType
                )
                for column in self.schema
            ]
        )
