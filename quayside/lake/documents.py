"""Maintain one record per text file, including edits that append-only ingestion cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from quayside.operators.ordered import max_row_per_key
from quayside.operators.shaping import apply_extractors, conform_to_schema, first_match
from quayside.products import PRODUCTS
from quayside.records import RecordSpec
from quayside.sources.decoding import is_hidden, filter_readable_files
from quayside.storage.keyed import KeyedTable
from quayside.storage.versioned import Version

_LAST_SAVE_FIELDS = ["rewritten_at", "file_text"]
_RECORDS_SQL = "SELECT * EXCEPT (last_save) FROM {rows} WHERE last_save.file_text IS DISTINCT FROM ''"


class DocumentTable:
    """A stored table of parsed documents, keyed by ``file_name``.

    Each file's latest rewrite is stored in the hidden ``last_save`` column, as a tombstone if it
    emptied the file, so that an older rewrite arriving late cannot overwrite it.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: RecordSpec = PRODUCTS
    ) -> None:
        self.table = KeyedTable(spark, path, ["file_name"], shown_as=_RECORDS_SQL)
        self._spec = spec

    def build(self, files: DataFrame) -> Version:
        """Initialize the table from the files as they landed and return the new version."""
        null_last_save = lit(None).cast(
            "struct<rewritten_at: timestamp, file_text: string>"
        )
        records = self._parse(
            filter_readable_files(files).withColumn("last_save", null_last_save)
        )
        self.table.replace(records.hint("rebalance"))
        return self.table.versions.newest()

    def merge(self, rewrites: DataFrame) -> None:
        """Apply each file's latest rewrite by ``rewritten_at``; ties go to the greatest text.

        The parsed record is upserted, and the row of an emptied file is soft-deleted. Only the
        latest text of each file is parsed. The result is independent of merge order.
        """

        def resolve_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = updates.unionByName(existing.select("file_name", "last_save.*"))
            latest = max_row_per_key(combined, ["file_name"], _LAST_SAVE_FIELDS)
            return self._parse(
                latest.withColumn("last_save", struct(*_LAST_SAVE_FIELDS))
            )

        latest_rewrites = max_row_per_key(
            rewrites.filter(~is_hidden()), ["file_name"], _LAST_SAVE_FIELDS
        )
        self.table.merge(latest_rewrites, resolve_latest)

    def read(self) -> DataFrame:
        """Read the table."""
        return self.table.read()

    def compared_with(self, base_version: Version) -> DataFrame:
        """Read the table with each row's change type since ``base_version`` as ``outcome``."""
        record = struct(*self._spec.columns)
        previous_record = col("former")
        baseline = self.table.read(base_version).select(
            "file_name", record.alias("former")
        )
        outcome_conditions = {
            "inserted": previous_record.isNull(),
            "updated": record != previous_record,
        }
        joined = self.read().join(baseline, "file_name", "left")
        return joined.withColumn(
            "outcome", first_match(outcome_conditions, "unchanged")
        ).drop("former")

    def _parse(self, files: DataFrame) -> DataFrame:
        metadata_fields = [files.schema[name] for name in ("file_name", "last_save")]
        parsed = apply_extractors(files, self._spec.extractors)
        return conform_to_schema(
            parsed, StructType([*metadata_fields, *self._spec.schema])
        )
