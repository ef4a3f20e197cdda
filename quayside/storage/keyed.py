"""Upserts and deletes by key on a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.operators.joins import distinct_keys
from quayside.operators.shaping import quote
from quayside.storage.scratch import MaterializedResult, stored_briefly
from quayside.storage.versioned import ALL_ROWS, Version, VersionedTable

# Merge function: (existing rows for the changed keys, changes) -> new rows for those keys.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

_LAYER = "merge_layer"
_DELETED = "is_deleted"
# A layer is not compacted while its row count exceeds this multiple of all newer layers combined.
_GROWTH_FACTOR = 2


class KeyedTable:
    """A versioned merge-on-read table that writes only the rows of changed, non-null keys.

    Each merge adds a layer, and reads resolve each key to the newest layer that contains it. Older
    layers that are not much larger than the new layer are compacted into it. This keeps the layer
    count low, and a row is rewritten only when its layer grows by at least 50%.

    ``shown_as`` is a SQL template over ``{rows}`` that defines the view for readers and the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        shown_as: str = ALL_ROWS,
    ) -> None:
        self.versions = VersionedTable(spark, path, partition_by=[_LAYER])
        self._key = list(key)
        self._shown_as = shown_as

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current() is not None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = version or self.versions.newest()
        return self.versions.spark.sql(
            version.view, rows=self.versions.read(version=version)
        )

    def rows_of(
        self, keys: MaterializedResult, version: Version | None = None
    ) -> DataFrame:
        """Look up the stored rows for ``keys``. A small key set avoids shuffling other rows."""
        version = version or self.versions.newest()
        keys_df = distinct_keys(keys, self._key)
        matched_df = self.versions.read(version=version).join(
            keys_df, self._key, "left_semi"
        )
        return self.versions.spark.sql(
            self._live_sql(len(version.notes["layers"])), rows=matched_df
        )

    def replace(self, rows: DataFrame, **metadata: object) -> None:
        """Overwrite the table with ``rows``, writing one file per DataFrame partition."""
        self._publish(
            rows.withColumn(_DELETED, lit(False)), [], self.versions.current(), metadata
        )

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Combine = lambda _, changes_df: changes_df,
        **metadata: object,
    ) -> None:
        """Upsert rows that match the table's schema, creating the table if needed.

        By default, incoming rows replace existing rows with the same key.
        """
        if self.exists():
            self.merge(rows, merge_fn, **metadata)
        else:
            self.replace(rows.hint("rebalance"), **metadata)

    def merge(
        self, changes_df: DataFrame, merge_fn: Combine, **metadata: object
    ) -> None:
        """Replace the rows for each key in ``changes_df`` with the output of ``merge_fn``.

        Keys missing from that output are deleted. ``metadata`` is committed with the new version.
        """
        base = self.versions.newest()
        with stored_briefly(changes_df) as changes:
            if not (changes.n_rows or metadata):
                return
            merged_df = merge_fn(self.rows_of(changes, base), changes.rows)
            # Write a tombstone for every changed key to mask its old rows even if it has no new ones.
            tombstones_df = changes.rows.select(*self._key, lit(True).alias(_DELETED))
            layer_df = merged_df.withColumn(_DELETED, lit(False))
            layer_df = layer_df.unionByName(tombstones_df, allowMissingColumns=True)
            layer_sizes, compacted_df = self._fold(base, changes)
            self._publish(
                compacted_df.unionByName(layer_df).hint("rebalance"),
                layer_sizes,
                base,
                metadata,
            )

    def _fold(
        self, base: Version, changes: MaterializedResult
    ) -> tuple[list[int], DataFrame]:
        """Return the retained layers' row counts and the compacted layers' unchanged rows."""
        top_layer = len(base.notes["layers"])
        n_rows = 2 * changes.n_rows
        layer_sizes = [*base.notes["layers"], self._layers(top_layer, base).count()]
        while layer_sizes and layer_sizes[-1] <= _GROWTH_FACTOR * n_rows:
            n_rows += layer_sizes.pop()
        to_compact_df = self._layers(len(layer_sizes), base)
        unchanged_df = to_compact_df.join(
            distinct_keys(changes, self._key), self._key, "left_anti"
        )
        query = self._newest_sql(len(layer_sizes), top_layer)
        return layer_sizes, self.versions.spark.sql(
            query, rows=unchanged_df.select(*to_compact_df.columns)
        )

    def _layers(self, min_layer: int, version: Version) -> DataFrame:
        return self.versions.read(
            lambda partition: int(partition[_LAYER]) >= min_layer, version
        )

    def _publish(
        self,
        rows: DataFrame,
        layer_sizes: list[int],
        base: Version | None,
        metadata: dict,
    ) -> None:
        """Commit ``rows`` as the top layer. ``layer_sizes`` holds the lower layers' row counts."""
        top_layer = len(layer_sizes)
        rows = rows if top_layer else rows.filter(~col(_DELETED))
        view_sql = self._shown_as.replace("{rows}", f"({self._live_sql(top_layer)})")
        self.versions.publish(
            base,
            rows.withColumn(_LAYER, lit(top_layer)),
            lambda partition: int(partition[_LAYER]) >= top_layer,
            {**metadata, "layers": layer_sizes, "view": view_sql},
        )

    def _newest_sql(self, min_layer: int, top_layer: int) -> str:
        """Build SQL that selects each key's rows from its newest layer in the given range."""
        if min_layer >= top_layer:
            return f"SELECT * EXCEPT ({_LAYER}) FROM {{rows}}"
        keys = list(map(quote, self._key))
        return f"""
            SELECT r.* EXCEPT ({_LAYER}) FROM {{rows}} r LEFT JOIN (
                SELECT {", ".join(keys)}, max({_LAYER}) AS newest FROM {{rows}}
                WHERE {_LAYER} > {min_layer} GROUP BY ALL
            ) later ON {" AND ".join(f"r.{key} = later.{key}" for key in keys)}
            WHERE r.{_LAYER} = coalesce(later.newest, {min_layer})
        """

    def _live_sql(self, top_layer: int) -> str:
        return f"SELECT * EXCEPT ({_DELETED}) FROM ({self._newest_sql(0, top_layer)}) WHERE !{_DELETED}"
