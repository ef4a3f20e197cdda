"""Register Parquet lakes as Spark catalog tables and query them with SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.shaping import quote
from quayside.storage.filesystem import FileSystem
from quayside.storage.versioned import VersionedTable

# View properties that record the path and version of the underlying versioned table. The path is
# hex-encoded because Spark redacts values that contain a word such as "url" or "token".
_PATH = "quayside.path"
_VERSION = "quayside.version"
# Appended to a view's name to name its backing table, which covers all data files.
_FILES_SUFFIX = "__files"


class SchemaConflict(ValueError):
    """A column's type differs between a lake's files, or between the files and the catalog."""


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def discover_schema(spark: SparkSession, lake_path: str) -> StructType:
    """Return the merged schema of all files in a lake. Footers are read on the executors."""
    try:
        return spark.read.option("mergeSchema", True).parquet(lake_path).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaConflict(
                f"The files of {lake_path} have conflicting column types"
            ) from error
        raise


class LakeDatabase:
    """A catalog database of external tables over Parquet lakes, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        location_clause = f" LOCATION {self._location(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{location_clause}")

    def register(self, table: str, lake_path: str) -> None:
        """Register a lake as an external table, inferring the schema from its files.

        No data is copied, and dropping the table leaves the files. Registration is idempotent:
        repeating it points the table at ``lake_path`` and adds any columns found in newer files.
        Partitions are not added to the catalog; Spark discovers and prunes them by directory.

        ``lake_path`` may also be the root of a ``VersionedTable``. Queries made through this class
        then always resolve the table name to the latest committed version.
        """
        fs = FileSystem(self.spark, lake_path)
        if fs.exists(f"{lake_path}/versions"):
            self._show_newest(table, fs.qualify(lake_path))
            return
        schema = discover_schema(self.spark, lake_path)
        if self.spark.catalog.tableExists(self.qualified(table)):
            self._update(self.qualified(table), lake_path, schema)
        else:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(table)} ({schema.toDDL()}) "
                f"USING parquet LOCATION {self._location(lake_path)}"
            )
        self.refresh(table)

    def refresh(self, table: str) -> None:
        """Refresh a table to pick up files, partitions and versions added since the last query."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )
        if _PATH in properties:
            path = bytes.fromhex(properties[_PATH]).decode()
            self._show_newest(table, path, int(properties[_VERSION]))
        else:
            self.spark.catalog.refreshTable(self.qualified(table))

    def columns(self, table: str) -> dict[str, str]:
        """Return a table's column names and types from the catalog."""
        catalog_columns = self.spark.catalog.listColumns(self.qualified(table))
        return {column.name: column.dataType for column in catalog_columns}

    def table(self, table: str) -> DataFrame:
        """Refresh a table and read its latest committed rows."""
        self.refresh(table)
        return self.spark.table(self.qualified(table))

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query against the latest committed rows of this database's tables.

        Table names need no database prefix. Each ``:name`` marker in the query is bound to
        ``parameters[name]`` as a literal, which prevents SQL injection.
        """
        for table_info in self.spark.sql(
            f"SHOW TABLES IN {quote(self.name)}"
        ).collect():
            if not table_info.isTemporary and not table_info.tableName.endswith(
                _FILES_SUFFIX
            ):
                self.refresh(table_info.tableName)
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(quote(self.name))
        try:
            return self.spark.sql(query, args=dict(parameters or {}))
        finally:
            catalog.setCurrentDatabase(previous_database)

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quote(self.name)}.{quote(table)}"

    def _show_newest(
        self, table: str, path: str, registered_version: int | None = None
    ) -> None:
        """Define a view of a versioned table's latest version, backed by a table of all files."""
        versioned_table = VersionedTable(self.spark, path)
        version = versioned_table.newest()
        if version.number == registered_version:
            return
        schema = StructType.fromJson(version.schema)
        files_table = self.qualified(table + _FILES_SUFFIX)
        column_defs = (
            f"{quote(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        ddl = f"{', '.join(column_defs)}, write string"
        if self.spark.catalog.tableExists(files_table):
            self._update(files_table, versioned_table.data, StructType.fromDDL(ddl))
        else:
            location = self._location(versioned_table.data)
            self.spark.sql(
                f"CREATE TABLE {files_table} ({ddl}) USING parquet LOCATION {location}"
            )
        partition_predicate = " OR ".join(
            " AND ".join(
                f"{quote(name)} <=> {_sql_literal(value)}"
                for name, value in partition.items()
            )
            for partition in version.partitions
        )
        select_list = ", ".join(map(quote, schema.names))
        subquery = f"(SELECT {select_list} FROM {files_table} WHERE {partition_predicate or 'false'})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(table)} TBLPROPERTIES "
            f"({_PATH} = '{path.encode().hex()}', {_VERSION} = {version.number}) "
            f"AS {version.view.replace('{rows}', subquery)}"
        )

    def _update(self, table: str, lake_path: str, schema: StructType) -> None:
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not a table over a lake")
        catalog_types = {
            field.name.lower(): field.dataType
            for field in self.spark.table(table).schema
        }
        new_columns = StructType()
        for field in schema:
            catalog_type = catalog_types.get(field.name.lower())
            if catalog_type is None:
                new_columns.add(field)
            elif catalog_type.simpleString() != field.dataType.simpleString():
                raise SchemaConflict(
                    f"{field.name} is {catalog_type.simpleString()} in {table}, "
                    f"but {field.dataType.simpleString()} in {lake_path}"
                )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {self._location(lake_path)}")
        if new_columns.fields:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")

    def _location(self, path: str) -> str:
        return _sql_literal(FileSystem(self.spark, path).qualify(path))
