"""Projections and unions for reshaping DataFrames. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, StructType

from quayside.functions.extractors import Extractor

Extractors = Mapping[str | tuple[str, ...], Extractor]


def quote(name: str) -> str:
    """Quote an identifier so that Spark treats dots and spaces in it literally."""
    return "`" + name.replace("`", "``") + "`"


def apply_extractors(
    documents_df: DataFrame, extractors: Extractors, text: str = "file_text"
) -> DataFrame:
    """Add one column per extractor. All rows are kept, even if nothing matches.

    An extractor keyed by a tuple of names must return a struct, whose fields are mapped by position
    to columns with those names.
    """
    output_cols = {
        key: key if isinstance(key, str) else f"_group{i}"
        for i, key in enumerate(extractors)
    }
    parsed_df = documents_df.withColumns(
        {
            output_cols[key]: extractor(col(quote(text)))
            for key, extractor in extractors.items()
        }
    )
    for names, output_col in output_cols.items():
        if isinstance(names, str):
            continue
        result_type = parsed_df.schema[output_col].dataType
        if not isinstance(result_type, StructType) or len(result_type) != len(names):
            raise ValueError(
                f"The extractor for {names} returns {result_type.simpleString()}"
            )
        field_cols = {
            name: col(output_col)[field.name] for name, field in zip(names, result_type)
        }
        parsed_df = parsed_df.withColumns(field_cols).drop(output_col)
    return parsed_df


def flatten_structs(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Recursively flatten struct columns into top-level columns.

    Each leaf field is named by its path joined with underscores, unless ``aliases`` overrides that
    name. A null struct yields null for all of its fields.
    """

    def iter_leaves(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    f"{name}_{child.name}", value[child.name], child.dataType
                )
        else:
            yield (aliases or {}).get(name, name), value

    columns: dict[str, Column] = {}
    for field in df.schema:
        for name, value in iter_leaves(
            field.name, col(quote(field.name)), field.dataType
        ):
            if name in columns:
                raise ValueError(f"Two fields flatten to the name {name!r}")
            columns[name] = value
    return df.select(*(value.alias(name) for name, value in columns.items()))


def conform_to_schema(
    df: DataFrame, schema: StructType, mapping: Mapping[str, str | Column] | None = None
) -> DataFrame:
    """Select exactly the columns of ``schema``, in order and cast to its types.

    Each target column comes from its entry in ``mapping``, falling back to the column of the same
    name and then to null. Values that cannot be cast also become null.
    """
    unknown_cols = set(mapping or ()) - set(schema.fieldNames())
    if unknown_cols:
        raise ValueError(
            f"The mapping names columns that the schema lacks: {sorted(unknown_cols)}"
        )
    sources = {**{name: name for name in df.columns}, **(mapping or {})}

    def resolve_source(name: str) -> Column:
        source = sources.get(name)
        return col(quote(source)) if isinstance(source, str) else lit(source)

    return df.select(
        *(
            resolve_source(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def union_by_position(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, using the column names of the first.

    Duplicate rows are kept. Raises ``ValueError`` if the column counts differ or if streaming and
    batch DataFrames are mixed.
    """
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) != 1:
        raise ValueError(f"Cannot unite inputs with {column_counts} columns")
    if len({df.isStreaming for df in dfs}) != 1:
        raise ValueError("Cannot unite streams with tables")
    return reduce(lambda acc, df: acc.union(df), dfs)


def first_match(cases: Mapping[str, Column], default: str | Column) -> Column:
    """Return the name of the first case whose condition is true, or ``default`` if none is."""
    branches = (when(condition, name) for name, condition in cases.items())
    return coalesce(*branches, lit(default))
