"""Decoders that parse whole files, stored one per row, into records.

The input must have ``file_name`` and ``file_text`` columns. Decoders drop ``file_text``, pass the
other columns through, and add ``record_no``, the 1-based position of each record in its file.
All operations run in the JVM without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import ArrayType, DateType, StructType

from quayside.functions.text import drop_byte_order_mark, is_blank
from quayside.functions.values import parse_date
from quayside.operators.shaping import apply_extractors, conform_to_schema, quote
from quayside.records import RecordSpec
from quayside.sources.cells import Dialect

Options = Mapping[str, object]

FEEDS = ("text", "json", "csv")

# Reader options that control how files and lines are read but do not affect cell parsing.
LINE_OPTIONS = {
    "header",
    "encoding",
    "charset",
    "pathglobfilter",
    "recursivefilelookup",
}


def json_options(options: Options | None = None) -> dict[str, str]:
    """Return the library's default Spark JSON parser options, overridden by ``options``."""
    # With the fallback enabled, Spark would parse the string "123" as days since the epoch.
    return _normalize_options(
        {"enableDateTimeParsingFallback": False, **(options or {})}
    )


def csv_options(options: Options | None = None) -> dict[str, str]:
    """Return the library's default Spark CSV parser options, overridden by ``options``."""
    return _normalize_options({"header": True, **(options or {})})


def _normalize_options(options: Options) -> dict[str, str]:
    return {
        name.lower(): str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in options.items()
    }


def is_hidden() -> Column:
    """Return whether ``file_name`` denotes a hidden file, which readers should skip."""
    return col("file_name").startswith("_") | col("file_name").startswith(".")


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Filter out hidden and empty files."""
    return files.filter(~is_hidden() & (col("file_text") != ""))


def file_content() -> Column:
    """Return ``file_text`` without its byte-order mark."""
    return drop_byte_order_mark(col("file_text"))


def csv_lines(text: Column) -> Column:
    """Split text into lines, skipping those that are empty or contain only ASCII whitespace."""
    return regexp_extract_all(text, lit(r"(?<![^\r\n])[ \t\x0B\f]*+[^\r\n]+"), 0)


def csv_dialect(options: Options | None = None) -> Dialect | None:
    """Return the CSV dialect for ``options``, or None if any option requires Spark's parser."""
    return Dialect.of(
        {k: v for k, v in csv_options(options).items() if k not in LINE_OPTIONS}
    )


def record_fields(schema: StructType, record: Column | None = None) -> list[Column]:
    """Return the fields of a parsed struct, or of the row, with invalid dates set to null."""
    fields = []
    for field in schema:
        value = col(quote(field.name)) if record is None else record[field.name]
        if field.dataType == DateType():
            value = parse_date(value)
        fields.append(value.alias(field.name))
    return fields


def file_metadata_columns(files: DataFrame) -> list[str]:
    """Return the columns passed through to each record: all except ``file_text``."""
    return [name for name in files.columns if name != "file_text"]


def _explode_with_record_no(
    files: DataFrame, items: Column, start: int = 1
) -> DataFrame:
    """Return one row per ``_item`` of each readable file, with ``record_no`` from ``start``."""
    metadata_cols = file_metadata_columns(files)
    exploded = filter_readable_files(files).select(
        *metadata_cols, posexplode(items).alias("_index", "_item")
    )
    return exploded.select(
        *metadata_cols, (col("_index") + start).alias("record_no"), "_item"
    )


def _expand_item_fields(items: DataFrame, schema: StructType) -> DataFrame:
    return items.select("*", *record_fields(schema, col("_item"))).drop("_item")


def json_records(
    text: Column, schema: StructType, options: Options | None = None
) -> Column:
    """Parse the first JSON value in ``text`` into an array of records, or null if it is malformed.

    Spark treats a syntax error inside a requested field as an invalid value and keeps the other
    fields, so the text is first parsed with an empty schema to validate its syntax.
    """
    syntax_check = from_json(text, ArrayType(StructType()), json_options(options))
    return when(
        syntax_check.isNotNull(),
        from_json(text, ArrayType(schema), json_options(options)),
    )


def decode_json(
    files: DataFrame, schema: StructType, options: Options | None = None
) -> DataFrame:
    """Parse each file's first JSON value, matching keys to ``schema`` by exact name.

    An object yields one record and an array yields one per element. Invalid values become null,
    malformed JSON yields one all-null record, and a blank file yields no records.
    """
    parsed = json_records(file_content(), schema, options)
    fallback = when(~is_blank(file_content()), array(lit(None).cast(schema)))
    return _expand_item_fields(
        _explode_with_record_no(files, coalesce(parsed, fallback)), schema
    )


def parse_cells(
    lines: DataFrame, line_col: str, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Replace ``line_col`` with the fields of ``schema``, parsed from its cells by position."""
    passthrough_cols = lines.drop(line_col).columns
    text_cols = (
        dialect.text(get(line_col, i)).alias(field.name)
        for i, field in enumerate(schema)
    )
    typed_cols = (
        dialect.value(col(quote(f.name)), f.dataType).alias(f.name) for f in schema
    )
    # Wrapping the split in explode stops Spark from re-evaluating it for each downstream filter.
    tokenized = lines.withColumn(
        line_col, explode(array(dialect.raw_cells(col(line_col))))
    )
    return tokenized.select(*passthrough_cols, *text_cols).select(
        *passthrough_cols, *typed_cols
    )


def decode_csv(
    files: DataFrame, schema: StructType, options: Options | None = None
) -> DataFrame:
    """Parse each line after a file's header, mapping cells to ``schema`` by position.

    Blank lines are skipped. Missing, empty and invalid cells become null, and any number of extra
    cells are dropped. Options that ``Dialect`` does not support trigger a fallback to Spark's
    parser, whose limitations then apply.
    """
    options = csv_options(options)
    if options.get("multiline", "").lower() == "true":
        raise ValueError("Cells that span lines can only be read from loose files")
    start = 0 if options.pop("header").lower() == "true" else 1
    lines = _explode_with_record_no(files, csv_lines(file_content()), start).filter(
        col("record_no") > 0
    )
    if dialect := csv_dialect(options):
        return parse_cells(lines, "_item", schema, dialect)
    cells = from_csv("_item", schema.toDDL(), options)
    return _expand_item_fields(lines.withColumn("_item", explode(array(cells))), schema)


def decode_text(files: DataFrame, spec: RecordSpec) -> DataFrame:
    """Extract one record from each document and conform it to the lake schema."""
    numbered = filter_readable_files(files).withColumn("record_no", lit(1))
    metadata_fields = [
        numbered.schema[name] for name in file_metadata_columns(numbered)
    ]
    return conform_to_schema(
        apply_extractors(numbered, spec.extractors),
        StructType([*metadata_fields, *spec.schema]),
    )


def decode(files: DataFrame, file_format: str, spec: RecordSpec) -> DataFrame:
    """Decode text, JSON or CSV files into records with the lake's column names."""
    if file_format == "text":
        return decode_text(files, spec)
    if file_format == "json":
        records = decode_json(files, spec.feed_schema, spec.json_options)
    elif file_format == "csv":
        records = decode_csv(files, spec.feed_schema, spec.csv_options)
    else:
        raise ValueError(f"Unknown format {file_format!r}; expected one of {FEEDS}")
    return records.toDF(*file_metadata_columns(files), "record_no", *spec.columns)
