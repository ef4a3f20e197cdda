"""Recovery readers for files that standard ingestion parses incorrectly.

Like the decoders, each takes one row per file, drops ``file_text`` and keeps the other columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from quayside.functions.text import BYTE_ORDER_MARK, OPTIONAL_WHITESPACE, is_blank
from quayside.functions.values import any_of
from quayside.operators.shaping import apply_extractors, first_match, union_by_position
from quayside.records import RecordSpec
from quayside.sources.cells import Dialect
from quayside.sources.decoding import (
    FEEDS,
    csv_lines,
    decode,
    file_content,
    json_options,
    json_records,
    file_metadata_columns,
    filter_readable_files,
    record_fields,
)
from quayside.storage.scratch import store

_JSON_WHITESPACE = " \t\r"


def _is_single_json_object(line: Column) -> Column:
    """Return whether a line is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the line is wrapped in an array with
    its own hash as a trailing sentinel. The parser only reaches it if all preceding text is valid.
    """
    trimmed = btrim(line, lit(_JSON_WHITESPACE))
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',"'), sentinel, lit('"]'))
    elements = from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    sentinel_matches = F.slice(elements, 2, 2).eqNullSafe(array(sentinel))
    return trimmed.startswith("{") & trimmed.endswith("}") & sentinel_matches


def _content_through_first_line() -> Column:
    """Return a file's content up to the end of its first non-blank line."""
    return regexp_extract(file_content(), rf"^[{_JSON_WHITESPACE}\n]*+[^\n]*+", 0)


def _starts_with_json_object() -> Column:
    return _is_single_json_object(
        substring_index(_content_through_first_line(), "\n", -1)
    )


def later_json_lines(files: DataFrame, spec: RecordSpec) -> DataFrame:
    """Recover the JSON Lines records after the first, which the multi-line reader drops.

    A file is treated as JSON Lines if its first non-blank line is one complete object. Each later
    line yields a row with its ``line_no``. Lines that are not a complete object are flagged as
    ``broken`` and have null fields.
    """
    metadata_cols = file_metadata_columns(files)
    line = col("line")
    index = col("index")
    parsed = from_json(
        when(~col("broken"), line), spec.feed_schema, json_options(spec.json_options)
    )
    return (
        filter_readable_files(files)
        .filter(_starts_with_json_object())
        .withColumn(
            "first_index", regexp_count(_content_through_first_line(), lit("\n"))
        )
        .select("*", posexplode(split("file_text", "\n")).alias("index", "line"))
        .filter(
            (index > col("first_index")) & (btrim(line, lit(_JSON_WHITESPACE)) != "")
        )
        .withColumn("broken", ~_is_single_json_object(line))
        .withColumn("record", parsed)
        .select(
            *metadata_cols,
            index + 1,
            *record_fields(spec.feed_schema, col("record")),
            "broken",
        )
        .toDF(*metadata_cols, "line_no", *spec.columns, "broken")
    )


def read_all_json_values(files: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parse JSON in one pass: every line of JSON Lines files, and the first value of other files.

    A malformed line or file yields one all-null record flagged as ``broken``.
    """
    metadata_cols = file_metadata_columns(files)
    part = col("part")
    is_json_lines = col("by_line")
    parts = when(is_json_lines, split(file_content(), "\n")).otherwise(
        array(file_content())
    )
    has_content = when(
        is_json_lines, btrim(part, lit(_JSON_WHITESPACE)) != ""
    ).otherwise(~is_blank(part))
    parsed = json_records(part, spec.feed_schema, spec.json_options)
    fallback = array(lit(None).cast(spec.feed_schema))
    records = coalesce(
        when(~is_json_lines | _is_single_json_object(part), parsed), fallback
    )
    record = col("record")
    return (
        filter_readable_files(files)
        .withColumn("by_line", _starts_with_json_object())
        .select(*metadata_cols, "by_line", explode(parts).alias("part"))
        .filter(has_content)
        .select(*metadata_cols, explode(records).alias("record"))
        .select(
            *metadata_cols, *record_fields(spec.feed_schema, record), record.isNull()
        )
        .toDF(*metadata_cols, *spec.columns, "broken")
    )


def read_csv_by_header(files: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parse each CSV file using its own header, allowing reordered, extra and missing columns.

    Header names are trimmed and matched case-insensitively against the lake and feed column names;
    the first match is used. A first line with semicolons and no commas sets the separator to a
    semicolon. Repeated header lines are dropped. A file whose first line has no known column name
    is treated as headerless and mapped by position. Headers are resolved once per file, before
    its lines are exploded.
    """
    metadata_cols = file_metadata_columns(files)
    header = get("lines", 0)
    dialect = Dialect()

    def split_cells(line: Column) -> Column:
        semicolon_cells = when(col("semicolons"), Dialect(";").raw_cells(line))
        return semicolon_cells.otherwise(dialect.raw_cells(line))

    def find_header_position(name: str) -> Column:
        aliases = (name, spec.feed_names.get(name, name))
        alias_positions = (array_position("names", alias.lower()) for alias in aliases)
        return least(*(nullif(position, lit(0)) for position in alias_positions)).cast(
            "int"
        )

    header_names = transform(
        split_cells(header), lambda cell: lower(trim(dialect.text(cell)))
    )
    positions = [find_header_position(name) for name in spec.columns]
    has_header = any_of(position.isNotNull() for position in positions)
    default_positions = sequence(lit(1), lit(len(positions)))
    resolved = (
        filter_readable_files(files)
        .select(*metadata_cols, csv_lines(file_content()).alias("lines"))
        .withColumn("semicolons", header.contains(";") & ~header.contains(","))
        .withColumn("names", header_names)
        .withColumns(
            {
                "places": when(has_header, array(*positions)).otherwise(
                    default_positions
                ),
                "header": when(has_header, header).otherwise(""),
            }
        )
    )
    data_lines = posexplode(array_remove("lines", col("header"))).alias("index", "line")
    cell_by_column = {
        name: get("cells", col("places")[i] - 1) for i, name in enumerate(spec.columns)
    }
    typed_cols = (
        dialect.value(col(f.name), f.dataType).alias(f.name) for f in spec.schema
    )
    return (
        resolved.select(*metadata_cols, "semicolons", "places", data_lines)
        .withColumn("cells", split_cells(col("line")))
        .withColumns(
            {name: dialect.text(cell) for name, cell in cell_by_column.items()}
        )
        .select(*metadata_cols, (col("index") + 1).alias("record_no"), *typed_cols)
    )


def split_documents(
    files: DataFrame, spec: RecordSpec, second_line_prefix: str
) -> DataFrame:
    """Split multi-record text files into blocks, numbered by ``block_no``, and parse each one.

    A new block begins at a line that follows a blank line and precedes a line starting with
    ``second_line_prefix``. Blocks are parsed independently, so values cannot leak between records.
    """
    indent = r"[\p{IsWhite_Space}&&[^\n]]*+"
    boundary_pattern = rf"{indent}\n{indent}[^\n]++\n{re.escape(second_line_prefix)}"
    block_pattern = rf"(?:(?!{boundary_pattern})[^\n]*\n)*+[^\n]*\n?"
    blocks = regexp_extract_all("file_text", lit(block_pattern), 0)
    non_blank_blocks = F.filter(blocks, lambda text: ~is_blank(text))
    numbered = filter_readable_files(files).select(
        "*", posexplode(non_blank_blocks).alias("index", "block")
    )
    return apply_extractors(numbered, spec.extractors, text="block").select(
        *file_metadata_columns(files),
        (col("index") + 1).alias("block_no"),
        *spec.columns,
    )


def _detect_format(spec: RecordSpec, text_label: str) -> Column:
    """Detect a file's format from its content, falling back to its ``feed``."""
    text = col("file_text")
    prefix_pattern = f"^{BYTE_ORDER_MARK}?{OPTIONAL_WHITESPACE}"
    format_conditions = {
        "json": text.rlike(prefix_pattern + r"[{\[]"),
        "csv": text.rlike(
            f"{prefix_pattern}(?i:{re.escape(spec.feed_schema[0].name)}),"
        ),
        "text": text.contains(text_label),
    }
    return first_match(format_conditions, col("feed")).alias("real_format")


def _materialize_misfiled(
    files: DataFrame, spec: RecordSpec, text_label: str
) -> DataFrame:
    """Materialize the small set of files whose ``real_format`` does not match their feed."""
    classified = files.select(
        "feed", "file_name", _detect_format(spec, text_label), "file_text"
    )
    return store(classified.filter(col("feed") != col("real_format"))).rows


def read_misfiled(files: DataFrame, spec: RecordSpec, text_label: str) -> DataFrame:
    """Decode files whose content does not match their ``feed``, using the detected format.

    JSON is detected by its opening bracket, CSV by its first header name, and text by
    ``text_label``. A file that matches none of these is assumed to be in the correct feed.
    """
    misfiled = _materialize_misfiled(files, spec, text_label)
    real_format = col("real_format")
    return union_by_position(
        *(decode(misfiled.filter(real_format == fmt), fmt, spec) for fmt in FEEDS)
    )


def read_repaired(
    files: DataFrame, spec: RecordSpec, second_line_prefix: str
) -> DataFrame:
    """Return ``feed``, ``file_name`` and the fields of every record, with all repairs applied.

    Each file is parsed in its detected format: text block by block, JSON with JSON Lines support,
    and CSV by its own header. Malformed JSON is flagged as ``broken``. ``second_line_prefix`` is
    the label on the second line of a document. Each feed is scanned twice.
    """
    misfiled = _materialize_misfiled(files, spec, second_line_prefix)
    correctly_filed = files.filter(
        _detect_format(spec, second_line_prefix) == col("feed")
    )
    text_files, json_files, csv_files = (
        correctly_filed.filter(col("feed") == fmt)
        .select("feed", "file_name", "file_text")
        .unionByName(misfiled.filter(col("real_format") == fmt).drop("real_format"))
        for fmt in FEEDS
    )
    parsed_dfs = (
        split_documents(text_files, spec, second_line_prefix).withColumn(
            "broken", lit(False)
        ),
        read_all_json_values(json_files, spec),
        read_csv_by_header(csv_files, spec).withColumn("broken", lit(False)),
    )
    return union_by_position(
        *(df.select("feed", "file_name", *spec.columns, "broken") for df in parsed_dfs)
    )
