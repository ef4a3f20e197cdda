"""Audits of the file formats that source systems actually deliver. Each takes one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    forall,
    get,
    lit,
    lower,
    map_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_parse_json,
    when,
)

from quayside.functions.extractors import NumberFormat, labeled_number, raw_date_range
from quayside.functions.values import any_of, parse_date
from quayside.operators.shaping import apply_extractors, first_match, union_by_position
from quayside.products import (
    PRICE_LABEL,
    VALIDITY_COLUMNS,
    VALIDITY_LABEL,
    VALIDITY_SEPARATOR,
    extract_price,
)
from quayside.session import defaults
from quayside.sources.cells import Dialect
from quayside.sources.decoding import csv_lines, file_content, filter_readable_files
from quayside.storage.scratch import store

_ALLOW_REPEATED_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _json_type(value: Column) -> Column:
    spark_type = lower(substring_index(schema_of_variant(value), "<", 1))
    json_type = regexp_replace(spark_type, r"^(?:bigint|double|decimal.*)", "number")
    return coalesce(replace(json_type, lit("void"), lit("null")), lit("null"))


def _object_members(parent: Column) -> Column:
    """Return the ``path``, ``type`` and ``value`` of each member of the ``parent`` JSON object."""

    def build_member(entry: Column) -> Column:
        path = concat_ws(".", parent["path"], entry["key"])
        value = entry["value"]
        return struct(
            path.alias("path"), _json_type(value).alias("type"), value.alias("value")
        )

    return transform(
        map_entries(parent["value"].cast("map<string, variant>")), build_member
    )


def _parse_json_records(files: DataFrame) -> DataFrame:
    """Parse each file's first JSON value into ``objects`` if it is an object or object array."""
    root = col("whole")
    items = coalesce(root.try_cast("array<variant>"), array(root))
    null_path = lit(None).cast("string").alias("path")
    objects = transform("items", lambda item: struct(null_path, item.alias("value")))
    return (
        filter_readable_files(files)
        .select(
            "landed_at", explode(array(try_parse_json(file_content()))).alias("whole")
        )
        .select("landed_at", explode(array(items)).alias("items"))
        .filter(forall("items", lambda item: _json_type(item) == "object"))
        .select("landed_at", objects.alias("objects"))
    )


def discover_json_keys(files: DataFrame, declared_keys: Sequence[str]) -> DataFrame:
    """List every key path and type in the JSON records, with its counts and first arrival time.

    Nested objects are flattened level by level; arrays within a record are not traversed.
    Each level keeps one row per file, so keys are deduplicated per file within the row and only
    aggregates are shuffled.
    """
    typed_paths = transform(
        "members", lambda member: concat_ws(" ", member["type"], member["path"])
    )
    nested = F.filter("members", lambda member: member["type"] == "object")
    pending_df = _parse_json_records(files).withColumn(
        "uses", array().cast("array<string>")
    )
    completed_dfs = []
    with defaults(files.sparkSession, _ALLOW_REPEATED_KEYS):
        while pending_df is not None:
            flattened = store(
                pending_df.withColumn(
                    "members", flatten(transform("objects", _object_members))
                ).select(
                    "landed_at",
                    concat("uses", typed_paths).alias("uses"),
                    nested.alias("objects"),
                ),
                n_nested=F.sum(size("objects")),
            )
            completed_dfs.append(
                flattened.rows.filter(size("objects") == 0).drop("objects")
            )
            pending_df = (
                flattened.rows.filter(size("objects") > 0)
                if flattened.figures["n_nested"]
                else None
            )
    path_lists = posexplode(array("uses", array_distinct("uses"))).alias(
        "once", "listed"
    )
    json_type, key_path = (split("use", " ", 2)[part] for part in (0, 1))
    return (
        union_by_position(*completed_dfs)
        .select("landed_at", path_lists)
        .select("landed_at", "once", explode("listed").alias("use"))
        .groupBy(key_path.alias("key_path"), json_type.alias("json_type"))
        .agg(
            count_if(col("once") == 0).alias("n_values"),
            count_if(col("once") == 1).alias("n_files"),
            F.min("landed_at").alias("first_landed"),
        )
        .withColumn("is_declared", col("key_path").isin(*declared_keys))
    )


def profile_csv_headers(files: DataFrame, declared_columns: Sequence[str]) -> DataFrame:
    """Classify each distinct CSV header against ``declared_columns`` and count its records.

    Files whose first line contains no declared column are grouped into one row as headerless.
    """
    header = col("header")
    cells = col("cells")
    expected = lit(list(declared_columns))
    header_rules = {
        "declared": cells == expected,
        "reordered": sort_array(cells) == sort_array(expected),
        "wider": F.slice(cells, 1, len(declared_columns)) == expected,
        "altered": any_of(
            lower(header).contains(name.lower()) for name in declared_columns
        ),
    }
    return (
        filter_readable_files(files)
        .select("landed_at", explode(array(csv_lines(file_content()))).alias("lines"))
        .filter(size("lines") > 0)
        .select(
            "landed_at", get("lines", 0).alias("header"), size("lines").alias("n_lines")
        )
        .withColumn("cells", Dialect().cells(header))
        .withColumn("verdict", first_match(header_rules, "absent"))
        .groupBy(
            when(col("verdict") != "absent", header).alias("header_line"), "verdict"
        )
        .agg(
            count("*").alias("n_files"),
            F.sum(col("n_lines") - 1).alias("n_records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def discover_labels(files: DataFrame, max_length: int = 30) -> DataFrame:
    """Count the labels in text documents, and how often each has an empty value.

    A label is the trimmed text before a line's first colon, if it starts with a letter and has at
    most ``max_length`` characters. File counts deduplicate in-row, so only aggregates are shuffled.
    """
    label_pattern = rf"(?<![^\r\n]) *+(\p{{L}}[^:\r\n]{{0,{max_length - 1}}}?) *+:"

    def extract_labels(pattern: str) -> Column:
        return regexp_extract_all("file_text", lit(pattern), 1)

    labels_by_metric = {
        "n_lines": col("labels"),
        "n_files": array_distinct("labels"),
        "n_empty": extract_labels(label_pattern + r" *+(?![^\r\n])"),
    }
    return (
        filter_readable_files(files)
        .withColumn("labels", extract_labels(label_pattern))
        .select(posexplode(array(*labels_by_metric.values())).alias("kind", "found"))
        .select("kind", explode("found").alias("label_text"))
        .groupBy("label_text")
        .agg(
            *(
                count_if(col("kind") == i).alias(name)
                for i, name in enumerate(labels_by_metric)
            )
        )
    )


def find_invalid_dates(files: DataFrame) -> DataFrame:
    """List validity dates that are not valid calendar dates and would fail a strict ingest."""
    extractors = {VALIDITY_COLUMNS: raw_date_range(VALIDITY_LABEL, VALIDITY_SEPARATOR)}
    dates_df = apply_extractors(filter_readable_files(files), extractors).unpivot(
        "file_name", list(VALIDITY_COLUMNS), "field_name", "bad_date"
    )
    return dates_df.filter(
        col("bad_date").isNotNull() & parse_date(col("bad_date")).isNull()
    )


def compare_price_parsing(files: DataFrame, number_format: NumberFormat) -> DataFrame:
    """Parse prices by the ingest's integer rule and by ``number_format``, flagging mismatches."""
    extractors = {
        "p_price": extract_price,
        "full_price": labeled_number(PRICE_LABEL, number_format),
    }
    is_mismatch = ~col("p_price").eqNullSafe(col("full_price"))
    return apply_extractors(filter_readable_files(files), extractors).select(
        "file_name", *extractors, is_mismatch.alias("misread")
    )
