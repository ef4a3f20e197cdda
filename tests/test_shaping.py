"""Tests for struct flattening, schema conformance and positional unions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayside.operators.shaping import (
    apply_extractors,
    conform_to_schema,
    flatten_structs,
    union_by_position,
)
from quayside.products import extract_id
from tests.helpers import values


def test_flatten_nested_structs_with_renaming(spark):
    schema = "id int, a struct<`x.y`: int, b: struct<c: struct<d: string>>>"
    df = spark.createDataFrame(
        [(1, (2, (("deep",),))), (2, (3, None)), (3, None)], schema
    )
    flat_df = flatten_structs(df, {"a_b_c_d": "leaf"})
    assert flat_df.columns == ["id", "a_x.y", "leaf"]
    assert flat_df.collect() == [(1, 2, "deep"), (2, 3, None), (3, None, None)]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(spark.createDataFrame([], "a_b int, a struct<b: int>"))


def test_conform_maps_casts_fills_and_drops_columns(spark):
    df = spark.createDataFrame(
        [(1, "2.5", "x"), (2, "n/a", "y")], "k int, v string, rest string"
    )
    schema = StructType.fromDDL("v double, id string, missing date, twice long")
    conformed_df = conform_to_schema(df, schema, {"id": "k", "twice": col("k") * 2})
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert conformed_df.collect() == [(2.5, "1", None, 2), (None, "2", None, 4)]
    with pytest.raises(ValueError, match="typo"):
        conform_to_schema(df, schema, {"typo": "k"})


def test_union_resolves_by_position_and_keeps_duplicates(spark):
    union_df = union_by_position(
        spark.range(2).toDF("first"), spark.range(2).toDF("second")
    )
    assert values(union_df, "first") == [0, 0, 1, 1]


def test_union_rejects_incompatible_inputs(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="columns"):
        union_by_position(df, df.withColumn("more", lit(1)))
    with pytest.raises(ValueError, match="streams"):
        union_by_position(df, spark.readStream.format("rate").load().select("value"))


def test_multi_column_extractor_requires_matching_struct(spark):
    with pytest.raises(ValueError, match="returns string"):
        apply_extractors(
            spark.createDataFrame([], "file_text string"), {("a", "b"): extract_id}
        )
