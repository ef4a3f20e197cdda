"""An exact self-join on an edit distance of one, without a cross join.

Two strings are one edit apart if and only if they match the same single-wildcard pattern: ``lamp``
and ``lump`` both match ``l?mp``, and so does ``lmp`` if the wildcard may be empty. Strings are
joined on their pattern hashes, so every joined pair is a match. A pattern matches at most one
string per character of the alphabet, so no pattern can become a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    sqrt,
    struct,
    substr,
    when,
    xxhash64,
)

from quayside.operators.joins import lookup_join


def _blocks(texts_df: DataFrame) -> DataFrame:
    """Split each string into blocks that may contain a wildcard of ``width`` 1 or 0.

    ``rest`` is a hash of everything outside the ``block``. The block length is about the square
    root of the string length, which keeps long strings cheap to process.
    """
    text = col("text")
    width = col("width")
    offset = col("offset")
    fixed_length = length(text) - width
    step = ceil(sqrt(fixed_length + 1)).cast("int")
    block_length = step - 1 + width
    rest_hash = xxhash64(
        fixed_length, left(text, offset), substr(text, offset + block_length + 1)
    )
    return (
        texts_df.withColumn("width", explode(array(lit(0), lit(1))))
        .withColumn("offset", explode(sequence(lit(0), fixed_length, step)))
        .withColumns(
            {"block": substr(text, offset + 1, block_length), "rest": rest_hash}
        )
        .select("text_id", "width", "block", "rest")
    )


def _generate_edit_patterns(texts_df: DataFrame) -> DataFrame:
    """Return the ``pattern`` hashes per ``text_id``, skipping blocks whose ``rest`` is unique."""
    blocks_df = _blocks(texts_df)
    shared_hashes_df = (
        blocks_df.groupBy("rest").count().filter(col("count") > 1).select("rest")
    )
    block = col("block")
    width = col("width")
    position = col("place")
    pattern = xxhash64(
        "rest", left(block, position), substr(block, position + width + 1)
    )
    return (
        lookup_join(blocks_df, shared_hashes_df, ["rest"], "inner")
        .withColumn("place", explode(sequence(lit(0), length(block) - width)))
        .select(pattern.alias("pattern"), "text_id")
    )


def one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Pair the rows whose ``column`` differs by one inserted, deleted or replaced code point.

    The column must contain distinct, non-empty strings. Each pair is returned once, as the structs
    ``a`` and ``b``, where the string in ``a`` sorts first. Only hashes are shuffled to find the
    candidate pairs; their Levenshtein distance is then checked to rule out hash collisions.
    """
    texts_df = df.select(
        xxhash64(column).alias("text_id"),
        col(column).alias("text"),
        struct("*").alias("row"),
    )
    patterns_df = _generate_edit_patterns(texts_df)
    pairs_df = (
        patterns_df.withColumnRenamed("text_id", "id_a")
        .join(patterns_df.withColumnRenamed("text_id", "id_b").hint("merge"), "pattern")
        .filter(col("id_a") < col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    for side in ("a", "b"):
        side_df = texts_df.select(
            col("text_id").alias(f"id_{side}"), col("row").alias(side)
        )
        pairs_df = pairs_df.join(side_df, f"id_{side}")
    a, b = col("a"), col("b")
    is_ordered = a[column] < b[column]
    return pairs_df.filter(levenshtein(a[column], b[column], 1) == 1).select(
        when(is_ordered, a).otherwise(b).alias("a"),
        when(is_ordered, b).otherwise(a).alias("b"),
    )
