"""String helpers shared by the extractors, decoders and cleaners."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Unicode's White_Space characters: six controls, and the space, line and paragraph separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character)[0] == "Z"
)

# Java regex for zero or more whitespace characters, including line breaks.
OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*"


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of a Java regex's first match, or null if there is no match.

    ``regexp_extract`` returns an empty string on no match, and checking for it reruns the regex.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def strip(text: Column) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def trim_to_null(text: Column) -> Column:
    """Trim spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def normalize_for_comparison(text: Column) -> Column:
    """Trim and lowercase a string for comparison, returning null if it is empty."""
    return lower(trim_to_null(text))


def drop_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def replace_cr(text: Column) -> Column:
    """Replace each carriage return with a space."""
    return replace(text, lit("\r"), lit(" "))


def normalize_nfc(text: Column) -> Column:
    """Normalize a string to Unicode NFC.

    Spark has no built-in for this, and Arrow's does not compose characters. ASCII is already NFC,
    so only non-ASCII values are sent to Python, where each distinct one is handled once per batch.
    """

    @arrow_udf("string")
    def to_nfc(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    has_non_ascii = octet_length(text) != length(text)
    return coalesce(to_nfc(when(has_non_ascii, text)), text)


def tidy(text: Column) -> Column:
    """Normalize to NFC, collapse ASCII whitespace to single spaces, and trim to null."""
    return trim_to_null(regexp_replace(normalize_nfc(text), r"[\t-\r]\s*| \s+", " "))
