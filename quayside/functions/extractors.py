"""Extractors that parse typed fields from free text with native Spark expressions.

An extractor is any function from a text column to a value column. The factories here follow the
same rules: labels are literal, case-sensitive and match anywhere; the first full match is used; and
no match or null input returns null. A label given as several parts, such as ``("Costs", "Rs.")``,
allows any whitespace between them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    replace,
    struct,
    substring,
    when,
)

from quayside.functions.text import OPTIONAL_WHITESPACE, regexp_extract_or_null
from quayside.functions.values import parse_date

Extractor = Callable[[Column], Column]
Label = str | Sequence[str]

_DIGITS = "[0-9]++"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_LENGTH = len("yyyy-MM-dd")


@dataclass(frozen=True)
class NumberFormat:
    """Number format used by a source system. The default is ASCII digits only."""

    signed: bool = False
    group_separator: str | None = None
    decimal_point: str | None = None

    @property
    def pattern(self) -> str:
        """Java regex that greedily matches a number in this format."""
        pattern = ("-?" if self.signed else "") + _DIGITS
        if self.group_separator:
            pattern += f"(?:{re.escape(self.group_separator)}{_DIGITS})*+"
        if self.decimal_point:
            pattern += f"(?:{re.escape(self.decimal_point)}{_DIGITS})?"
        return pattern

    def parse(self, raw_value: Column, data_type: str = "double") -> Column:
        """Cast a match of ``pattern`` to ``data_type``, returning null if it does not fit."""
        if self.group_separator:
            raw_value = replace(raw_value, lit(self.group_separator))
        if self.decimal_point not in (None, "."):
            raw_value = replace(raw_value, lit(self.decimal_point), lit("."))
        return raw_value.try_cast(data_type)


WHOLE_NUMBER = NumberFormat()
DECIMAL_NUMBER = NumberFormat(decimal_point=".")
GROUPED_NUMBER = NumberFormat(signed=True, group_separator=",", decimal_point=".")


def _label_pattern(label: Label) -> str:
    parts = [label] if isinstance(label, str) else label
    return OPTIONAL_WHITESPACE.join(re.escape(part) for part in parts)


def leading_token() -> Extractor:
    """Extract the leading token of Unicode letters, numbers and underscores."""
    return lambda text: regexp_extract_or_null(
        text, rf"^{OPTIONAL_WHITESPACE}([\p{{L}}\p{{N}}_]+)"
    )


def labeled_text(label: Label, *, empty_as_null: bool = False) -> Extractor:
    """Extract the rest of the line after a label, with surrounding whitespace stripped.

    Whitespace after the label may include line breaks, so a label with no value captures the next
    non-blank line. If only whitespace follows, the value is empty; if only line feeds, it is null.
    """
    value_pattern = r"[^\n]*\P{IsWhite_Space}" + ("" if empty_as_null else "|")
    pattern = (
        rf"{_label_pattern(label)}(?=\n*+[^\n]){OPTIONAL_WHITESPACE}+({value_pattern})"
    )
    return lambda text: regexp_extract_or_null(text, pattern)


def labeled_number(
    label: Label,
    number_format: NumberFormat = WHOLE_NUMBER,
    *,
    adjacent: bool = False,
    data_type: str = "double",
) -> Extractor:
    """Extract the number after a label; ``adjacent`` disallows whitespace between them."""
    pattern = f"{_label_pattern(label)}{'' if adjacent else OPTIONAL_WHITESPACE}({number_format.pattern})"
    return lambda text: number_format.parse(
        regexp_extract_or_null(text, pattern), data_type
    )


def labeled_date(label: Label) -> Extractor:
    """Extract the ``yyyy-MM-dd`` date after a label; an invalid date becomes null."""
    pattern = f"{_label_pattern(label)}{OPTIONAL_WHITESPACE}({_DATE})"
    return lambda text: parse_date(regexp_extract_or_null(text, pattern))


def raw_date_range(label: Label, separator: Label) -> Extractor:
    """Extract ``<label> <date> <separator> <date>`` as unparsed ``start`` and ``end`` strings."""
    separator_pattern = (
        f"{OPTIONAL_WHITESPACE}{_label_pattern(separator)}{OPTIONAL_WHITESPACE}"
    )
    pattern = f"{_label_pattern(label)}{OPTIONAL_WHITESPACE}({_DATE}{separator_pattern}{_DATE})"

    def extract(text: Column) -> Column:
        range_text = regexp_extract_or_null(text, pattern)
        return struct(
            substring(range_text, 1, _DATE_LENGTH).alias("start"),
            substring(range_text, -_DATE_LENGTH, _DATE_LENGTH).alias("end"),
        )

    return extract


def date_range(label: Label, separator: Label, *, strict: bool = False) -> Extractor:
    """Parse ``<label> <date> <separator> <date>`` into a struct of ``start`` and ``end`` dates.

    Both dates must be present to match, and their order is not validated. An invalid date such as
    30 February becomes null without affecting the other; with ``strict`` it fails the job instead.
    """
    extract_raw_range = raw_date_range(label, separator)

    def parse_bound(raw_date: Column) -> Column:
        parsed_date = parse_date(raw_date)
        if not strict:
            return parsed_date
        error = raise_error(concat(lit("Impossible date in a document: "), raw_date))
        return when(raw_date.isNotNull() & parsed_date.isNull(), error).otherwise(
            parsed_date
        )

    def extract(text: Column) -> Column:
        raw_range = extract_raw_range(text)
        return struct(
            *(parse_bound(raw_range[bound]).alias(bound) for bound in ("start", "end"))
        )

    return extract
