"""CSV tokenizing and cell parsing shared by all CSV readers in the library.

Spark's built-in parser fails on lines with many thousands of cells and treats backslash as an
escape character. These expressions never fail, and only recognize quotes around an entire cell.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substr,
    transform,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampType

from quayside.functions.values import valid_date_or_null, parse_date

# Maps each supported Spark CSV reader option to its Dialect attribute.
_OPTION_TO_ATTRIBUTE = {
    "sep": "separator",
    "delimiter": "separator",
    "quote": "quote",
    "escape": "escape",
    "nullvalue": "null_value",
    "dateformat": "date_format",
    "timestampformat": "timestamp_format",
    "ignoreleadingwhitespace": "trim_start",
    "ignoretrailingwhitespace": "trim_end",
}


@dataclass(frozen=True)
class Dialect:
    """CSV format settings for a source. An empty ``quote`` disables quoting.

    Inside a quoted cell, a quote is escaped by doubling it, or with ``escape`` if that is set.
    """

    separator: str = ","
    quote: str = '"'
    escape: str = ""
    null_value: str = ""
    date_format: str | None = None
    timestamp_format: str | None = None
    trim_start: bool = False
    trim_end: bool = False

    @classmethod
    def of(cls, options: Mapping[str, str]) -> Dialect | None:
        """Build a dialect from lowercased reader options, or return None if any is unsupported."""
        if not options.keys() <= _OPTION_TO_ATTRIBUTE.keys():
            return None
        kwargs = {
            _OPTION_TO_ATTRIBUTE[name]: value.replace(r"\t", "\t")
            for name, value in options.items()
        }
        trim_flags = {
            name: kwargs[name].lower() == "true" for name in kwargs if "trim" in name
        }
        return cls(**kwargs | trim_flags)

    def _signs(self) -> tuple[str, str]:
        """Return regex fragments for the escape character and the class of escapable characters."""
        escape = re.escape(self.escape or self.quote)
        return escape, escape + re.escape(self.quote)

    def raw_cells(self, line: Column) -> Column:
        """Split a line into an array of raw cells, preserving quotes."""
        sep = re.escape(self.separator)
        quote = re.escape(self.quote)
        simple_split = split(line, sep)
        if not self.quote:
            return simple_split
        leading, trailing = (
            " *+" if trim else "" for trim in (self.trim_start, self.trim_end)
        )
        escape, escapable = self._signs()
        escaped = f"(?:{escape}[{escapable}]|(?!{quote}){escape})"
        quoted = f"{leading}{quote}[^{escapable}]*+(?:{escaped}[^{escapable}]*+)*+{quote}{trailing}"
        unquoted = (
            f"[^{sep}]*+" if len(self.separator) == 1 else rf"(?s:.*?)(?={sep}|\z)"
        )
        cell_pattern = lit(rf"{sep}({quoted}(?={sep}|\z)|{unquoted})")
        quoted_split = regexp_extract_all(
            concat(lit(self.separator), line), cell_pattern, 1
        )
        return when(line.contains(self.quote), quoted_split).otherwise(simple_split)

    def text(self, cell: Column) -> Column:
        """Strip the enclosing quotes from a raw cell and unescape the quoted content."""
        cell = ltrim(cell) if self.trim_start else cell
        cell = rtrim(cell) if self.trim_end else cell
        if not self.quote:
            return cell
        is_quoted = (
            cell.startswith(self.quote) & cell.endswith(self.quote) & (length(cell) > 1)
        )
        inner = substr(cell, lit(2), length(cell) - 2)
        escape, escapable = self._signs()
        return when(
            is_quoted, regexp_replace(inner, f"{escape}([{escapable}])", "$1")
        ).otherwise(cell)

    def cells(self, line: Column) -> Column:
        """Split a line into an array of unquoted, unescaped cells."""
        return transform(self.raw_cells(line), self.text)

    def value(self, text: Column, data_type: DataType) -> Column:
        """Cast a cell's text to ``data_type``, returning null for empty or invalid values."""
        text = when(~text.isin("", self.null_value), text)
        if data_type == DateType():
            fmt = self.date_format
            return (
                valid_date_or_null(try_to_date(text, fmt)) if fmt else parse_date(text)
            )
        if data_type == TimestampType() and self.timestamp_format:
            return try_to_timestamp(text, lit(self.timestamp_format))
        return text.try_cast(data_type)
