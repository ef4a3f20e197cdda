"""Tests for parsing CSV fields that contain escaped quotes."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from quayside.sources.landing import Folder, read_csv
from tests.helpers import row_multiset, write_packed_files

WIDE_LINE = "," * 100_000
# Escape character -> CSV line -> expected (name, price).
LINES = {
    "\\": {
        r'"Pipe 1/2\", brass",1': ('Pipe 1/2", brass', 1),
        r'"ends with \\",2': ("ends with \\", 2),
        r'"C:\temp, old",3': (r"C:\temp, old", 3),
        r"bare\\cell,4": (r"bare\\cell", 4),
        f"Wide,5{WIDE_LINE}": ("Wide", 5),
    },
    '"': {
        '"Pipe 1/2"", brass",1': ('Pipe 1/2", brass', 1),
        r'"ends with \",2': ("ends with \\", 2),
        f'"Wide",3{WIDE_LINE}': ("Wide", 3),
    },
}


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("escape", LINES)
def test_escape_option_does_not_limit_column_count(spark, tmp_path, escape, packed):
    text = "\n".join(["name,price", *LINES[escape]])
    if packed:
        write_packed_files(tmp_path, {"a.csv": text})
    else:
        (tmp_path / "a.csv").write_text(text)
    schema = StructType.fromDDL("name string, price int")
    df = read_csv(spark, Folder(str(tmp_path), packed), schema, {"escape": escape})
    assert row_multiset(df, "name", "price") == dict.fromkeys(LINES[escape].values(), 1)
