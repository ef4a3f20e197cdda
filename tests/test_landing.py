"""Tests for reading loose and packed landing folders. All files are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.types import StructType

from quayside.audits.arrivals import find_late, inventory
from quayside.products import NAME_LABEL, PRODUCTS
from quayside.sources.decoding import decode_text
from quayside.sources.landing import (
    Folder,
    read_csv,
    read_documents,
    read_files,
    read_json,
)
from quayside.sources.repair import read_csv_by_header, split_documents
from quayside.sources.unpacking import sanitize_file_name, write_files
from quayside.streaming.ingest import pack
from quayside.streaming.sinks import DRAIN
from tests.awkward import BOM
from tests.helpers import (
    row_multiset,
    document,
    create_empty_landing,
    write_packed_files,
    values,
)

FIELDS = ("k", "v", "d")


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("k string, v double, d date")


@pytest.fixture(params=["loose", "packed"])
def land(request, tmp_path):
    """Return a function that writes files to a loose or packed landing folder."""

    def write_landing_files(texts: dict[str, str]) -> Folder:
        if request.param == "packed":
            write_packed_files(tmp_path, texts)
        else:
            for name, text in texts.items():
                (tmp_path / name).write_bytes(text.encode())
        return Folder(str(tmp_path), packed=request.param == "packed")

    return write_landing_files


def test_read_documents_preserves_file_contents(spark, land):
    visible_files = {"a b+%20.dat": f"{BOM}one\r\ntwo\n", "blank.txt": " \n"}
    folder = land(
        {**visible_files, "empty.txt": "", "_part.txt": "x", ".part.txt": "x"}
    )
    assert row_multiset(
        read_documents(spark, folder), "file_name", "file_text"
    ) == Counter(visible_files.items())


def test_compressed_documents(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"one\ntwo"))
    (tmp_path / "b.txt").write_text("three")
    documents_df = read_documents(spark, Folder(str(tmp_path), decompress=True))
    assert values(documents_df, "file_text") == ["one\ntwo", "three"]


def test_compressed_json_with_custom_encoding(spark, tmp_path, schema):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress('{"k": "é"}'.encode("latin-1")))
    (tmp_path / "b.txt").write_text("{}")
    options = {"encoding": "ISO-8859-1", "pathGlobFilter": "*.gz"}
    assert values(read_json(spark, str(tmp_path), schema, options), "k") == ["é"]


@pytest.mark.parametrize("audit", [inventory, find_late])
def test_arrival_audits_require_packed_folders(spark, tmp_path, audit):
    landing = replace(
        create_empty_landing(tmp_path, packed=True), csv=str(tmp_path / "csv")
    )
    for files_df in (landing.files(spark), read_files(spark, landing.csv)):
        with pytest.raises(ValueError, match="packed folder"):
            audit(files_df)


def test_non_utf8_document_is_parsed_with_replacement_characters(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(
        document("Pr1", name="Café noir").encode("latin-1")
    )
    df = decode_text(read_documents(spark, str(tmp_path)), PRODUCTS)
    assert row_multiset(df, "p_name", "p_price") == {
        ("Caf\N{REPLACEMENT CHARACTER} noir", 10.0): 1
    }


def test_json_maps_fields_by_exact_name(spark, land, schema):
    folder = land(
        {
            "object": '{\n "d": "2020-01-02",\n "k": "a",\n "v": 7,\n "more": 1\n}',
            "array": '[{"k": "b", "v": "7"}, {"k": 12, "d": "2020-02-30"}]',
            "lines": '{"k": "c"}\n{"k": "lost"}',
            "cased": '{"K": "d", "v": 1}',
            "cut": '{"k":',
            "none": "[]",
        }
    )
    assert row_multiset(
        read_json(spark, folder, schema), "file_name", *FIELDS
    ) == Counter(
        [
            ("object", "a", 7.0, date(2020, 1, 2)),
            ("array", "b", None, None),
            ("array", "12", None, None),
            ("lines", "c", None, None),
            ("cased", None, 1.0, None),
            ("cut", None, None, None),
        ]
    )


def test_csv_maps_fields_by_position(spark, land, schema):
    folder = land(
        {"a": 'x,y,z\n a , 12 ,2020-02-03 \n\n"b,c",oops,2020-02-30\nd\n,1,,extra\n'}
    )
    assert row_multiset(read_csv(spark, folder, schema), *FIELDS) == Counter(
        [
            (" a ", 12.0, date(2020, 2, 3)),
            ("b,c", None, None),
            ("d", None, None),
            (None, 1.0, None),
        ]
    )


@pytest.mark.parametrize("key", ["k", "d", "unwanted"])
def test_unterminated_string_makes_json_file_unparsable(spark, land, schema, key):
    malformed_json = f'{{"k": "a", "v": 5, "{key}": "Lamp\n}}'
    folder = land(
        {"object": malformed_json, "array": f'[{{"k": "b"}}, {malformed_json}]'}
    )
    assert row_multiset(read_json(spark, folder, schema), *FIELDS) == {
        (None, None, None): 2
    }


def test_csv_has_no_column_limit_or_default_escape_character(spark, land, schema):
    lines = [
        "," * 100_000,
        "wide,1,2020-02-03" + ",x" * 100_000,
        '"wide,",2' + ',""' * 100_000,
    ]
    lines += [
        '"Pipe 1/2\\",3',
        '"a\\\\b, c",4',
        '"say ""hi""",5',
        '"open,6',
        "\0,7",
        "#,8",
    ]
    df = read_csv(spark, land({"a": "\n".join(lines)}), schema)
    expected_keys = [
        "wide",
        "wide,",
        "Pipe 1/2\\",
        "a\\\\b, c",
        'say "hi"',
        '"open',
        "\0",
        "#",
    ]
    assert row_multiset(df, "v", "k") == Counter(enumerate(expected_keys, 1))


@pytest.mark.parametrize(
    ("options", "line"),
    [
        ({"sep": "||"}, '"a|,b"||1||x|y'),
        ({"sep": "\\t", "quote": ""}, "a|,b\t1"),
        ({"quote": "'", "ignoreLeadingWhiteSpace": True}, "  'a|,b', 1"),
        ({"comment": "#"}, '#skipped\n"a|,b",1'),
    ],
)
def test_csv_dialects(spark, land, schema, options, line):
    df = read_csv(spark, land({"a": f"header\n{line}"}), schema, options)
    assert row_multiset(df.dropna(subset="v"), "k", "v") == {("a|,b", 1.0): 1}


def test_csv_reader_options_are_forwarded(spark, land, schema):
    options = {
        "sep": ";",
        "header": False,
        "dateFormat": "dd.MM.yyyy",
        "nullValue": "-",
    }
    df = read_csv(spark, land({"a": "a,b;1;03.02.2020\n-;-;-"}), schema, options)
    assert row_multiset(df, *FIELDS) == Counter(
        [("a,b", 1.0, date(2020, 2, 3)), (None, None, None)]
    )


def test_json_reader_options_are_forwarded(spark, land, schema):
    folder = land({"a": '{"k": "a", /* day first */ "d": "03.02.2020"}'})
    df = read_json(
        spark, folder, schema, {"allowComments": True, "dateFormat": "dd.MM.yyyy"}
    )
    assert row_multiset(df, *FIELDS) == Counter([("a", None, date(2020, 2, 3))])


def test_write_and_pack_files_round_trip(spark, tmp_path):
    rows = [("a.txt", f"{BOM}é\r\n"), ("b.json", "{}"), ("c", "x" * 100_000)]
    loose_dir = str(tmp_path / "loose")
    packed_dir = str(tmp_path / "packed")
    files_df = spark.createDataFrame(rows, "file_name string, file_text string")
    assert write_files(files_df, loose_dir) == 3
    assert write_files(files_df, loose_dir) == 0
    for _ in range(2):
        pack(
            spark, loose_dir, packed_dir, str(tmp_path / "checkpoint"), DRAIN
        ).awaitTermination()
    assert row_multiset(
        read_files(spark, Folder(packed_dir, packed=True)), *files_df.columns
    ) == Counter(rows)


def test_sanitize_file_name_prevents_path_traversal_and_collisions():
    names = [
        "../up",
        "a/b",
        "a:b",
        "a-b",
        "..",
        "",
        "x" * 300,
        "x" * 301,
        "a.gz",
        "é",
        "_é",
    ]
    sanitized = [sanitize_file_name(name) for name in names]
    assert len(set(sanitized)) == len(names)
    assert all(
        name.strip(".") and "/" not in name and len(name) < 255 for name in sanitized
    )
    assert [name.startswith(("_", ".")) for name in sanitized] == [
        name.startswith(("_", ".")) for name in names
    ]


def test_repair_readers_do_not_truncate_large_files(spark):
    def make_file_df(text: str):
        return spark.createDataFrame(
            [("huge", text)], "file_name string, file_text string"
        )

    record_numbers = range(1, 50_001)
    expected = Counter((n, f"Pr{n}", float(n)) for n in record_numbers)
    text_file_df = make_file_df(
        "\n\n".join(document(f"Pr{n}", price=n) for n in record_numbers)
    )
    blocks_df = split_documents(text_file_df, PRODUCTS, NAME_LABEL)
    assert row_multiset(blocks_df, "block_no", "p_id", "p_price") == expected
    csv_file_df = make_file_df(
        "p_price;p_id\n" + "\n".join(f"{n};Pr{n}" for n in record_numbers)
    )
    assert (
        row_multiset(
            read_csv_by_header(csv_file_df, PRODUCTS), "record_no", "p_id", "p_price"
        )
        == expected
    )
