"""Fuzz the readers against their reference SQL, using files built from random format fragments."""

from __future__ import annotations

import json
import random

import pytest

from tests.awkward import ACUTE, BOM, HEADER, NBSP, write_table
from tests.comparison import check_query
from tests.helpers import NOON

TEXT_FRAGMENTS = [
    *(
        "\n",
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        " ",
        "\t",
        NBSP,
        "\x85",
        "\x1c",
        BOM,
    ),
    *(
        "Product:",
        "\nProduct:",
        "\n\nPr2\nProduct:",
        "Category:",
        "Brand:",
        "product:",
        ":",
    ),
    *(
        "Costs",
        "Rs.",
        "Costs Rs.",
        "Net Wt. (g):",
        "Barcode:",
        "Size: 1 x",
        "x 2",
        "x 2.5 cm",
    ),
    *(
        "Best From",
        "Best From 2024-02-29",
        "to",
        " to 2025-02-29",
        "Offer From2025-01-01until",
    ),
    *(
        "2025-06-01",
        "0000-01-01",
        "12",
        "007",
        "4006381333931",
        ",",
        ",250",
        ".",
        ".5",
        "-",
        "५",
    ),
    *("Pr1", "Lamp", "é", ACUTE, "_", "🌿", "𠮷", "\N{LINE SEPARATOR}"),
]
CELLS = [
    *(
        "",
        '""',
        " ",
        "Pr1",
        " Lamp ",
        '"a,b"',
        '"a;b"',
        "#",
        "null",
        "é🌿",
        "a\\b",
        "it's",
    ),
    *("12", " -3.5 ", '"7"', "+.5", "N/A", '"1,250"', "Rs.5"),
    *(
        "2024-02-29",
        " 2025-06-01 ",
        '"2025-06-01"',
        "2025-02-29",
        "01-06-2025",
        "1/6/2025",
    ),
]
COLUMN_NAMES = [*HEADER.split(","), "p_create_date", " P_ID", '"p_name"', "depot", ""]
JSON_VALUES = {
    "p_id": [None, "", " Pr1", 17, -3, 10**25],
    "p_name": [None, 'a"b\\\n', "é🌿", "{"],
    "P_NAME": ["x"],
    "p_price": [None, 5, -2.5, 1e300, 10**25, "5", "", "N/A"],
    "p_created_date": [None, "2024-02-29", "2025-02-29", "01/06/2025", "", "unknown"],
    "supplier": [
        None,
        "",
        "direct",
        7,
        [],
        {},
        {"name": "N", "address": {"zone": 4, "city": ""}},
    ],
    "tags": [[], [{"a": 1}], True],
}


def text_file(dice: random.Random) -> str:
    return "".join(dice.choices(TEXT_FRAGMENTS, k=dice.randint(0, 30)))


def csv_file(dice: random.Random) -> str:
    header = dice.choice(
        [HEADER, ",".join(dice.choices(COLUMN_NAMES, k=dice.randint(1, 7)))]
    )
    lines = [
        ",".join(dice.choices(CELLS, k=dice.randint(2, 8)))
        for _ in range(dice.randint(0, 5))
    ]
    lines += dice.choices(["", " \t", header], k=2)
    dice.shuffle(lines)
    header_lines = dice.choice([[header], [BOM + header], []])
    return dice.choice(["\n", "\r\n", "\r"]).join(header_lines + lines)


def json_file(dice: random.Random) -> str:
    records = [
        {
            key: dice.choice(JSON_VALUES[key])
            for key in dice.sample(list(JSON_VALUES), 5)
        }
        for _ in range(dice.randint(1, 4))
    ]
    layouts = [
        json.dumps(records[0], indent=2),
        json.dumps(records, indent=1, ensure_ascii=False),
        "\r\n \n".join(map(json.dumps, records)),
    ]
    text = dice.choice(["", "", BOM, "\n "]) + dice.choice(layouts)
    return text[: dice.randrange(len(text))] if dice.random() < 0.2 else text


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory) -> str:
    rng = random.Random(9)
    folder = tmp_path_factory.mktemp("scrambled")
    for feed, generate_file in {
        "text": text_file,
        "json": json_file,
        "csv": csv_file,
    }.items():
        files = [(f"file_{n}", NOON, NOON, generate_file(rng)) for n in range(4000)]
        write_table(folder, f"{feed}_files", files)
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "csv_bind_by_header",
        "csv_header_drift",
        "custom_scalar_extractor",
        "custom_struct_extractor",
        "extract_custom_labels",
        "extract_full_prices",
        "flatten_nested_json",
        "json_schema_discovery",
        "parse_documents",
        "recover_json_lines",
        "scan_csv",
        "scan_json",
        "split_multi_product_documents",
        "strict_date_check",
        "text_label_discovery",
    ],
)
def test_readers_match_sql_on_fuzzed_files(spark, scrambled_dir, name):
    check_query(spark, name, scrambled_dir)
