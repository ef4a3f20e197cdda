"""Test data generators for a small dataset full of edge cases and an empty dataset.

All names, files and data errors in this module are synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
HEADER = "p_id,p_name,p_category,p_price,p_created_date,p_expiry_date"

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FILE_FIELDS = {
    "file_name": pa.string(),
    "landed_at": _TIMESTAMP_TYPE,
    "modified_at": _TIMESTAMP_TYPE,
    "file_text": pa.string(),
}
SCHEMAS = {
    "bronze_products": {
        "p_id": pa.string(),
        "p_name": pa.string(),
        "p_category": pa.string(),
        "p_price": pa.float64(),
        "p_create_date": pa.date32(),
        "p_expiry_date": pa.date32(),
        "written_at": _TIMESTAMP_TYPE,
    },
    "text_files": _FILE_FIELDS,
    "json_files": _FILE_FIELDS,
    "csv_files": _FILE_FIELDS,
    "text_rewrites": {
        "file_name": pa.string(),
        "rewritten_at": _TIMESTAMP_TYPE,
        "file_text": pa.string(),
    },
    "name_choices": {"p_category": pa.string(), "p_name": pa.string()},
    "part": {
        "p_partkey": pa.int64(),
        "p_name": pa.string(),
        "p_type": pa.string(),
        "p_retailprice": pa.float64(),
    },
}

_IDS = ["Pr1"] * 8 + [
    "Pr2",
    "Pr3",
    "Pr10",
    "Pr4",
    "pR5",
    " Pr6",
    "Pr7\n",
    "Pr",
    "",
    "Ü1",
    None,
]
_NAMES = [
    *(
        "Lamp",
        "lamp ",
        "Lump",
        "Lmp",
        "Lamps",
        "Lmap",
        "Lammp",
        "a",
        "b",
        "ab",
        "",
        "  ",
        None,
    ),
    *("Café", f"Cafe{ACUTE}", "Cafe", "Tea 🌿", "Tea 🌱", "Tea \N{FULLWIDTH TILDE}"),
    *("A\rB", "A \t B"),
    *(f"{NBSP}Lamp", "Category: X", "x" * 200, "x" * 199, "x" * 64 + "y" + "x" * 135),
]
_CATEGORIES = ["Home"] * 5 + [
    "home",
    " Home",
    "HOME",
    "Thé",
    f"The{ACUTE}",
    "Toys",
    "",
    " ",
    None,
]
_PRICES = [
    *(
        100.0,
        100.0,
        125.0,
        125.5,
        75.0,
        74.99,
        800.0,
        801.0,
        12.5,
        12.0,
        1.0,
        0.5,
        3e7,
        1e15,
    ),
    *(0.0, -0.0, -0.5, -7.0, math.nan, math.inf, -math.inf, None),
]
_DAYS = [
    *(
        date(2025, 5, 28) + timedelta(n)
        for n in (0, 1, 2, 4, 5, 34, 35, -30, -60, -90, 182, 365)
    ),
    *(date(2024, 12, 31), date(1970, 1, 1), date(2099, 12, 31), date(1500, 3, 1), None),
]
_WRITE_TIMESTAMPS = [
    datetime(*date_parts, tzinfo=timezone.utc) + timedelta(microseconds=offset_us)
    for date_parts in (
        (2024, 3, 10),
        (2024, 11, 3, 9),
        (2025, 1, 1),
        (2025, 3, 1),
        (2025, 6, 1),
    )
    for offset_us in (-1, 0, 1)
]

_DOCUMENTS = [
    "",
    " \n",
    BOM,
    f"{BOM}Pr1\nProduct: Lamp",
    f"{NBSP}\nÉ_1² x\nProduct:{NBSP}Lamp\N{IDEOGRAPHIC SPACE}\r\nCategory:\n\n Home \t",
    "Pr1\rProduct: A\rCategory: B\rCosts\nRs.007",
    "Pr1\nProduct:  ",
    "Pr1\nProduct:\n\n",
    "Pr1 Costs Rs.-1,250.50 Costs Rs.3 Best From 2021-02-30 to 0000-01-01",
    "Pr1 Costs Rs. 5, Costs Rs.१२ "
    "Best From 2025-6-1 to 2025-06-02 Best From 2025-06-01to2020-13-01",
    "Pr1 Costs Rs." + "9" * 400 + " Best From 0001-01-01 to 1582-10-10",
    "Pr1\nProduct: A\n \nPr2\nProduct: B\nCosts Rs.5\n\r\nPr3\nProduct:\n\nPr4\n Product: D\n",
    f"\n{NBSP}\nPr2\nProduct: B\nCategory:\n \nPr3\nProduct: C\n\n\nProduct: D",
    "Brand:\n\nNet Wt. (g): n/a Net Wt. (g):\n2.5.1\nNet Wtx (g): 9\n"
    "Offer From 2025-02-29 until 2025-03-01",
    "Barcode: x Barcode:  4006381333931\nSize: 1x2 cm Size:1.5 x2x 3inches",
    "Barcode:0000000000001\nSize: 1 x 2 x 3\nBrand:  ",
    f"  Dépôt  :  \r{'k' * 30} : v\n{'k' * 31}: v\n1st: v\n:v\n\tTab: v\nA B:c:d\nA B:\nA  B:",
    f'{BOM} \n[{{"p_id": "Pr1"}}, {{"p_id": "Pr2"}}]',
    f'{NBSP}{{"p_id": "Pr1"}}',
    "\nP_ID,x\nPr1,Product: A",
]
_JSON_TEXTS = [
    "",
    " \r\n",
    "[]",
    "{}",
    '{"p_id": "Pr1", "p_na',
    '[{"p_id": "Pr1"}, {"p_id": "Pr2"',
    f'{BOM}{{"p_id": 17, "P_NAME": "x", "p_price": "5", "p_created_date": "123"}}',
    '{"p_id": "", "p_name": " \\u00e9\\n", "p_price": -0.0, "p_expiry_date": "0000-01-01"}',
    '[{"p_price": "x", "p_id": "Pr1"}, {"p_created_date": "2025-02-30", "p_price": 1e3}]',
    '{"supplier": "x", "p_id": "Pr1", "tags": [{"a": 1}], '
    '"a": {"b": {"c": {"d": null}}}, "a.b": 1}',
    '{"supplier": {"name": " N", "address": []}, "p_id": "Pr2", "currency": "INR", "ok": true}',
    '[{"supplier": {"address": {"city": "C", "zone": 4}}}, {"supplier": null, "currency": 7}]',
    f'{BOM}\n \r\n{{"p_id": "Pr1"}}\r\n\t\n{{"p_id": "Pr2", "p_price": "x"}} \r\n{{"p_id": "Pr3"\n',
    '{"p_id": "Pr1"}\n{"p_id": "Pr2"} {}\n{"p_id": "Pr3"},{}\n'
    '[{"p_id": "Pr4"}]\n{}] {}\n{"a": "\t"}\n{}',
    "Pr1\nProduct: Lamp",
    f"{HEADER}\nPr1,Lamp",
]
_CSV_TEXTS = [
    "",
    "\n \n",
    HEADER,
    f"\r\n \t\n{HEADER}\rPr1, Lamp ,, 12 , 2025-06-01 ,2025-02-30\r\n\n{HEADER}\n#1\n,\n",
    f'{BOM}{HEADER}\n"Pr1","a,b","","1,250","01/06/2025","0000-01-01",extra\nPr2\n{NBSP}\n',
    f"{HEADER},depot\nPr1,A,B,N/A,,\nPr1,A,B,Rs.5,,\nPr1,A,B,-0,,\nPr1,A,B,0,,\nPr1,A,B,+.5,,",
    'p_price;P_ID ;x;p_id\n5;"a;b";c;d\np_price;P_ID ;x;p_id\n;Pr2,3',
    "p_name,p_id,p_category,p_price,p_created_date,p_expiry_date\nLamp,Pr1",
    '"p_create_date",p_created_date\n2025-06-01,2025-06-02',
    "Pr1,Lamp,Home,5,2025-06-01,2025-06-02\nPr1,Lamp,Home,5,2025-06-01,2025-06-02",
    "xp_idx\nPr1",
    "[]",
    "Pr1\nProduct: Lamp",
]
_EDGE_CASE_FILE_NAMES = [
    *("_hidden", ".hidden"),
    *("a b+%20.txt", "é/../x", "a:b", "[x]*", "x._COPYING_", "a.gz"),
]


def write_table(
    folder: Path, name: str, rows: list[tuple], row_group_size: int = 100
) -> None:
    """Write rows to the named Parquet table in a data directory."""
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=row_group_size)


def _generate_lake_rows(rng: random.Random) -> list[tuple]:
    value_pools = (_IDS, _NAMES, _CATEGORIES, _PRICES, _DAYS, _DAYS, _WRITE_TIMESTAMPS)
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(700)]
    rare_id_rows = [(f"Pr{100 + n // 3}", *row[1:]) for n, row in enumerate(rows[:240])]
    chained_rows = [
        (
            f"Pr{500 + (n + step) * 7 % 41}",
            f"link {n}",
            "Toys",
            5.0,
            None,
            None,
            _WRITE_TIMESTAMPS[0],
        )
        for n in range(40)
        for step in (0, 0, 1, 1)
    ]
    return (
        rows
        + rows[:60]
        + rare_id_rows
        + chained_rows
        + [(None,) * 6 + (_WRITE_TIMESTAMPS[0],)] * 2
    )


def _random_product_values(rng: random.Random) -> list:
    return [
        rng.choice(["Pr1", "Pr1", "Pr2", "Pr101", "Pr9"]),
        rng.choice(["Lamp", "Lamp", "lamp "]),
        "Home",
        rng.choice([100, 100, 100.5, 125]),
        rng.choice(["2025-06-01", "2025-05-28", "1400-01-01"]),
        "2025-07-01",
    ]


def _files(rng: random.Random, texts: list[str]) -> list[tuple]:
    """Generate file rows on a half-hour grid to produce many ties and gaps exactly at thresholds."""
    names = [f"file_{n}" for n in range(len(texts))] + _EDGE_CASE_FILE_NAMES
    rows = []
    for name, text in zip(names, texts + texts[-len(_EDGE_CASE_FILE_NAMES) :]):
        day = datetime(
            2025, 6, rng.choice([10, 11, 12, 15, 16, 17, 21]), tzinfo=timezone.utc
        )
        landed_at = day + timedelta(
            minutes=30 * rng.randint(-2, 2), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        age = timedelta(days=rng.choice([0, 0, 0, 7, 8, 40]))
        rows.append((name, landed_at, landed_at - age, text))
    return rows


def write_edge_case_folder(folder: Path, seed: int = 7) -> None:
    """Write a dataset with nulls, ties, duplicates, NaN, unusual Unicode and malformed files."""
    rng = random.Random(seed)
    template = "{}\nProduct: {}\n\nCategory: {}\n\nCosts Rs.{}\n\nBest From {} to {}"
    documents = _DOCUMENTS + [
        template.format(*_random_product_values(rng)) for _ in range(80)
    ]
    json_texts = [
        json.dumps(dict(zip(HEADER.split(","), _random_product_values(rng))), indent=2)
        for _ in range(40)
    ]
    csv_texts = [
        HEADER + "\n" + ",".join(map(str, _random_product_values(rng)))
        for _ in range(30)
    ]
    text_files = _files(rng, documents)
    rewritten_names = [row[0] for row in text_files[:25] + text_files[-8:]] + [
        "never_landed"
    ]
    rewrites = [
        (
            rng.choice(rewritten_names),
            rng.choice(_WRITE_TIMESTAMPS[-2:]),
            rng.choice(documents[:25] + [""] * 5),
        )
        for _ in range(70)
    ]
    write_table(folder, "bronze_products", _generate_lake_rows(rng))
    write_table(folder, "text_files", text_files)
    write_table(folder, "json_files", _files(rng, _JSON_TEXTS + json_texts))
    write_table(folder, "csv_files", _files(rng, _CSV_TEXTS + csv_texts))
    write_table(folder, "text_rewrites", rewrites + rewrites[:5])
    choices = [("Home", "Lamp")] * 3 + [("Home", "Rug"), ("Thé", "A & B")]
    write_table(folder, "name_choices", choices)
    write_table(folder, "part", [(1, " bolt ", None, 1.5), (-2, None, "STEEL", None)])


def write_empty_folder(folder: Path) -> None:
    """Write a dataset in which every table is empty."""
    for name in SCHEMAS:
        write_table(folder, name, [])
