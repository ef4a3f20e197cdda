"""Tests for extracting fields from text. All documents are synthetic."""

from __future__ import annotations

import importlib
import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col

from quayside.functions.extractors import (
    DECIMAL_NUMBER,
    GROUPED_NUMBER,
    NumberFormat,
    labeled_date,
    labeled_number,
    labeled_text,
)
from quayside.functions.python import python_extractor
from quayside.functions.text import replace_cr, strip, tidy
from quayside.operators.shaping import apply_extractors
from quayside.products import PRODUCTS, STRICT_PRODUCTS, extract_id
from tests.awkward import ACUTE, BOM, NBSP

# Input text -> expected fields. Fields not listed are expected to be null.
DOCUMENT_CASES = {
    None: {},
    " \n": {},
    "#K2": {},
    f"{BOM}K2": {},
    f"\n{NBSP} K2 x": {"p_id": "K2"},
    "K-2": {"p_id": "K"},
    "Ünï_2²": {"p_id": "Ünï_2²"},
    "Product: Mug": {"p_id": "Product", "p_name": "Mug"},
    "-\r\nProduct: Mug\t\r\nCategory: Home\r\n": {
        "p_name": "Mug",
        "p_category": "Home",
    },
    "-\rProduct: A\rCategory: B": {"p_name": "A\rCategory: B", "p_category": "B"},
    "-\nProduct:\n\nCategory: B": {"p_name": "Category: B", "p_category": "B"},
    "-\nProduct: \t": {"p_name": ""},
    "-\nProduct:\n\n": {},
    "-\nProduct: A\nProduct: B": {"p_name": "A"},
    "-\nproduct: A\nSubCategory: B": {"p_category": "B"},
    "- Costs Rs.49.95": {"p_price": 49.0},
    "- Costs Rs.2,400": {"p_price": 2.0},
    "- CostsRs.008": {"p_price": 8.0},
    "- Costs Rs. 5 Costs Rs.-5 Costs Rs.४": {},
    "- Costs Rs.x Costs\nRs.6": {"p_price": 6.0},
    "- Best From 2024-01-01": {},
    "- Best From 2024-1-1 to 2025-01-01": {},
    "- Best From 2023-02-29 to 2024-02-29": {"p_expiry_date": date(2024, 2, 29)},
    "- Best From2025-01-01to2024-01-01": {
        "p_create_date": date(2025, 1, 1),
        "p_expiry_date": date(2024, 1, 1),
    },
}


def run_extractor(spark, extractor, *texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(extractor(col("text"))).collect()]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(text,) for text in DOCUMENT_CASES], "file_text string")
    return {
        row.file_text: row
        for row in apply_extractors(df, PRODUCTS.extractors).collect()
    }


@pytest.mark.parametrize("text", DOCUMENT_CASES)
def test_product_fields(parsed, text):
    row = parsed[text]
    extracted = {name: row[name] for name in PRODUCTS.columns if row[name] is not None}
    assert extracted == DOCUMENT_CASES[text]


def test_finds_label_at_end_of_long_text(spark):
    text = "Product:" + " \n" * 200_000 + "Mug\n" + "filler " * 200_000 + "Costs Rs.7"
    df = spark.createDataFrame([(text,)], "file_text string")
    row = apply_extractors(df, PRODUCTS.extractors).first()
    assert (row.p_name, row.p_price) == ("Mug", 7.0)


def test_labels_are_matched_literally(spark):
    extractor = labeled_text(r"a.b (c) \E[d]*")
    assert run_extractor(spark, extractor, r"a.b (c) \E[d]* yes", "axb c d no") == [
        "yes",
        None,
    ]


@pytest.mark.parametrize(
    ("number", "text", "expected"),
    [
        (DECIMAL_NUMBER, "N: 2.5.1", 2.5),
        (DECIMAL_NUMBER, "N: 2.", 2.0),
        (GROUPED_NUMBER, "N: -1,23,456.75, more", -123456.75),
        (NumberFormat(group_separator=".", decimal_point=","), "N: 1.250,5", 1250.5),
    ],
)
def test_number_formats(spark, number, text, expected):
    assert run_extractor(spark, labeled_number("N:", number), text) == [expected]


def test_numeric_overflow_returns_null(spark):
    assert run_extractor(
        spark, labeled_number("N:", data_type="int"), "N: 7", "N: 99999999999"
    ) == [7, None]


def test_single_dates(spark):
    dates = run_extractor(
        spark, labeled_date("On"), "On 2024-02-29", "On 2025-02-29", "On 0000-01-01"
    )
    assert dates == [date(2024, 2, 29), None, None]


def test_strict_date_extractor_raises_only_on_invalid_date(spark):
    *_, date_range_extractor = STRICT_PRODUCTS.extractors.values()
    assert (
        run_extractor(spark, date_range_extractor, "no dates", None)
        == [(None, None)] * 2
    )
    with pytest.raises(Exception, match="Impossible date in a document: 2025-13-01"):
        run_extractor(spark, date_range_extractor, "Best From 2025-01-01 to 2025-13-01")


def test_text_helpers(spark):
    assert run_extractor(spark, replace_cr, "a\r\n\r\tb", None) == ["a \n \tb", None]
    assert run_extractor(spark, strip, f"{NBSP}\t a b\N{LINE SEPARATOR}") == ["a b"]
    assert run_extractor(spark, tidy, f" e{ACUTE} \t x\ry  z\n", "\t") == [
        "é x y z",
        None,
    ]


def test_python_extractors_combine_with_builtin_extractors(spark):
    def extract_min_max(text):
        numbers = [int(digits) for digits in re.findall("[0-9]+", text)]
        return (min(numbers), max(numbers)) if numbers else None

    extractors = {
        "id": extract_id,
        "length": python_extractor(len, "int"),
        ("low", "high"): python_extractor(extract_min_max, "struct<a: long, b: long>"),
    }
    df = spark.createDataFrame([("K 9 3 5",), ("none",), (None,)], "text string")
    rows = apply_extractors(df, extractors, text="text").drop("text").collect()
    assert rows == [("K", 7, 3, 9), ("none", 4, None, None), (None,) * 4]


def test_python_extractors_do_not_require_module_on_executors(
    spark, tmp_path, monkeypatch
):
    source = "MARK = '!'\ndef loud(t): return t.upper()\ndef shout(t): return loud(t) + MARK\n"
    (tmp_path / "only_here.py").write_text(source)
    monkeypatch.syspath_prepend(tmp_path)
    driver_only_func = importlib.import_module("only_here").shout
    for func in (driver_only_func, partial(driver_only_func)):
        assert run_extractor(spark, python_extractor(func, "string"), "mug") == ["MUG!"]
