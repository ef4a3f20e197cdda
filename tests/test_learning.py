"""Tests for the trained models on held-out data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from quayside.learning import names
from quayside.learning.names import predict_categories, train_category_model
from quayside.plans import extraction, models
from quayside.plans.tables import feed_files
from quayside.products import PRODUCT_COLUMNS
from tests.awkward import write_table
from tests.comparison import assert_matches_sql
from tests.helpers import NOON

# Synthetic layouts with no field labels. None of them appears in the sample tables.
LAYOUTS = [
    "We now stock {p_name} in {p_category}, article {p_id}, for {p_price:,.0f} rupees "
    "between {p_create_date:%d.%m.%Y} and {p_expiry_date:%d.%m.%Y}.",
    "{p_category}; {p_price:.2f}; {p_name}; {p_id}; {p_create_date}; {p_expiry_date}",
    "Until {p_expiry_date:%B %d, %Y} (since {p_create_date:%b %d, %Y})\n"
    "pay ₹{p_price:.0f} for {p_name}\nshelf = {p_category}\nitem = {p_id}",
]


@pytest.fixture(scope="module")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def split(rows: list, split_name: str) -> list:
    return [row for row in rows if row.data_split == split_name]


def test_category_accuracy_on_test_split(spark, larger_dir):
    rows = models.predict_missing_category(spark, larger_dir).collect()
    is_correct = [
        row.predicted_category == row.known_category for row in split(rows, "test")
    ]
    assert statistics.mean(is_correct) >= 0.8
    train_categories = {row.known_category for row in split(rows, "train")}
    assert {row.predicted_category for row in rows} <= train_categories


def test_price_model_beats_median_baseline_on_test_split(spark, larger_dir):
    rows = models.predict_missing_price(spark, larger_dir).collect()
    median_price = statistics.median(row.known_price for row in split(rows, "train"))
    test_rows = split(rows, "test")
    error = sum(
        abs(math.log(row.predicted_price / row.known_price)) for row in test_rows
    )
    assert error <= 0.7 * sum(
        abs(math.log(median_price / row.known_price)) for row in test_rows
    )


def test_known_categories_of_edge_case_rows(spark, awkward_dir, either_size):
    result_df = models.predict_missing_category(spark, awkward_dir)
    predicted_df = result_df.filter("predicted_category IS NOT NULL").drop(
        "predicted_category"
    )
    assert_matches_sql(predicted_df, models.KNOWN_CATEGORIES_SQL, awkward_dir)


def test_known_prices_of_edge_case_rows(spark, awkward_dir, either_size):
    result_df = models.predict_missing_price(spark, awkward_dir)
    predicted_df = result_df.filter(
        "predicted_price > 0 AND predicted_price < double('inf')"
    )
    assert_matches_sql(
        predicted_df.drop("predicted_price"), models.KNOWN_PRICES_SQL, awkward_dir
    )


@pytest.mark.parametrize("with_training", [True, False])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, with_training):
    train_row = (
        "Pr1",
        "Lamp",
        "Home",
        10.0,
        None,
        None,
        models.TEST_FROM - timedelta(microseconds=1),
    )
    test_rows = [
        (None, f"Kite {n}", "Toys", 9000.0, None, None, models.TEST_FROM)
        for n in range(9)
    ]
    write_table(tmp_path, "bronze_products", test_rows + [train_row] * with_training)
    category_rows = models.predict_missing_category(spark, str(tmp_path)).collect()
    price_rows = models.predict_missing_price(spark, str(tmp_path)).collect()
    category, price = ("home", pytest.approx(10.0)) if with_training else (None, None)
    assert [row.predicted_category for row in split(category_rows, "test")] == [
        category
    ] * 9
    assert [row.predicted_price for row in split(price_rows, "test")] == [price] * 9


def test_extracts_fields_of_held_out_products_in_unseen_layouts(
    spark, larger_dir, tmp_path
):
    parsed_df = extraction.parse_documents(spark, larger_dir).dropna()
    valid_rows = parsed_df.filter(
        "p_id RLIKE '^Pr[0-9]+$' AND p_create_date <= p_expiry_date"
    ).collect()
    id_counts = Counter(row.p_id for row in valid_rows)
    held_out = {
        row.file_name: row
        for row in sorted(valid_rows)[::8]
        if id_counts[row.p_id] == 1
    }
    texts = dict(
        feed_files(spark, larger_dir, "text").select("file_name", "file_text").collect()
    )
    for i, (name, row) in enumerate(held_out.items()):
        texts[name] = LAYOUTS[i % len(LAYOUTS)].format(**row.asDict())
    write_table(
        tmp_path,
        "text_files",
        [(name, NOON, NOON, text) for name, text in texts.items()],
    )

    result_df = models.extract_free_form_fields(spark, str(tmp_path)).filter(
        "method = 'model'"
    )
    extracted = {row.file_name: row for row in result_df.collect()}
    accuracy = {
        field: statistics.mean(
            extracted[name][field] == row[field] for name, row in held_out.items()
        )
        for field in PRODUCT_COLUMNS
    }
    assert len(held_out) >= 50
    assert min(accuracy.values()) >= 0.9, accuracy


def test_extraction_combines_labeled_fields_and_model_predictions(
    spark, larger_dir, tmp_path
):
    start, end = date(2025, 6, 3), date(2026, 1, 9)
    full_row = ("Pr990001", "Plain Lantern", "Lighting", 640.0, start, end)
    dates = f"Best From {start} to {end}"
    labels = "Product: Plain Lantern\nCategory: Lighting"
    free_text = "Pr990001 | Plain Lantern | Lighting | INR 640"
    # Synthetic documents mapped to their expected field values.
    cases = {
        f"Pr990001\nproduct: Plain Lantern\nCATEGORY: Lighting\ncosts rs. 640\n{dates}": full_row,
        f"#Pr990001\n{labels}\nCosts Rs.640\n{dates}": full_row,
        f"Pr990001\n{labels}\nNet Wt. (g): 250\nPrice: 640\n{dates}": full_row,
        f"Pr990001\n{labels}\n{dates}\nNet Wt. (g): 250": (
            *full_row[:3],
            None,
            start,
            end,
        ),
        f"Pr990001\n{labels}\nOffer From {start} until {end}": (
            *full_row[:3],
            None,
            None,
            None,
        ),
        f"2025-01-02: {free_text}, from {start} until {end}": full_row,
        f"{free_text}, until {end}": (*full_row[:4], None, end),
        f"{free_text}, {start}": (*full_row[:4], start, None),
    }
    texts = dict(
        feed_files(spark, larger_dir, "text").select("file_name", "file_text").collect()
    )
    texts |= {f"case {i}": text for i, text in enumerate(cases)}
    write_table(
        tmp_path,
        "text_files",
        [(name, NOON, NOON, text) for name, text in texts.items()],
    )
    result_df = models.extract_free_form_fields(spark, str(tmp_path)).filter(
        "file_name LIKE 'case %'"
    )
    assert [row[1:7] for row in sorted(result_df.collect())] == list(cases.values())


def test_word_can_vote_for_any_number_of_categories(spark):
    rare_rows = [
        (f"gadget {n}{suffix}", f"rare {n}") for n in range(20) for suffix in "abc"
    ]
    common_rows = [(f"loaf {n}", "bread") for n in range(300)]
    train_df = spark.createDataFrame(
        rare_rows + common_rows, ["p_name", "known_category"]
    )
    input_df = spark.createDataFrame([("gadget",)], ["p_name"])
    assert (
        predict_categories(input_df, train_category_model(train_df)).first()[1]
        == "rare 0"
    )


def test_predictions_match_brute_force_vote_totals(spark, either_size):
    rng = random.Random(0)
    weights = [1e-10, 1e-4, 0.01, 0.125, 0.2, 0.25, 0.3, 0.5]
    votes = {
        f"w{n}": {
            f"c{c}": rng.choice(weights[: n % 8 + 1]) for c in rng.sample(range(20), 6)
        }
        for n in range(40)
    }
    # The category with the highest total across these words is not the top one for any of them.
    votes |= {word: {word: 0.5, "second": 0.17} for word in "xyz"} | {"": {"c5": 0.0}}
    product_names = {
        " ".join(rng.sample(sorted(votes), rng.randint(1, 7))) for _ in range(400)
    }

    def get_top_category(name: str) -> str:
        totals = Counter()
        for word in {"", *name.split()}:
            totals.update(votes.get(word, {}))
        return min(totals, key=lambda category: (-round(totals[category], 9), category))

    model = spark.createDataFrame(
        [
            (word, list(category_weights.items()))
            for word, category_weights in votes.items()
        ],
        "word string, votes array<struct<category string, weight double>>",
    )
    expected = {name: get_top_category(name) for name in product_names} | {
        "x y z": "second",
        "unknown": "c5",
    }
    input_df = spark.createDataFrame([(name,) for name in expected], ["p_name"])
    assert dict(predict_categories(input_df, model).collect()) == expected


def test_candidate_votes_per_name_do_not_grow_with_rare_categories(spark):
    rare_rows = [(f"classic odd{n}", f"rare {n}") for n in range(200)]
    common_rows = [(f"loaf {n}", "bread") for n in range(300)]
    model = train_category_model(
        spark.createDataFrame(rare_rows + common_rows, ["p_name", "known_category"])
    )
    assert len(model.filter("word = 'classic'").first().votes) == 200
    input_df = spark.range(50).toDF("_name").withColumn("p_name", lit("classic loaf"))
    assert names._get_candidate_votes(input_df, model).count() <= 2 * 50


def test_extraction_covers_edge_cases_and_prefers_labeled_fields(
    spark, awkward_dir, either_size
):
    parsed_rows = extraction.parse_documents(spark, awkward_dir).collect()
    parsed_by_file = {row.file_name: row for row in parsed_rows}
    rows = models.extract_free_form_fields(spark, awkward_dir).collect()
    assert sorted(row.file_name for row in rows) == sorted(parsed_by_file)
    for row in rows:
        if None not in (labeled_values := tuple(parsed_by_file[row.file_name])):
            assert (*row[:4], math.floor(row.p_price), *row[5:]) == (
                *labeled_values,
                "labels",
            )
