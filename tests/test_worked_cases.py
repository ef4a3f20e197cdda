"""Edge-case tests for the named queries, with hand-computed expected results.

All rows and files are synthetic. Dates are given as day offsets from 1 June 2025, and timestamps
as offsets in seconds from midnight UTC on that date.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from math import inf, nan

import pytest

from quayside.plans.listing import discover_queries
from tests.awkward import ACUTE, HEADER, write_empty_folder, write_table

SECONDS_PER_DAY = 86_400
NEW_YEAR_OFFSET_SECONDS = -151 * SECONDS_PER_DAY
ALL_NULLS = (None,) * 6


def on(days: int | None) -> date | None:
    return None if days is None else date(2025, 6, 1) + timedelta(days)


def at(seconds: float) -> datetime:
    return datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def row(
    p_id="Pr1", price=None, start=None, end=None, *, name=None, kind="Home", written=0
):
    return (p_id, name, kind, price, on(start), on(end), at(written))


def file(
    name: str, content: str, landed_offset: float = 0, modified_offset: float = 0
) -> tuple:
    return (name, at(landed_offset), at(modified_offset), content)


def terms(p_id: str, price: int, start: int) -> str:
    return f"{p_id} Costs Rs.{price} Best From {on(start)} to {on(99)}"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a named query and asserts its result, ignoring row order."""

    def assert_query_result(
        name: str, expected: list[tuple], lake=(), text=(), json=(), csv=(), part=()
    ):
        write_empty_folder(tmp_path)
        feeds = {"text_files": text, "json_files": json, "csv_files": csv}
        for table, rows in {"bronze_products": lake, "part": part, **feeds}.items():
            write_table(tmp_path, table, list(rows))
        actual = [
            tuple(
                round(value, 6) if isinstance(value, float) else value
                for value in record.values()
            )
            for record in discover_queries()[name](spark, str(tmp_path))
            .toArrow()
            .to_pylist()
        ]
        assert len(actual) == len(expected), actual
        assert all(
            actual.count(record) == expected.count(record) for record in expected
        ), actual

    return assert_query_result


def test_inventory_counts_bytes_and_groups_by_utc_date(answer):
    text = [
        file("a", "é" * 512, -1),
        file("_b", "", 0),
        file("c", "x" * 1023, SECONDS_PER_DAY - 1),
    ]
    expected = [
        ("text", on(-1), 1, 0, 0, 0, 1024, 1024),
        ("text", on(0), 2, 1, 1, 2, 1023, 1023),
    ]
    answer("landing_inventory", expected, text=text)


def test_resent_files_match_on_content_within_feed(answer):
    text = [
        file("b", "x"),
        file("a", "x"),
        file("c", "x", 1.9),
        file("d", "X"),
        file(".e", "x"),
    ]
    expected = [("text", "b", "a", 0), ("text", "c", "a", 1)]
    answer("resent_files", expected, text=text, csv=[file("f", "x", 9)])


def test_late_files_excludes_delay_of_exactly_one_week(answer):
    week_seconds = 7 * SECONDS_PER_DAY
    text = [file("new", "", 0), file("tied", "", 0, -2 * week_seconds)]
    text += [
        file("on the limit", "", 1, -week_seconds),
        file("beyond", "", 1, -week_seconds - 1),
    ]
    answer("late_files", [("text", "beyond", at(0), week_seconds + 1)], text=text)


def test_header_drift_is_classified_by_parsed_column_names(answer):
    reordered = ",".join(reversed(HEADER.split(",")))
    quoted = HEADER.replace("p_id", '"p_id"')
    statuses = {
        quoted: "declared",
        reordered: "reordered",
        f"{HEADER},": "wider",
        "P_ID;x": "altered",
    }
    csv = [file(status, f"\n{header}\n1\n \n2") for header, status in statuses.items()]
    csv += [file("a", "1,2", 1), file("b", "3\n4", 2), file("blank", " \n")]
    expected = [
        (header, status, 1, 2, at(0), at(0)) for header, status in statuses.items()
    ]
    answer(
        "csv_header_drift", [*expected, (None, "absent", 2, 1, at(1), at(2))], csv=csv
    )


def test_label_discovery_requires_leading_letter_and_limits_length(answer):
    text = [
        file("a", f" A :\rA: b:c\n1st: x\n{'k' * 30}: x\n{'k' * 31}: x"),
        file("b", "A:  "),
    ]
    answer("text_label_discovery", [("A", 3, 2, 2), ("k" * 30, 1, 1, 0)], text=text)


def test_json_schema_discovery_recurses_into_objects_but_not_arrays(answer):
    nested_json = '{"a":' * 12 + '[{"hidden": 1}]' + "}" * 12
    json = [
        file("deep", f'{nested_json}\n{{"later": 1}}', 5),
        file("cut", '{"p_id": 1'),
    ]
    json.append(
        file("flat", '[{"a.a": {}, "a": {"a": {}}}, {"p_id": null}, {"p_id": null}]', 3)
    )
    expected = [
        (".".join("a" * depth), "object", 1, 1, at(5), False) for depth in range(3, 12)
    ]
    expected += [
        ("a", "object", 2, 2, at(3), False),
        ("a.a", "object", 3, 2, at(3), False),
    ]
    expected += [(".".join("a" * 12), "array", 1, 1, at(5), False)]
    answer(
        "json_schema_discovery",
        [*expected, ("p_id", "null", 2, 1, at(3), True)],
        json=json,
    )


def test_strict_date_check_validates_only_first_date_range(answer):
    text = [
        file("a", "Best From 2023-02-29 to 2024-02-29"),
        file(
            "b", "Best From 2025-01-02to2025-01-01 Best From 2025-13-01 to 2025-13-01"
        ),
    ]
    answer("strict_date_check", [("a", "p_create_date", "2023-02-29")], text=text)


def test_field_completeness_does_not_count_blanks_as_populated(answer):
    json = [file("a", '[{"p_id": "x", "p_name": " "}, {"p_id": "", "p_price": 0}]')]
    field_stats = {"p_id": (0, 1, 0.5), "p_name": (1, 1, 0), "p_price": (1, 0, 0.5)}
    field_stats |= dict.fromkeys(
        ("p_category", "p_create_date", "p_expiry_date"), (2, 0, 0)
    )
    expected = [("json", on(0), name, 2, *stats) for name, stats in field_stats.items()]
    answer("feed_field_completeness", expected, json=json)


def test_cross_feed_conflicts_ignore_fractional_part_of_price(answer):
    text = [file("a", terms("Pr1", 5, 0)), file("b", terms("Pr2", 5, 0))]
    lines = [
        f"Pr{n},,,{price},{on(0)}" for n, price in ((1, 5.9), (2, 6), (3, 1), (3, 2))
    ]
    csv = [file("c", "\n".join([HEADER, *lines]))]
    answer(
        "cross_feed_conflicts", [("Pr2", on(0), 2, 2, 0, 0, 2, 1)], text=text, csv=csv
    )


def test_reconciliation_matches_null_values_but_not_null_ids(answer):
    csv = [file("a", f"{HEADER}\nPr1,,Home,5\nPr1,,Home,5\nPr1,,Home,6\n,,Home,6")]
    expected = [
        ("Pr1", None, "Home", 5, None, None, 2, 1, "present"),
        ("Pr1", None, "Home", 6, None, None, 1, 0, "revised"),
        (None, None, "Home", 6, None, None, 1, 0, "new"),
    ]
    answer(
        "reconcile_feeds_with_lake", expected, [row("Pr1", 5), row(None, 5)], csv=csv
    )


def test_deduplication_ignores_only_write_timestamp(answer):
    lake = [row(written=1), row(written=9), row(written=9), row("Pr1 ")]
    expected = [(*row()[:6], 3, at(1), at(9)), (*row("Pr1 ")[:6], 1, at(0), at(0))]
    answer("lake_dedup", expected, lake)


def test_standardize_picks_most_frequent_spelling_and_breaks_ties_by_sort_order(answer):
    lake = [
        row(" pR7", name=f"e{ACUTE} \t x", kind="b"),
        row("prx", name=" ", kind=" B"),
    ]
    lake += [row(kind=category) for category in "aaA"]
    expected = [
        row("Pr7", name="é x", kind="B"),
        row("prx", kind="B"),
        *[row(kind="a")] * 3,
    ]
    answer("lake_standardize", expected, lake)


def test_forward_fill_uses_only_strictly_earlier_rows(answer):
    earlier_rows = [row(price=1), row(price=2, name=""), row(None, 9)]
    later_row = row(written=1, kind=None)
    expected = [(*values, 0) for values in (*earlier_rows, row(None, written=1))]
    expected.append((*row(price=2, name="", written=1), 3))
    answer(
        "fill_missing_fields",
        expected,
        [*earlier_rows, later_row, row(None, written=1)],
    )


def test_rows_expiring_on_cutoff_date_are_not_archived(answer):
    expected = [
        ("archive", "Home", 1, on(-1), on(-1)),
        ("live", "Home", 2, on(0), on(0)),
    ]
    answer("lake_archive_expired", expected, [row(end=-1), row(end=0), row()])


def test_snapshot_diff_ignores_late_arriving_older_versions(answer):
    lake = [
        row(p_id, 5, 0, written=NEW_YEAR_OFFSET_SECONDS - 1)
        for p_id in ("changed", "late", "renewed")
    ]
    lake += [
        row("changed", None, 1, name="x"),
        row("late", 9, -1),
        row("renewed", 5, 1),
    ]
    lake.append(row("new", 7, written=NEW_YEAR_OFFSET_SECONDS))
    expected = [
        ("changed", "changed", "p_name,p_price", 5, None),
        ("new", "added", None, None, 7),
    ]
    answer("lake_snapshot_diff", expected, lake)


def test_late_arriving_price_splits_history_interval(answer):
    lake = [
        row("Pr1", 5, day, written=NEW_YEAR_OFFSET_SECONDS) for day in (0, 1, 4)
    ] + [row("Pr1", 6, 2)]
    versions = [(1, 5, on(0), on(2)), (2, 6, on(2), on(4)), (3, 5, on(4), None)]
    answer("product_price_history", [("Pr1", *version) for version in versions], lake)


def test_upsert_prioritizes_create_date_over_arrival_time(answer):
    text = [file("a", terms("Pr1", 9, -1), 5), file("b", terms("Pr2", 1, 0), 5)]
    expected = [row("Pr1", 5, 0), ("Pr2", None, None, 1, on(0), on(99), at(5))]
    answer(
        "current_products_upsert", expected, [row("Pr1", 5, 0), row("Pr2", 5, 0)], text
    )


def test_rollup_distinguishes_null_groups_from_subtotals(answer):
    home_stats = (1, 1, 4, 4)
    null_group_stats = (1, 1, None, None)
    expected = [
        ("category_month", "Home", on(0), *home_stats),
        ("category", "Home", None, *home_stats),
        ("month", None, on(0), *home_stats),
        *(
            (grain, None, None, *null_group_stats)
            for grain in ("category_month", "category", "month")
        ),
        ("total", None, None, 2, 1, 4, 4),
    ]
    answer(
        "category_month_rollup",
        expected,
        [row("Pr1", 4, 29), row("Pr1", inf, kind=None)],
    )


def test_top_products_rank_by_latest_price_then_id(answer):
    lake = [row(p_id, 5, 0) for p_id in "abcdefghijk"] + [
        row("k", 99, -1),
        row("j", nan, 1),
    ]
    expected = [
        ("Home", rank, p_id, None, 5) for rank, p_id in enumerate("abcdefghij", 1)
    ]
    answer("top_priced_products", expected, lake)


def test_outliers_differ_from_lower_median_by_more_than_factor_of_eight(answer):
    lake = [row("Pr1", price) for price in (0.5, 1, 8, 9, 64, 65)]
    lake += [row("few", price) for price in (1, 1, 1, 99)]
    expected = [
        ("Pr1", at(0), 0.5, 8, 0.0625, "low"),
        ("Pr1", at(0), 65, 8, 8.125, "high"),
    ]
    answer("price_outliers", expected, lake)


def test_price_index_chains_geometric_means_of_month_over_month_ratios(answer):
    lake = [row("a", 1, -31), row("a", 3, -1), row("a", 4, 0), row("a", 2, 30)]
    lake += [
        row("b", 1, -1),
        row("b", 8, 29),
        row("skips", 1, -1),
        row("skips", 50, 30),
    ]
    expected = [("Home", on(0), 2, 4, 400), ("Home", on(30), 1, 0.5, 200)]
    answer("category_price_index", expected, lake)


def test_equidistant_price_is_assigned_to_lower_tier(answer):
    lake = [row(price=price) for price in (1, 2, 4, 4, 64, 64)] + [
        row(price=1, kind="Flat")
    ] * 6
    tiers = [(1, 2, 1, 2, 1.414214), (2, 2, 4, 4, 4), (3, 2, 64, 64, 64)]
    answer("price_tiers", [("Home", *tier) for tier in tiers], lake)


def test_median_price_averages_two_middle_values(answer):
    lake = [
        row(p_id, price, 0)
        for p_id, price in (("a", -4), ("a", 0), ("b", 1), (None, 903))
    ]
    lake += [
        row("c", inf, 0),
        row("c", 5, -152),
        row("c", 5, 214),
        row("c", 7, 213, kind=None),
    ]
    answer(
        "lake_sql", [("Home", 4, 2, -4, 903, 225, 0.5), (None, 1, 1, 7, 7, 7, 7)], lake
    )


def test_products_expiring_within_30_days_are_reported_unless_renewed(answer):
    lake = [row("today", 5, 0, 0), row("last", None, 0, 9), row("last", 1, 1, 30)]
    lake += [row("later", 5, 0, 31), row("renewed", 5, 0, 9), row("renewed", 5, 40, 50)]
    answer(
        "expiring_products", [("today", on(0), 0, 5), ("last", on(30), 30, None)], lake
    )


def test_adjacent_validity_intervals_have_no_gap(answer):
    lake = [
        row("a", 1, *interval)
        for interval in ((0, 5), (1, 2), (6, 6), (8, 9), (20, 15))
    ]
    answer("validity_gaps", [("a", on(7), on(7), 1)], lake)
    timeline = [
        ("Home", on(day), count) for day, count in ((0, 1), (8, 2), (9, 1), (10, 0))
    ]
    answer("valid_products_timeline", timeline, [*lake, row("b", 1, 7, 8)])


def test_overlapping_offers_with_different_prices_conflict(answer):
    offers = [(1, 0, 5), (1, 0, 5), (1, 2, 9), (2, 5, 6), (3, 10, 11)]
    answer(
        "overlapping_price_conflicts",
        [("a", 4, 2, on(5))],
        [row("a", *offer) for offer in offers],
    )


def test_shelf_life_buckets_have_inclusive_upper_bounds(answer):
    lake = [row(start=0, end=end) for end in (None, -1, 0, 30, 31, 182, 183, 366)]
    buckets = [("unknown", 1, None, 0), ("reversed", 1, -1, 1), ("month", 2, 15, 0)]
    buckets += [("half_year", 2, 106.5, 0), ("year", 1, 183, 0), ("longer", 1, 366, 0)]
    answer(
        "shelf_life_profile",
        [("Home", label, n, n / 8, *stats) for label, n, *stats in buckets],
        lake,
    )


def test_name_similarity_counts_transposition_as_two_edits(answer):
    lake = [row(name=name) for name in ("Lamp", " lamp", "lmap", "lam🌿", "a", "")]
    answer("similar_product_names", [("lamp", "lam🌿", 2, 1)], lake)


def test_identity_groups_require_shared_name_to_occur_twice_per_id(answer):
    repeated_pairs = [
        ("Pr9", "a"),
        ("Pr10", "A "),
        ("Pr10", "b"),
        ("Pr3", "b"),
        ("odd", "b"),
    ] * 2
    lake = [row(p_id, name=name) for p_id, name in [*repeated_pairs, ("Pr1", "a")]]
    expected = [
        ("Pr1", "Pr1", 1),
        *((p_id, "Pr10", 3) for p_id in ("Pr9", "Pr10", "Pr3")),
    ]
    answer("product_identity_groups", expected, lake)


def test_gap_of_exactly_30_minutes_extends_delivery_session(answer):
    text = [file("a", "é"), file("_b", "", 1800), file("c", "x", 3601)]
    expected = [("text", at(0), at(1800), 2, 2), ("text", at(3601), at(3601), 1, 1)]
    answer("stream_delivery_sessions", expected, text=text)


def test_price_change_of_exactly_25_percent_does_not_alert(answer):
    price_events = [(100, 0), (125, 1), (1, 1), (93.75, 2), (0, 3), (70, 4)]
    lake = [row(price=price, written=offset) for price, offset in price_events]
    answer("stream_price_alerts", [("Pr1", at(4), 70, 93.75, at(2))], lake)


def test_cross_feed_match_includes_confirmation_after_exactly_one_day(answer):
    offsets = {
        "too early": -SECONDS_PER_DAY - 1,
        "just": -SECONDS_PER_DAY,
        "tied": 0,
        "after": 1,
    }
    text = [file(name, terms("Pr1", 1, 0), offset) for name, offset in offsets.items()]
    confirmed_at = {"just": at(0), "tied": at(0)}
    expected = [
        (name, "Pr1", on(0), at(offset), confirmed_at.get(name))
        for name, offset in offsets.items()
    ]
    answer(
        "stream_cross_feed_match",
        expected,
        text=text,
        csv=[file("a", f"x\nPr1,,,,{on(0)}")],
    )


def test_enrichment_ignores_future_dated_prices(answer):
    lake = [row("Pr1", 1, -5), row("Pr1", 2, 0), row("Pr1", 3, 1), row("Pr2", 4, 1)]
    text = [file(p_id, terms(p_id, 9, 0)) for p_id in ("Pr1", "Pr2", "Pr3")]
    lookup_results = {
        "Pr1": (True, 2, on(0)),
        "Pr2": (True, None, None),
        "Pr3": (False, None, None),
    }
    expected = [
        ("text", p_id, p_id, 9, on(0), *values)
        for p_id, values in lookup_results.items()
    ]
    answer("stream_enrich_from_lake", expected, lake, text)


def test_totals_and_profiles_skip_non_finite_prices(answer):
    lake = [row("", -2, 0), row("a", nan, written=1), row("a", nan, written=2)]
    answer("stream_category_totals", [("Home", 3, 1, -2, -2, at(2))], lake)
    answer("lake_compact", [("2025-06", 1, 1, -2, 1), ("unknown", 2, 1, None, 1)], lake)
    profile = [
        ("p_id", 3, 0, 2, 2, "", "a", None, None),
        ("p_category", 3, 0, 1, 3, "Home", "Home", None, None),
        ("p_price", 3, 0, 2, 2, None, None, -2, -2),
        ("p_create_date", 3, 2, 1, 1, "2025-06-01", "2025-06-01", None, None),
        *(
            (name, 3, 3, 0, 0, None, None, None, None)
            for name in ("p_name", "p_expiry_date")
        ),
    ]
    answer("catalog_column_stats", profile, lake)


def test_catalog_reflects_appended_rows_and_new_columns(answer):
    json = [
        file(
            "a",
            '[{"p_category": "Home", "currency": "INR", "p_price": -1}, {}]',
            10 * SECONDS_PER_DAY,
        )
    ]
    answer("catalog_refresh", [("Home", 1, 2), (None, 0, 1)], [row()], json=json)
    by_currency = [("Home", None, 1), ("Home", "INR", 1), (None, None, 1)]
    answer("catalog_schema_change", by_currency, [row()], json=json)
    report = [("Home", 1, -1, None, None), (None, 1, None, None, None)]
    answer("ingest_catalog_report", report, json=json)
    answer(
        "ingest_live_arrivals",
        [(1, 0, 0, None), (2, 2, 0, -1), (3, 2, 0, -1)],
        json=json,
    )


def test_conform_foreign_table_sets_missing_dates_to_null(answer):
    expected = [("-7", " bolt", "STEEL", 1.5, None, None), row()[:6]]
    answer(
        "conform_foreign_table", expected, [row()], part=[(-7, " bolt", "STEEL", 1.5)]
    )


def test_repair_queries_flag_malformed_json_and_parse_full_prices(answer):
    jsonl_file = file("lines", '\n{"p_id": "a"}\n{"p_id": "b"}\n{"p_id": "c"} x\n{}')
    recovered = [
        (3, "b", *ALL_NULLS[1:], False),
        (4, *ALL_NULLS, True),
        (5, *ALL_NULLS, False),
    ]
    answer(
        "recover_json_lines",
        [("lines", *values) for values in recovered],
        json=[jsonl_file],
    )

    text_file = file("two", "d\nProduct: D\nCosts Rs.1,250.50\n\ne\nProduct: E")
    products = [(1, "d", "D", None, 1, None, None), (2, "e", "E", *ALL_NULLS[2:])]
    answer(
        "split_multi_product_documents",
        [("two", *product) for product in products],
        text=[text_file],
    )
    answer("extract_full_prices", [("two", 1, 1250.5, True)], text=[text_file])

    csv_file = file("sheet", "P_ID,p_price\nf,2\nP_ID,p_price")
    answer(
        "csv_bind_by_header",
        [("sheet", 1, "f", None, None, 2, None, None)],
        csv=[csv_file],
    )
    rerouted = [
        ("csv", "lines", "json", 1, "a", *ALL_NULLS[1:]),
        ("json", "two", "text", *products[0]),
    ]
    answer(
        "reroute_misfiled_files", rerouted, json=[text_file], csv=[jsonl_file, csv_file]
    )

    expected = [
        ("csv", "lines", *values[1:])
        for values in [(2, "a", *ALL_NULLS[1:], False), *recovered]
    ]
    expected += [
        ("text", "two", "d", "D", None, 1250.5, None, None, False),
        ("text", "two", "e", "E", *ALL_NULLS[2:], False),
        ("json", "sheet", "f", None, None, 2, None, None, False),
        ("json", "cut", *ALL_NULLS, True),
    ]
    answer(
        "backfill_repaired",
        expected,
        text=[text_file],
        json=[csv_file, file("cut", "{")],
        csv=[jsonl_file],
    )


def test_custom_extractors(answer):
    label = "Net Wtx (g): 1 Net Wt. (g):\n2.5.1 Offer From 2025-02-29 until 2025-06-01"
    text = [
        file(
            "a",
            f"{label}\rBarcode: 0000000000017 Size: 1x2 cm Size:1 x2x .5 Size:1x2x3in",
        )
    ]
    answer("extract_custom_labels", [("a", None, 2.5, None, on(0))], text=text)
    answer("custom_scalar_extractor", [("a", "0000000000017", True)], text=text)
    answer("custom_struct_extractor", [("a", 25.4, 50.8, 76.2)], text=text)
    answer("replace_cr", [("_a", " \n\t ", 2)], text=[file("_a", "\r\n\t\r")])


def test_render_documents_truncates_price_to_integer(answer):
    document = "Pr1\n\nCategory: Home\n\nCosts Rs.5\n"
    expected = [("Pr1", document, True), ("Pr1", document, False)]
    answer("render_documents", expected, [row(price=5), row(price=5.9)])


def test_nested_and_flat_json_readers_handle_malformed_files_consistently(answer):
    json = [
        file("open", '{"p_id": "a", "p_name": "L\n}'),
        file("b", '{"p_id": 1, "supplier": 2}'),
    ]
    answer("scan_json", [("open", *ALL_NULLS), ("b", "1", *ALL_NULLS[1:])], json=json)
    answer(
        "flatten_nested_json",
        [("open", *ALL_NULLS[2:]), ("b", "1", *ALL_NULLS[3:])],
        json=json,
    )
