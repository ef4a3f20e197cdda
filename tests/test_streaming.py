"""Tests for stateful streaming jobs: crash recovery in every micro-batch, and state eviction."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, when

from quayside.lake.current import CurrentProducts
from quayside.plans import streams, upkeep
from quayside.plans.tables import landing, read_lake, stream_settings
from quayside.products import PRODUCTS
from quayside.session import defaults
from quayside.sources.decoding import FEEDS
from quayside.sources.landing import Folder
from quayside.sources.replay import LandingReplay, Replay
from quayside.storage.versioned import VersionedTable
from quayside.streaming import monitors
from quayside.streaming.alerts import alert_on_price_jumps
from quayside.streaming.confirmation import ConfirmationLedger
from quayside.streaming.enrichment import enrich_from_lake
from quayside.streaming.ingest import ingest_distinct, pack
from quayside.streaming.sinks import DRAIN, BatchLake, CheckpointMismatch, write_lake
from tests.awkward import HEADER
from tests.comparison import assert_matches_sql
from tests.helpers import (
    NOON,
    row_multiset,
    document,
    create_empty_landing,
    remove_last_log_entry,
    write_packed_files,
    values,
)

# These timestamps split the edge-case files' days, delivery sessions and windows across batches.
SLICE_BOUNDARIES = [
    datetime(2025, 6, 11, 0, 15, tzinfo=timezone.utc),
    datetime(2025, 6, 16, 0, 0, tzinfo=timezone.utc),
    datetime(2025, 6, 16, 23, 30, tzinfo=timezone.utc),
]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def feeds(spark, awkward_dir) -> LandingReplay:
    return LandingReplay(landing(awkward_dir).files(spark), SLICE_BOUNDARIES)


@pytest.fixture
def lake(spark, awkward_dir) -> Replay:
    return Replay(read_lake(spark, awkward_dir), "written_at", 4)


@pytest.fixture
def run_with_crashes(spark, checkpoint):
    """Run a job twice per slice, simulating a crash just before the checkpoint commit."""

    def run(replay, job, *args) -> None:
        with defaults(spark, stream_settings(spark)):
            for _ in replay:
                job(*args, checkpoint, DRAIN).awaitTermination()
                remove_last_log_entry(f"{checkpoint}/commits")
                job(*args, checkpoint, DRAIN).awaitTermination()

    return run


def test_distinct_records(spark, awkward_dir, feeds, output, run_with_crashes):
    sink = BatchLake(spark, output)
    run_with_crashes(feeds, ingest_distinct, spark, feeds.landing, sink)
    assert_matches_sql(sink.read(), streams.STREAM_DEDUP_RECORDS_SQL, awkward_dir)


def test_category_totals(spark, awkward_dir, lake, output, run_with_crashes):
    table = VersionedTable(spark, output)
    run_with_crashes(lake, monitors.follow_category_totals, lake.stream(), table)
    assert_matches_sql(table.read(), streams.STREAM_CATEGORY_TOTALS_SQL, awkward_dir)


def test_parse_health(spark, awkward_dir, feeds, output, run_with_crashes):
    table = monitors.open_health_table(spark, output)
    run_with_crashes(feeds, monitors.follow_parse_health, spark, feeds.landing, table)
    assert_matches_sql(table.read(), streams.STREAM_PARSE_HEALTH_SQL, awkward_dir)


def test_delivery_sessions(spark, awkward_dir, feeds, output, run_with_crashes):
    table = VersionedTable(spark, output)
    sizes_df = monitors.file_sizes(feeds.landing.files(spark, streaming=True))
    run_with_crashes(feeds, monitors.follow_deliveries, sizes_df, table)
    assert_matches_sql(table.read(), streams.STREAM_DELIVERY_SESSIONS_SQL, awkward_dir)


def test_price_alerts(spark, awkward_dir, lake, output, run_with_crashes):
    sink = BatchLake(spark, output)
    run_with_crashes(lake, alert_on_price_jumps, lake.stream(), sink)
    assert_matches_sql(sink.read(), streams.STREAM_PRICE_ALERTS_SQL, awkward_dir)


def test_confirmations(spark, awkward_dir, feeds, output, run_with_crashes):
    ledger = ConfirmationLedger(spark, output)
    run_with_crashes(feeds, ledger.follow, feeds.landing)
    assert_matches_sql(ledger.read(), streams.STREAM_CROSS_FEED_MATCH_SQL, awkward_dir)


def test_enrichment(spark, awkward_dir, feeds, output, run_with_crashes):
    records_df = feeds.landing.records(spark, PRODUCTS, streaming=True)
    stream_df = records_df.select(
        "feed", "file_name", "p_id", "p_price", "p_create_date"
    )
    sink = BatchLake(spark, output)
    run_with_crashes(
        feeds, enrich_from_lake, stream_df, read_lake(spark, awkward_dir), sink
    )
    assert_matches_sql(sink.read(), streams.STREAM_ENRICH_FROM_LAKE_SQL, awkward_dir)


def test_current_products(spark, awkward_dir, feeds, output, run_with_crashes):
    current = CurrentProducts(spark, output)
    current.build(read_lake(spark, awkward_dir))
    run_with_crashes(feeds, current.follow, feeds.landing)
    assert_matches_sql(current.read(), upkeep.CURRENT_PRODUCTS_UPSERT_SQL, awkward_dir)


@pytest.fixture
def folders(tmp_path):
    return create_empty_landing(tmp_path, packed=True, unique_names=True)


def write_feed_files(root, p_id: str, day_offset: float, feeds=FEEDS) -> None:
    """Write one synthetic file per feed, each with a distinct record sharing the same ID and date."""
    texts = {
        "text": document(p_id),
        "json": f'{{"p_id": "{p_id}", "p_created_date": "2025-06-01"}}',
        "csv": f"{HEADER}\n{p_id},,,5,2025-06-01",
    }
    for feed in feeds:
        write_packed_files(
            root / feed, {uuid4().hex: texts[feed]}, NOON + timedelta(days=day_offset)
        )


def get_state_row_count(query) -> int:
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize("speaking", [FEEDS, ("text", "json")])
def test_dedup_state_is_evicted_for_past_days(
    spark, tmp_path, folders, output, checkpoint, speaking
):
    sink = BatchLake(spark, output)
    for day in (0, 1, 30):
        write_feed_files(tmp_path, "Pr1", day, speaking)
        query = ingest_distinct(spark, folders, sink, checkpoint, DRAIN)
        assert get_state_row_count(query) == len(speaking)
    assert sink.read().count() == 3 * len(speaking)


def test_late_records_are_deduplicated_after_state_eviction(
    spark, tmp_path, folders, output, checkpoint
):
    sink = BatchLake(spark, output)
    for p_id, day in [("Pr6", 5), ("Pr7", 6), ("Pr2", 1), ("Pr2", 1), ("Pr6", 5)]:
        write_feed_files(tmp_path, p_id, day)
        ingest_distinct(spark, folders, sink, checkpoint, DRAIN).awaitTermination()
    expected = {(f"Pr{day}", date(2025, 6, day)): 3 for day in (2, 6, 7)}
    assert row_multiset(sink.read(), "p_id", "landed_day") == expected


def test_windows_are_stateless_and_count_late_records(
    spark, tmp_path, folders, output, checkpoint
):
    table = monitors.open_health_table(spark, output)
    for day in (0, 30, 0):
        write_feed_files(tmp_path, "Pr1", day, ["text", "json"])
        query = monitors.follow_parse_health(spark, folders, table, checkpoint, DRAIN)
        assert get_state_row_count(query) == 0
    expected = {
        ("text", 2, 0.0): 6,
        ("text", 1, 0.0): 6,
        ("json", 2, 1.0): 6,
        ("json", 1, 1.0): 6,
    }
    assert (
        row_multiset(table.read(), "feed", "n_records", "incomplete_share") == expected
    )
    with pytest.raises(CheckpointMismatch):
        monitors.follow_parse_health(spark, folders, table, f"{checkpoint}-new", DRAIN)


def test_lookup_excludes_records_outside_match_window(
    spark, tmp_path, folders, output, checkpoint
):
    ledger = ConfirmationLedger(spark, output)
    for day in (0, 2, 30):
        write_feed_files(tmp_path, f"Pr{day}", day, ["text", "json"])
        ledger.follow(folders, checkpoint, DRAIN).awaitTermination()
        candidates_df = ledger.within_reach([NOON.date() + timedelta(day)])
        assert values(candidates_df, "p_id") == [f"Pr{day}"] * 2
    confirmed_df = ledger.read().filter("confirmed_at = landed_at")
    assert values(confirmed_df, "p_id") == ["Pr0", "Pr2", "Pr30"]


def test_confirmation_handles_out_of_order_records(
    spark, tmp_path, folders, output, checkpoint
):
    ledger = ConfirmationLedger(spark, output)
    arrivals = [(0, "text"), (0.75, "json"), (30, "text"), (0.25, "csv"), (0.5, "text")]
    for day, feed in arrivals:
        write_feed_files(tmp_path, "Pr1", day, [feed])
        ledger.follow(folders, checkpoint, DRAIN).awaitTermination()
    day_offsets = [
        (unix_seconds(t) - NOON.timestamp()) / 86_400
        for t in ("landed_at", "confirmed_at")
    ]
    assert row_multiset(ledger.read(), *day_offsets) == {
        (0, 0.25): 1,
        (0.5, 0.75): 1,
        (30, None): 1,
    }


def test_replay_slices_stay_balanced_with_outlier_timestamp(spark, output, checkpoint):
    seconds = when(col("id") > 0, col("id") + NOON.timestamp()).otherwise(0)
    replay = Replay(
        spark.range(4000).select(timestamp_seconds(seconds).alias("at")), "at", 4
    )
    cumulative_counts = []
    for _ in replay:
        write_lake(replay.stream(), output, checkpoint, DRAIN).awaitTermination()
        cumulative_counts.append(spark.read.parquet(output).count())
    assert cumulative_counts == pytest.approx([1000, 2000, 3000, 4000], abs=5)


@pytest.mark.parametrize("packed", [False, True])
def test_file_with_old_mtime_is_still_ingested(
    spark, tmp_path, output, checkpoint, packed
):
    unpacked = create_empty_landing(tmp_path)
    sink = BatchLake(spark, output)
    text_folder = (
        Folder(str(tmp_path / "packed"), packed=True) if packed else unpacked.text
    )
    for p_id, modified_at in {"Pr1": NOON, "Pr2": NOON - timedelta(days=30)}.items():
        for feed, content in {
            "text": p_id,
            "json": "{}",
            "csv": f"{HEADER}\n,",
        }.items():
            (tmp_path / feed / p_id).write_text(content)
            os.utime(tmp_path / feed / p_id, (modified_at.timestamp(),) * 2)
        if packed:
            pack(
                spark, unpacked.text, text_folder.path, f"{checkpoint}-packing", DRAIN
            ).awaitTermination()
        folders = replace(unpacked, text=text_folder)
        ingest_distinct(spark, folders, sink, checkpoint, DRAIN).awaitTermination()
    assert values(sink.read().dropna(subset="p_id"), "p_id") == ["Pr1", "Pr2"]
