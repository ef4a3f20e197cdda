"""Tests for incremental ingestion, restarts and crash recovery. All files are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quayside import DRAIN, PRODUCTS, STRICT_PRODUCTS, ingest
from quayside.functions.python import python_extractor
from quayside.lake.loading import append_to_lake
from quayside.plans.ingestion import FEED_RECORDS_SQL
from quayside.plans.tables import feed_files
from quayside.products import product_rejection_rules
from quayside.session import defaults, small_file_settings
from quayside.sources.decoding import FEEDS
from quayside.sources.unpacking import write_files
from quayside.streaming.ingest import ingest_validated, preview
from quayside.streaming.sinks import (
    COMMIT_LOG,
    BatchLake,
    CheckpointMismatch,
    process_available_input,
)
from tests.awkward import HEADER
from tests.comparison import assert_matches_sql
from tests.helpers import (
    row_multiset,
    data_files,
    document,
    create_empty_landing,
    remove_last_log_entry,
    write_packed_files,
    values,
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that ingests all available landing files and reads the test's lake."""

    def ingest_and_read(landing, checkpoint="checkpoint", lake="lake", **options):
        lake = str(tmp_path / lake)
        checkpoint = str(tmp_path / checkpoint)
        ingest(spark, landing, lake, checkpoint, DRAIN, **options).awaitTermination()
        return spark.read.parquet(lake)

    return ingest_and_read


def test_ingests_text_csv_and_json_into_one_lake(tmp_path, load):
    landing = create_empty_landing(tmp_path)
    (tmp_path / "text/a.txt").write_text(document("Pr1"))
    (tmp_path / "csv/a.csv").write_text(
        f"{HEADER}\nPr1,Lamp,Home,10,2025-06-01,2026-06-01"
    )
    (tmp_path / "json/a.json").write_text(
        '{"p_id": "Pr1", "p_name": "Lamp", "p_category": "Home", "p_price": 10,\n'
        ' "p_created_date": "2025-06-01", "p_expiry_date": "2026-06-01"}'
    )
    lake_df = load(landing)
    assert lake_df.schema == PRODUCTS.schema
    assert row_multiset(lake_df) == {
        ("Pr1", "Lamp", "Home", 10.0, date(2025, 6, 1), date(2026, 6, 1)): 3
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_loose_and_packed_files_produce_same_records(
    spark, tmp_path, load, request, tables
):
    data_dir = request.getfixturevalue(tables)
    landing = create_empty_landing(tmp_path)
    for feed in FEEDS:
        write_files(feed_files(spark, data_dir, feed), str(tmp_path / feed))
    with defaults(spark, small_file_settings(spark)):
        assert_matches_sql(load(landing), FEED_RECORDS_SQL, data_dir)


@pytest.mark.parametrize("packed", [False, True])
def test_ingest_handles_wide_csv_rows_and_backslashes(spark, tmp_path, load, packed):
    landing = create_empty_landing(tmp_path, packed=packed)
    row_suffix = "Tools,5,2025-01-01,2025-02-01"
    csv_text = (
        f'{HEADER}\nPr1,Saw,{row_suffix}{"," * 100_000}\nPr2,"Pipe 1/2\\",{row_suffix}'
    )
    if packed:
        write_packed_files(tmp_path / "csv", {"a": csv_text})
    else:
        (tmp_path / "csv/a").write_text(csv_text)
    common_values = ("Tools", 5.0, date(2025, 1, 1), date(2025, 2, 1))
    expected = Counter(
        [("Pr1", "Saw", *common_values), ("Pr2", "Pipe 1/2\\", *common_values)]
    )
    assert row_multiset(load(landing)) == expected

    lake, quarantine = (
        BatchLake(spark, str(tmp_path / name)) for name in ("sound", "rejected")
    )
    checkpoint = str(tmp_path / "validated")
    query = ingest_validated(
        spark, landing, lake, quarantine, checkpoint, product_rejection_rules(), DRAIN
    )
    query.awaitTermination()
    assert row_multiset(lake.read(), *PRODUCTS.columns) == expected


def test_loose_files_are_deduplicated_by_name_regardless_of_age(tmp_path, load):
    landing = create_empty_landing(tmp_path)
    (tmp_path / "text/a").write_text(document("Pr1"))
    (tmp_path / "text/was_empty").touch()
    load(landing)
    for name, p_id in {
        "a": "Edited",
        "was_empty": "Filled",
        "copy": "Pr1",
        "old": "Pr2",
    }.items():
        (tmp_path / "text" / name).write_text(document(p_id))
    os.utime(tmp_path / "text/old", (86_400, 86_400))
    for _ in range(2):
        assert values(load(landing), "p_id") == ["Pr1", "Pr1", "Pr2"]


def test_packed_files_are_deduplicated_by_feed_and_name(tmp_path, load):
    landing = create_empty_landing(tmp_path, packed=True)
    write_packed_files(tmp_path / "text", {"a": "Pr1", "was_empty": ""})
    load(landing)
    write_packed_files(
        tmp_path / "text", {"a": "Edited", "was_empty": "Filled", "copy": "Pr1"}
    )
    write_packed_files(tmp_path / "json", {"a": '{"p_id": "Pr2"}'})
    assert values(load(landing), "p_id") == ["Pr1", "Pr1", "Pr2"]


def test_uncommitted_batch_is_invisible_and_replayed_exactly_once(
    spark, tmp_path, load
):
    landing = create_empty_landing(tmp_path)
    for p_id in ("Pr1", "Pr2"):
        (tmp_path / "text" / p_id).write_text(p_id)
        load(landing)
    written_files = data_files(tmp_path / "lake")
    remove_last_log_entry(tmp_path / "checkpoint/commits")
    remove_last_log_entry(tmp_path / "lake" / COMMIT_LOG)
    assert data_files(tmp_path / "lake") == written_files
    assert values(spark.read.parquet(str(tmp_path / "lake")), "p_id") == ["Pr1"]
    assert values(load(landing), "p_id") == ["Pr1", "Pr2"]


def test_lake_rejects_writes_without_matching_checkpoint(spark, tmp_path, load):
    landing = create_empty_landing(tmp_path)
    (tmp_path / "text/a").write_text("Pr1")
    df = load(landing)
    append_to_lake(df, str(tmp_path / "by_hand"))
    for checkpoint, lake in [
        ("new", "lake"),
        ("checkpoint", "new_lake"),
        ("new", "by_hand"),
    ]:
        with pytest.raises(CheckpointMismatch):
            load(landing, checkpoint, lake)
    with pytest.raises(ValueError, match="written by a stream"):
        append_to_lake(df, str(tmp_path / "lake"))


def test_running_ingest_processes_new_files_in_micro_batches(spark, tmp_path):
    landing = create_empty_landing(tmp_path, max_files_per_batch=2)
    for i in range(3):
        (tmp_path / f"text/{i}").write_text(f"Pr{i}")
    lake = str(tmp_path / "lake")
    query = ingest(
        spark, landing, lake, str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    try:
        process_available_input(query)
        assert spark.read.parquet(lake).count() == 3
        (tmp_path / "draft").write_text(f"{HEADER}\nPr3")
        (tmp_path / "draft").rename(tmp_path / "csv/later.csv")
        process_available_input(query)
        assert spark.read.parquet(lake).count() == 4
        assert [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ] == [2, 1, 1]
    finally:
        query.stop()
    assert query.exception() is None


def test_strict_ingest_commits_nothing_until_invalid_file_is_fixed(
    spark, tmp_path, load
):
    landing = create_empty_landing(tmp_path)
    (tmp_path / "text/a").write_text(document("Pr1"))
    load(landing, spec=STRICT_PRODUCTS)
    (tmp_path / "text/b").write_text(document("Pr2"))
    (tmp_path / "text/c").write_text(document("Pr3", start="2025-02-30"))
    with pytest.raises(StreamingQueryException, match="2025-02-30"):
        load(landing, spec=STRICT_PRODUCTS)
    assert values(spark.read.parquet(str(tmp_path / "lake")), "p_id") == ["Pr1"]
    (tmp_path / "text/c").write_text(document("Pr3"))
    assert values(load(landing, spec=STRICT_PRODUCTS), "p_id") == ["Pr1", "Pr2", "Pr3"]


def test_python_extractors_run_in_streaming_query(tmp_path, load):
    landing = create_empty_landing(tmp_path)
    (tmp_path / "text/a").write_text("Pr1 is a lamp")
    extract_last_word = python_extractor(lambda text: text.split()[-1], "string")
    spec = replace(
        PRODUCTS, extractors={**PRODUCTS.extractors, "p_name": extract_last_word}
    )
    assert row_multiset(load(landing, spec=spec), "p_id", "p_name") == {
        ("Pr1", "lamp"): 1
    }


def test_spec_rejects_unknown_or_reserved_column_names():
    with pytest.raises(ValueError, match="p_nmae"):
        replace(PRODUCTS, extractors={"p_nmae": PRODUCTS.extractors["p_name"]})
    with pytest.raises(ValueError, match="reserved"):
        replace(PRODUCTS, feed_names={"p_name": "file_name"})


def test_preview_prints_every_batch_without_truncation(spark, tmp_path, capsys):
    landing = create_empty_landing(tmp_path, max_files_per_batch=1)
    names = ["Long lamp " * 30 + "A", "Long lamp " * 30 + "B"]
    for i, name in enumerate(names):
        (tmp_path / f"text/{i}").write_text(document("Pr1", name=name))
    preview(spark, landing, DRAIN).awaitTermination()
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ["Batch 0", "Batch 1", *names, *PRODUCTS.columns]
    )


def test_crash_between_lake_and_quarantine_writes_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    landing = create_empty_landing(tmp_path)
    (tmp_path / "text/good").write_text(document("Pr1"))
    (tmp_path / "text/free").write_text(document("Pr2", price=0))
    (tmp_path / "json/cut").write_text("{")
    lake, quarantine = (
        BatchLake(spark, str(tmp_path / name)) for name in ("lake", "quarantine")
    )

    def run_ingest(checkpoint_name: str = "checkpoint") -> None:
        checkpoint = str(tmp_path / checkpoint_name)
        query = ingest_validated(
            spark,
            landing,
            lake,
            quarantine,
            checkpoint,
            product_rejection_rules(),
            DRAIN,
        )
        query.awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(quarantine, "append", lambda *_: 1 / 0)
        run_ingest()
    run_ingest()
    assert values(lake.read(), "file_name") == ["good"]
    assert row_multiset(quarantine.read(), "file_name", "verdict") == Counter(
        [("free", "bad_price"), ("cut", "unreadable")]
    )
    with pytest.raises(CheckpointMismatch):
        run_ingest("another checkpoint")
