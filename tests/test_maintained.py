"""Tests for maintained catalog tables, file rollbacks, and migration to another store.

All records are synthetic test data.
"""

from __future__ import annotations

from datetime import date, timedelta
from threading import Barrier

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from quayside import DRAIN, LakeDatabase, ingest
from quayside.cli import main
from quayside.lake import relocation
from quayside.lake.current import CurrentProducts
from quayside.lake.history import PriceHistory
from quayside.lake.loading import LineageTable
from quayside.lake.maintenance import TieredLake
from quayside.lake.relocation import copy_and_verify, move_to_store
from quayside.lake.withdrawal import roll_back_files
from quayside.plans.maintained import catalog_maintained_tables, mount_viewfs
from quayside.plans.tables import (
    feed_folder,
    landing,
    create_temp_database,
    read_lake,
    table_path,
)
from quayside.session import run_concurrently
from quayside.sources.decoding import FEEDS
from quayside.storage.filesystem import FileSystem
from quayside.storage.versioned import VersionedTable
from quayside.streaming.sinks import VersionedLake
from tests.awkward import write_empty_folder, write_table
from tests.helpers import (
    NOON,
    row_multiset,
    data_files,
    document,
    get_physical_plan,
    values,
)

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    earlier = NOON - timedelta(30)
    write_empty_folder(folder)
    write_table(
        folder, "bronze_products", [("Pr1", "Lamp", "Home", 5.0, MAY, MAY, earlier)] * 2
    )
    texts = {
        "north_1": document("Pr1", price=99),
        "north_2": document("Pr2"),
        "north_3": document("Pr3"),
        "south_3": document("Pr3"),
        "north_4": "?",
    }
    files = [(name, NOON, NOON, text) for name, text in texts.items()]
    write_table(
        folder, "text_files", [*files, ("south_5", earlier, earlier, document("Pr5"))]
    )
    return str(folder)


def test_registered_tables_reflect_updates_in_sql(spark, data_dir, tmp_path):
    lake_df = read_lake(spark, data_dir)
    files_df = landing(data_dir).files(spark)
    classes = {
        "a": CurrentProducts,
        "b": PriceHistory,
        "c": LineageTable,
        "d": TieredLake,
    }
    current, history, lineage, tiers = (
        cls(spark, f"{tmp_path}/{n}") for n, cls in classes.items()
    )
    padded_df = lake_df.union(
        spark.range(20).select(col("id").cast("string"), *[lit(None)] * 6)
    )
    current.build(padded_df)
    history.build(lake_df)
    lineage.load(files_df.limit(0))
    tiers.append(lake_df)
    database = create_temp_database(spark)
    for name in classes:
        database.register(name, f"{tmp_path}/{name}")
    query = """
        SELECT (SELECT sum(p_price) FROM a), (SELECT max(version_no) FROM b),
               (SELECT count(*) FROM c), (SELECT count(*) FROM d WHERE store_name = 'archive')
    """
    assert database.sql(query).first() == (5.0, 1, 0, 0)

    updates_df = lake_df.withColumns({"p_price": lit(7.0), "p_create_date": lit(JUNE)})
    current.merge(updates_df.withColumnRenamed("written_at", "seen_at"))
    history.merge(updates_df)
    for _ in range(2):
        lineage.reload(files_df, [JUNE])
    tiers.archive_expired(JUNE)
    assert database.sql(query).first() == (7.0, 2, 5, 2)

    files_before = data_files(tmp_path)
    reopened_db = LakeDatabase(spark.newSession(), database.name)
    for name in classes:
        reopened_db.register(name, f"{tmp_path}/{name}")
    assert (
        reopened_db.sql(query).first() == (7.0, 2, 5, 2)
        and data_files(tmp_path) == files_before
    )
    assert reopened_db.columns("c")["landed_day"] == "date"
    assert list(reopened_db.columns("a")) == current.read().columns


def test_register_handles_path_redacted_by_spark(spark, tmp_path):
    database = create_temp_database(spark)
    table = VersionedTable(spark, f"{tmp_path}/it's hourly")
    table.write(spark.range(1))
    database.register("things", table.path)
    table.write(spark.range(5, 6))
    assert values(database.table("things"), "id") == [5]


def test_rollback_is_resumable_and_idempotent(spark, data_dir, tmp_path, monkeypatch):
    lake_df = read_lake(spark, data_dir)
    feeds = landing(data_dir)
    lineage = LineageTable(spark, f"{tmp_path}/l")
    current = CurrentProducts(spark, f"{tmp_path}/c")
    lineage.load(feeds.files(spark))
    current.build(lake_df)
    current.follow(feeds, f"{tmp_path}/checkpoint", DRAIN).awaitTermination()
    other_day_locations = lineage.table.locations(
        lambda partition: partition["landed_day"] != str(JUNE)
    )

    with monkeypatch.context() as patch:
        patch.setattr(lineage, "remove", lambda _: None)
        report_df = roll_back_files(
            col("file_name").startswith("north"), lineage, current, lake_df
        )
    assert sorted(
        row_multiset(report_df, "p_id", "n_withdrawn", "n_kept", "outcome", "p_price")
    ) == [
        ("Pr1", 1, 0, "reverted", 5.0),
        ("Pr2", 1, 0, "deleted", None),
        ("Pr3", 1, 1, "unchanged", 10.0),
    ]
    table_options = [f"--lineage={tmp_path}/l", f"--current={tmp_path}/c"]
    table_options.append(f"--lake={table_path(data_dir, 'bronze_products')}")
    for _ in range(2):
        main(["withdraw", "file_name LIKE 'north%'", *table_options])
        assert values(lineage.read(), "file_name") == ["south_3", "south_5"]
        prices = dict(current.read().select("p_id", "p_price").collect())
        assert prices == {"Pr1": 5.0, "Pr3": 10.0, "Pr5": 10.0}
    assert set(other_day_locations) < set(lineage.table.locations())


def test_move_avoids_directory_renames_and_is_resumable(
    spark, data_dir, tmp_path, monkeypatch
):
    database = create_temp_database(spark)
    store = mount_viewfs(spark, tmp_path.as_uri())
    original_rename = FileSystem.rename
    original_append = VersionedLake.append

    def rename_file(self, source, target):
        assert self.is_file(source)
        original_rename(self, source, target)

    def fail_on_quarantine_append(self, rows, batch):
        assert not self.path.endswith("quarantine")
        original_append(self, rows, batch)

    monkeypatch.setattr(FileSystem, "rename", rename_file)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedLake, "append", fail_on_quarantine_append)
        move_to_store(read_lake(spark, data_dir), landing(data_dir), store, database)
    options = [f"--{feed}={feed_folder(data_dir, feed).path}" for feed in FEEDS]
    options += ["--packed", "--unique-names", f"--database={database.name}"]
    for _ in range(2):
        main(["move", table_path(data_dir, "bronze_products"), store, *options])
        assert values(database.table("lake"), "p_id") == ["Pr1"] * 3 + [
            "Pr2",
            "Pr3",
            "Pr3",
            "Pr5",
        ]
        assert values(database.table("quarantine"), "file_name") == ["north_4"]
    assert all(
        path.startswith("viewfs:") for path in database.table("lake").inputFiles()
    )


def test_copy_with_checksum_mismatch_is_not_published(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    checksums = iter(["of the source", "of the copy"])
    monkeypatch.setattr(relocation, "_checksum", lambda _: next(checksums))
    with pytest.raises(RuntimeError, match="should have"):
        copy_and_verify(spark.range(3), table)
    assert table.current() is None and not data_files(tmp_path)


def test_ingest_supports_other_uri_schemes(spark, data_dir, tmp_path):
    database = create_temp_database(spark)
    store = mount_viewfs(spark, tmp_path.as_uri())
    for _ in range(2):
        ingest(
            spark, landing(data_dir), f"{store}/lake", f"{store}/log", DRAIN
        ).awaitTermination()
        database.register("products", f"{store}/lake")
        assert database.sql("SELECT count(*) FROM products").first()[0] == 6


def test_archiving_at_year_boundary_skips_new_year_partition(spark, tmp_path):
    lake = TieredLake(spark, str(tmp_path))
    days = [date(2024, 12, 31), date(2025, 1, 1)]
    lake.append(spark.createDataFrame([(day,) for day in days], ["p_expiry_date"]))
    (unexpired_file,) = (
        path for path in lake.read().inputFiles() if "expiry_year=2025" in path
    )
    lake.archive_expired(before=days[1])
    assert lake.read(lake.LIVE).inputFiles() == [unexpired_file]
    assert values(lake.read(lake.ARCHIVE), "p_expiry_date") == days[:1]
    lake.archive_expired(before=date(2025, 1, 2))
    assert values(lake.read(lake.ARCHIVE), "p_expiry_date") == days


def test_history_build_avoids_descending_sort_and_rebalance(
    spark, empty_dir, tmp_path, monkeypatch, capsys
):
    published = []
    monkeypatch.setattr(
        VersionedTable, "publish", lambda _, base, df, *__: published.append(df)
    )
    PriceHistory(spark, str(tmp_path)).build(read_lake(spark, empty_dir))
    plan = get_physical_plan(published[0], capsys)
    assert "Window" in plan and " DESC " not in plan and "REBALANCE" not in plan


def test_independent_tables_are_maintained_concurrently(spark, empty_dir, monkeypatch):
    barrier = Barrier(2, timeout=60)

    def with_barrier(method):
        def wrapper(*args):
            barrier.wait()
            return method(*args)

        return wrapper

    methods_by_class = {
        PriceHistory: ("build", "merge"),
        LineageTable: ("load", "reload"),
    }
    for cls, names in methods_by_class.items():
        for name in names:
            monkeypatch.setattr(cls, name, with_barrier(getattr(cls, name)))
    assert catalog_maintained_tables(spark, empty_dir).isEmpty()


def test_run_concurrently_propagates_job_tags_and_errors(spark):
    sc, observed_tags = spark.sparkContext, []
    sc.addJobTag("nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark, lambda: 1 / 0, lambda: observed_tags.extend(sc.getJobTags())
            )
    finally:
        sc.removeJobTag("nightly")
    assert "nightly" in observed_tags
