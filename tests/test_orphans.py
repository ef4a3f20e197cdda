"""Tests that orphan files from failed batches are distinguished from committed and in-flight files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from quayside.cli import main
from quayside.lake.orphans import find_orphans
from quayside.session import defaults
from quayside.streaming.sinks import DRAIN, write_lake
from tests.helpers import data_files, local, values


def append(spark, root: Path, line: str, partition_by: tuple[str, ...] = ()) -> Path:
    """Append one line to the lake with a streaming write and return the lake path."""
    lake = root / "the lake"
    landing = root / "landing"
    landing.mkdir(exist_ok=True)
    (landing / line).write_text(line)
    stream_df = spark.readStream.text(str(landing)).selectExpr(
        "value", "'a b%' AS part"
    )
    write_lake(
        stream_df, str(lake), str(root / "checkpoint"), DRAIN, partition_by
    ).awaitTermination()
    return lake


def orphans(spark, lake: Path) -> list[Path]:
    return list(map(local, values(find_orphans(spark, str(lake)), "path")))


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_uncommitted_file_becomes_orphan_after_next_commit(
    spark, tmp_path, partition_by
):
    with defaults(spark, {"spark.sql.streaming.fileSink.log.compactInterval": 2}):
        lake = append(spark, tmp_path, "first", partition_by)
        (committed,) = data_files(lake)
        uncommitted = shutil.copy(
            committed, committed.with_name(committed.name.replace("0", "1", 1))
        )
        assert orphans(spark, lake) == []
        for line in ("second", "third"):
            append(spark, tmp_path, line, partition_by)
            files_before = data_files(lake)
            assert orphans(spark, lake) == [uncommitted]
            assert data_files(lake) == files_before
    assert values(spark.read.parquet(str(lake)), "value") == [
        "first",
        "second",
        "third",
    ]


def test_rejects_directories_where_all_files_would_be_orphans(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="No batch"):
        orphans(spark, tmp_path / "plain")
    lake_copy = shutil.copytree(append(spark, tmp_path, "first"), tmp_path / "copy")
    with pytest.raises(ValueError, match="lies outside"):
        orphans(spark, lake_copy)


def test_cli_lists_orphan_files(spark, tmp_path, capsys):
    lake = append(spark, tmp_path, "first")
    shutil.copy(*data_files(lake), lake / "stray.parquet")
    append(spark, tmp_path, "second")
    main(["orphans", str(lake)])
    assert capsys.readouterr().out.count(".parquet") == 1
