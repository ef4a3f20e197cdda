"""Helpers for building test inputs and inspecting outputs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quayside.sources.decoding import FEEDS
from quayside.sources.landing import Folder, Landing
from tests.awkward import SCHEMAS

NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, using the given columns or all by default."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order. The column must not contain nulls."""
    return sorted(value for (value,) in df.select(column).collect())


def document(
    p_id: str, price: int = 10, start: str = "2025-06-01", name: str = "Lamp"
) -> str:
    """Build the text of a product document."""
    return (
        f"{p_id}\nProduct: {name}\n\nCategory: Home\n\n"
        f"Costs Rs.{price}\n\nBest From {start} to 2026-06-01"
    )


def create_empty_landing(root: Path, **options) -> Landing:
    """Create three empty landing folders."""
    for feed in FEEDS:
        (root / feed).mkdir()
    return Landing(*(Folder(str(root / feed), **options) for feed in FEEDS))


def write_packed_files(
    folder: Path, texts: dict[str, str], landed_at: datetime = NOON
) -> None:
    """Add files, given as names with their texts, to a packed folder."""
    timestamps = [landed_at] * len(texts)
    columns = [list(texts), timestamps, timestamps, list(texts.values())]
    table = pa.table(columns, schema=pa.schema(SCHEMAS["text_files"]))
    pq.write_table(table, folder / f"pack-{len(list(folder.iterdir()))}.parquet")


def data_files(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under a folder to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in local(folder).rglob("*.parquet")}


def local(uri: Path | str) -> Path:
    """Convert a local file URI to a path."""
    return Path(str(uri).removeprefix("file:"))


def remove_last_log_entry(log_dir: Path | str) -> None:
    """Delete the latest entry of a streaming log to simulate a crash just before it was written."""
    last_batch_id = max(
        int(path.name) for path in local(log_dir).iterdir() if path.name.isdigit()
    )
    for path in list(local(log_dir).iterdir()):
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan of a DataFrame."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
