"""End-to-end CLI tests that run commands in the order an operator would."""

from __future__ import annotations

import pytest

from quayside.cli import main
from quayside.plans.listing import discover_queries
from quayside.plans.tables import LAKE_SCHEMA
from quayside.sources.decoding import FEEDS
from tests.awkward import HEADER
from tests.helpers import create_empty_landing, values


def run_cli(*args: object) -> None:
    main([str(arg) for arg in args])


@pytest.fixture
def feeds(spark, tmp_path) -> list[str]:
    """Write two generated documents, an incomplete JSON record and a valid CSV record."""
    create_empty_landing(tmp_path)
    (tmp_path / "names.csv").write_text("p_category,p_name\nHome,Lamp\n")
    run_cli("generate", tmp_path / "names.csv", tmp_path / "text", "--count=2")
    (tmp_path / "json/a").write_text('{"p_id": "Pr2"}')
    (tmp_path / "csv/a").write_text(f"{HEADER}\nPr3,Kite,Toys,5,2025-06-01,2025-07-01")
    return [f"--{feed}={tmp_path / feed}" for feed in FEEDS]


@pytest.fixture
def outputs(tmp_path) -> list[str]:
    return [f"--{name}={tmp_path / name}" for name in ("lake", "checkpoint")]


def test_ingest_compact_register_and_sql(spark, tmp_path, feeds, outputs, capsys):
    run_cli("ingest", *feeds, *outputs, "--trigger=drain", "--stamp", "--strict")
    lake_df = spark.read.parquet(str(tmp_path / "lake"))
    assert lake_df.schema.simpleString() == LAKE_SCHEMA.simpleString()
    run_cli("compact", tmp_path / "lake", tmp_path / "monthly")
    run_cli("register", "monthly", tmp_path / "monthly")
    assert "p_price double\n" in capsys.readouterr().out
    query = "SELECT a.p_name FROM loaded a JOIN monthly USING (p_id) WHERE p_id = :id"
    run_cli("sql", query, f"--table=loaded={tmp_path / 'lake'}", "--param=id=Pr3")
    assert "Kite" in capsys.readouterr().out


def test_pack_and_report(spark, tmp_path, feeds, outputs):
    for feed in FEEDS:
        checkpoint = f"--checkpoint={tmp_path / 'packing' / feed}"
        run_cli(
            "pack",
            tmp_path / feed,
            tmp_path / "packed" / feed,
            checkpoint,
            "--trigger=drain",
        )
    packed_feeds = [f"--{feed}={tmp_path / 'packed' / feed}" for feed in FEEDS]
    run_cli(
        "report", *packed_feeds, "--packed", *outputs, "--output", tmp_path / "report"
    )
    assert values(spark.read.parquet(str(tmp_path / "report")), "n_products") == [
        1,
        1,
        2,
    ]


def test_validate(spark, tmp_path, feeds, outputs):
    run_cli(
        "validate",
        *feeds,
        *outputs,
        "--quarantine",
        tmp_path / "rejected",
        "--trigger=drain",
    )
    assert values(spark.read.parquet(str(tmp_path / "lake")), "p_id") == [
        "Pr1001",
        "Pr1002",
        "Pr3",
    ]
    assert values(spark.read.parquet(str(tmp_path / "rejected")), "verdict") == [
        "no_name"
    ]


def test_preview(feeds, capsys):
    run_cli("preview", *feeds, "--trigger=drain")
    assert "Pr1002" in capsys.readouterr().out


def test_query(spark, sample_dir, capsys):
    run_cli("query", "text_label_discovery", sample_dir, "--rows=100")
    assert "|Category " in capsys.readouterr().out


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        run_cli("query", "--help")
    assert set(discover_queries()) <= set(capsys.readouterr().out.splitlines())
