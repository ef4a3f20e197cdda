"""Load text, JSON and CSV product feeds into a Parquet lake, maintain it, and query it."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from quayside.lake.current import CurrentProducts
from quayside.lake.flow import ingest_and_query
from quayside.lake.loading import LineageTable
from quayside.lake.maintenance import compact, creation_month
from quayside.lake.orphans import find_orphans
from quayside.lake.relocation import move_to_store
from quayside.lake.withdrawal import roll_back_files
from quayside.plans.listing import discover_queries
from quayside.products import PRODUCTS, STRICT_PRODUCTS, product_rejection_rules
from quayside.reports.prices import CATEGORY_REPORT
from quayside.session import build_session, defaults, small_file_settings
from quayside.sources.decoding import FEEDS
from quayside.sources.generator import generate_products
from quayside.sources.landing import Folder, Landing
from quayside.storage.catalog import LakeDatabase
from quayside.streaming.ingest import ingest, ingest_validated, pack, preview
from quayside.streaming.sinks import DEFAULT_TRIGGER, DRAIN, BatchLake

Command = Callable[[SparkSession, Namespace], None]


def _build_folder(path: str, options: Namespace, **kind: bool) -> Folder:
    max_files = options.max_files_per_batch
    return Folder(
        path, max_files_per_batch=max_files, decompress=options.decompress, **kind
    )


def _build_landing(options: Namespace) -> Landing:
    folder_kwargs = {"packed": options.packed, "unique_names": options.unique_names}
    return Landing(
        *(
            _build_folder(getattr(options, feed), options, **folder_kwargs)
            for feed in FEEDS
        )
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query and raise if it fails. Ctrl-C or SIGTERM stops it cleanly."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(timeout=1):
            if stop_requested.is_set():
                query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the records of three landing folders to a lake, each file exactly once."""
    query = ingest(
        spark,
        _build_landing(options),
        options.lake,
        options.checkpoint,
        options.trigger,
        spec=STRICT_PRODUCTS if options.strict else PRODUCTS,
        extra_columns={"written_at": current_timestamp()} if options.stamp else None,
    )
    _await_termination(query)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Append valid records to a lake and quarantine invalid ones with a rejection reason."""
    sinks = BatchLake(spark, options.lake), BatchLake(spark, options.quarantine)
    query = ingest_validated(
        spark,
        _build_landing(options),
        *sinks,
        options.checkpoint,
        product_rejection_rules(),
        options.trigger,
    )
    _await_termination(query)


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Print the records of three landing folders per micro-batch, without writing them."""
    _await_termination(
        preview(spark, _build_landing(options), options.trigger, n_rows=options.rows)
    )


def _pack(spark: SparkSession, options: Namespace) -> None:
    """Copy a folder of small files into Parquet, one row per file, for faster reading."""
    folder = _build_folder(options.folder, options)
    _await_termination(
        pack(spark, folder, options.target, options.checkpoint, options.trigger)
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Ingest new files, register the lake as the products table, and run a SQL query on it."""
    database = LakeDatabase(spark, options.database)
    result_df = ingest_and_query(
        _build_landing(options),
        options.lake,
        options.checkpoint,
        database,
        "products",
        options.sql,
    )
    _write_or_show(result_df, options)


def _register(spark: SparkSession, options: Namespace) -> None:
    """Register a lake as a table, or refresh the existing table, and print its columns."""
    database = LakeDatabase(spark, options.database)
    database.register(options.table, options.lake)
    for name, data_type in database.columns(options.table).items():
        print(name, data_type)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Register lakes as tables, inferring schemas from their files, and run SQL on them."""
    database = LakeDatabase(spark, options.database)
    for table, lake in options.table:
        database.register(table, lake)
    _write_or_show(database.sql(options.statement, dict(options.param)), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a lake's small files into a new table, partitioned by creation month."""
    compact(
        spark,
        options.lake,
        options.target,
        creation_month(),
        options.file_mib * 1024 * 1024,
    )


def _orphans(spark: SparkSession, options: Namespace) -> None:
    """List orphan data files left in a lake by failed batches, without deleting them."""
    _write_or_show(find_orphans(spark, options.lake), options)


def _move(spark: SparkSession, options: Namespace) -> None:
    """Copy a lake to another storage location once, then ingest and validate new files there."""
    database = LakeDatabase(spark, options.database)
    move_to_store(
        spark.read.parquet(options.lake),
        _build_landing(options),
        options.store,
        database,
    )


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back loaded files from a lineage table and the current products table."""
    tables = LineageTable(spark, options.lineage), CurrentProducts(
        spark, options.current
    )
    report_df = roll_back_files(
        expr(options.files), *tables, spark.read.parquet(options.lake)
    )
    _write_or_show(report_df, options)


def _generate(spark: SparkSession, options: Namespace) -> None:
    """Write synthetic product documents into a text landing folder."""
    vocabulary_df = spark.read.csv(options.vocabulary, header=True)
    generate_products(
        vocabulary_df, options.count, options.seed, options.base_day, options.folder
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the named queries over a data folder."""
    _write_or_show(discover_queries()[options.name](spark, options.data_dir), options)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_feed_options(parser: ArgumentParser) -> None:
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed}", required=True, help=f"landing folder of the {feed} feed"
        )
    parser.add_argument(
        "--packed", action="store_true", help="the folders hold a row per file"
    )
    parser.add_argument(
        "--unique-names",
        action="store_true",
        help="no packed name repeats, as after pack; faster",
    )
    _add_folder_options(parser)


def _add_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-files-per-batch", type=int, help="work off a backlog in such steps"
    )
    parser.add_argument(
        "--decompress", action="store_true", help="documents may be like *.gz"
    )


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="Parquet folder to append to")
    _add_checkpoint_options(parser)


def _add_checkpoint_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder that records what was loaded"
    )


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"how often to look for files (%(default)s), or '{DRAIN}' to load them all and end",
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", default="quayside", help="created if missing (%(default)s)"
    )


def _add_show_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (%(default)s)"
    )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    _add_show_options(parser)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored in ``command``."""
    parser = ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    sub = add_command(
        "ingest", _ingest, _add_feed_options, _add_lake_options, _add_trigger_options
    )
    sub.add_argument(
        "--strict", action="store_true", help="stop at an impossible document date"
    )
    sub.add_argument(
        "--stamp", action="store_true", help="add each batch's time as written_at"
    )

    sub = add_command(
        "validate",
        _validate,
        _add_feed_options,
        _add_lake_options,
        _add_trigger_options,
    )
    sub.add_argument(
        "--quarantine", required=True, help="Parquet folder for rejected records"
    )

    add_command(
        "preview", _preview, _add_feed_options, _add_trigger_options, _add_show_options
    )

    sub = add_command(
        "pack",
        _pack,
        _add_checkpoint_options,
        _add_trigger_options,
        _add_folder_options,
    )
    sub.add_argument("folder", help="landing folder of loose files")
    sub.add_argument("target", help="packed folder to append to")

    sub = add_command(
        "report",
        _report,
        _add_feed_options,
        _add_lake_options,
        _add_database_options,
        _add_result_options,
    )
    sub.add_argument(
        "--sql", default=CATEGORY_REPORT, help="by default, totals per category"
    )

    sub = add_command("register", _register, _add_database_options)
    sub.add_argument("table", help="name of the table")
    sub.add_argument("lake", help="Parquet folder; no row is copied")

    sub = add_command("sql", _sql, _add_database_options, _add_result_options)
    sub.add_argument(
        "statement", help="Spark SQL, in which :NAME stands for a parameter"
    )
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    sub.add_argument(
        "--table", metavar="NAME=LAKE", help="a lake to register", **key_value_kwargs
    )
    sub.add_argument(
        "--param", metavar="NAME=TEXT", help="a parameter's value", **key_value_kwargs
    )

    sub = add_command("compact", _compact)
    sub.add_argument("lake", help="lake to read; it is left as it is")
    sub.add_argument("target", help="folder for the new table; it must not exist")
    sub.add_argument(
        "--file-mib", type=int, default=128, help="size of a file (%(default)s)"
    )

    sub = add_command("orphans", _orphans, _add_result_options)
    sub.add_argument("lake", help="lake that an ingest appends to; it may be running")

    sub = add_command("move", _move, _add_feed_options, _add_database_options)
    sub.add_argument("lake", help="lake to copy; it is left as it is")
    sub.add_argument(
        "store", help="URI under which lake, quarantine and checkpoint are kept"
    )

    sub = add_command("withdraw", _withdraw, _add_result_options)
    sub.add_argument("files", help="SQL condition on feed, file_name and landed_at")
    sub.add_argument("--lineage", required=True, help="folder of the lineage table")
    sub.add_argument(
        "--current", required=True, help="folder of the table of current products"
    )
    sub.add_argument(
        "--lake", required=True, help="lake from which that table was started"
    )

    sub = add_command("generate", _generate)
    sub.add_argument(
        "vocabulary", help="CSV file with the columns p_category and p_name"
    )
    sub.add_argument(
        "folder", help="text folder; other files of the same names are refused"
    )
    sub.add_argument(
        "--count", type=int, default=100, help="documents to write (%(default)s)"
    )
    sub.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same documents"
    )
    sub.add_argument(
        "--base-day",
        type=date.fromisoformat,
        default=date.today(),
        help="earliest start (today)",
    )

    queries = discover_queries()
    sub = add_command("query", _query, _add_result_options)
    sub.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    sub.add_argument("data_dir", help="folder of Parquet tables")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(query)}" for name, query in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by ``spark-submit``, or in a local session."""
    options = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    with defaults(spark, small_file_settings(spark)):
        options.command(spark, options)
