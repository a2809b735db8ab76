"""Load point-of-sale exports, publish dashboard files, serve dashboard requests and run queries by name."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.errors import AnalysisException

from tillmart.operators.selection import Selection
from tillmart.plans.dashboard.export import export_dashboard
from tillmart.plans.dashboard.serving import DATASETS, answer
from tillmart.plans.feed.ledger import merge_feed, initialize_ledger
from tillmart.plans.ingest.refresh import load_csv_folder, refresh
from tillmart.plans.requests.answer_store import look_up
from tillmart.plans.warehouse import Warehouse
from tillmart.registry import discover_queries
from tillmart.session import start_session
from tillmart.sources.csv_exports import check_lines, read_csv_files, stream_csv_files
from tillmart.sources.csv_headers import check_lines_by_header
from tillmart.sources.json_exports import FILE_NAMES, read_documents
from tillmart.sources.tables import read_lines, read_table
from tillmart.streaming.csv_ingest import CsvIngest


def list_queries(_: argparse.Namespace) -> None:
    """List all queries with a short description of each."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def run_query(arguments: argparse.Namespace) -> None:
    """Run a query on a folder of input tables, and show or save its result."""
    query = discover_queries().get(arguments.query)
    if query is None:
        raise ValueError(
            f"Unknown query {arguments.query!r}; the command 'list' names them all."
        )
    parameters = dict(setting.partition("=")[::2] for setting in arguments.set)
    optional_names = list(inspect.signature(query).parameters)[2:]
    if unknown_names := [name for name in parameters if name not in optional_names]:
        raise ValueError(
            f"The query has no parameter {unknown_names[0]!r}; it takes {', '.join(optional_names) or 'none'}."
        )

    result_df = query(start_session(), arguments.data_dir, **parameters)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=False)


def refresh_warehouse(arguments: argparse.Namespace) -> None:
    """Load CSV exports, then overwrite the warehouse's clean table, quarantine, profile and dashboard files."""
    spark = start_session()
    lines_df = read_csv_files(spark, arguments.csv_path)
    refresh(arguments.check(lines_df), Warehouse(spark, arguments.warehouse)).show(
        vertical=True
    )


def load_files(arguments: argparse.Namespace) -> None:
    """Load CSV files into a new Parquet folder, mapping columns by header and quarantining invalid rows."""
    load_csv_folder(
        arguments.csv_path, Warehouse(start_session(), arguments.warehouse)
    ).write.parquet(arguments.folder)


def export_files(arguments: argparse.Namespace) -> None:
    """Regenerate the dashboard files from the warehouse's clean table."""
    warehouse = Warehouse(start_session(), arguments.warehouse)
    export_dashboard(warehouse.sales(), warehouse.exports_path)
    print(f"Exported to {warehouse.exports_path}")


def download_files(arguments: argparse.Namespace) -> None:
    """Copy the warehouse's eleven JSON exports to a local folder as static files that a web page can load."""
    warehouse = Warehouse(start_session(), arguments.warehouse)
    documents_df = read_documents(warehouse.spark, warehouse.exports_path)
    Path(arguments.folder).mkdir(parents=True, exist_ok=True)
    for file_name, file_text in documents_df.where(
        documents_df.file_name.isin(*FILE_NAMES.values())
    ).collect():
        Path(arguments.folder, file_name).write_text(file_text, encoding="utf-8")


def answer_request(arguments: argparse.Namespace) -> None:
    """Print the dashboard's JSON response for the given dataset and filters."""
    selection = Selection(
        arguments.start, arguments.end, arguments.category, arguments.channel
    )
    print(
        answer(
            Warehouse(start_session(), arguments.warehouse),
            arguments.dataset,
            selection,
        )
        .first()
        .file_text
    )


def show_figures(arguments: argparse.Namespace) -> None:
    """Show the metrics for the given dataset and filters, using precomputed results when available."""
    selection = Selection(
        arguments.start, arguments.end, arguments.category, arguments.channel
    )
    metrics_df = look_up(
        Warehouse(start_session(), arguments.warehouse), arguments.dataset, selection
    )
    metrics_df.orderBy("mart", "record_no", "measure").show(
        arguments.rows, truncate=False
    )


def reset_ledger(arguments: argparse.Namespace) -> None:
    """Reinitialize the warehouse's ledger from a data folder's transaction lines, discarding all earlier merges."""
    spark = start_session()
    initialize_ledger(
        read_lines(spark, arguments.data_dir),
        Warehouse(spark, arguments.warehouse).ledger_path,
    )


def merge_messages(arguments: argparse.Namespace) -> None:
    """Merge a data folder's transaction feed into the warehouse ledger created by the feed_upsert query."""
    spark = start_session()
    feed_df = read_table(spark, arguments.data_dir, "transaction_feed")
    months = merge_feed(feed_df, Warehouse(spark, arguments.warehouse).ledger_path)
    print(f"Rewritten months: {', '.join(months) or 'none'}")


def ingest_files(arguments: argparse.Namespace) -> None:
    """Ingest the CSV exports added to a folder since the last run, either once or continuously."""
    spark = start_session()
    job = CsvIngest(
        spark,
        Warehouse(spark, arguments.warehouse).stream_path("csv_ingest"),
        arguments.check,
    )
    job.start(
        stream_csv_files(spark, arguments.csv_folder), arguments.every
    ).awaitTermination()
    job.result().show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", list_queries)
    add_command("export", export_files, "warehouse")
    add_command("download", download_files, "warehouse", "folder")
    add_command("merge", merge_messages, "data_dir", "warehouse")
    add_command("reset-ledger", reset_ledger, "data_dir", "warehouse")
    add_command("load", load_files, "csv_path", "warehouse", "folder")

    run_cmd = add_command("run", run_query, "query", "data_dir")
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    run_cmd.add_argument(
        "--save", metavar="PATH", help="a new folder to write the result to, as Parquet"
    )
    run_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")

    answer_cmd = add_command("answer", answer_request, "warehouse")
    figures_cmd = add_command("figures", show_figures, "warehouse")
    answer_cmd.add_argument("dataset", choices=DATASETS)
    figures_cmd.add_argument("dataset", choices=FILE_NAMES)
    figures_cmd.add_argument(
        "--rows", type=int, default=500, help="how many rows to show"
    )
    for filter_cmd in (answer_cmd, figures_cmd):
        for field in fields(Selection):
            filter_cmd.add_argument(f"--{field.name}")

    ingest_cmd = add_command("ingest", ingest_files, "csv_folder", "warehouse")
    ingest_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )
    for csv_cmd in (
        ingest_cmd,
        add_command("refresh", refresh_warehouse, "csv_path", "warehouse"),
    ):
        options = {
            "dest": "check",
            "action": "store_const",
            "const": check_lines_by_header,
            "default": check_lines,
        }
        csv_cmd.add_argument(
            "--by-header",
            help="find the fields by the names in each file's first line",
            **options,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 after reporting an invalid argument or missing or malformed input."""
    arguments = build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"tillmart: {error}", file=sys.stderr)
        return 1
    return 0
