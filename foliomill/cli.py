"""Audit newspaper OCR, ingest book collections and run the built-in queries."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foliomill.errors import InputError
from foliomill.functions.paths import ISSUE_DEPTH
from foliomill.jobs.audit import MetricsStore, run_audit
from foliomill.jobs.books import BookStore, ingest_books
from foliomill.jobs.metrics import analyse_exports, export_metrics
from foliomill.jobs.packing import pack_directories
from foliomill.jobs.resumable_audit import FILES_PER_PORTION, ResumableAudit
from foliomill.jobs.search import SearchIndex
from foliomill.operators.books import find_ingest_problems
from foliomill.operators.corrections import correct_pages, correction_report
from foliomill.plans.directory import all_queries
from foliomill.schemas import CATALOGUE_SCHEMA
from foliomill.session import build_session
from foliomill.sources.catalogue import read_catalogue, undeclared_fields
from foliomill.sources.file_trees import list_files, read_volume_files
from foliomill.sources.metrics import MAX_FILES
from foliomill.sources.tables import read_table, stream_table
from foliomill.streaming import catalogue, deliveries, histogram, issues, volumes

# Maps each job name to its class, its streaming source table and any static tables it needs.
_STREAM_JOBS = {
    "audit": (deliveries.DeliveryAudit, "xml_deliveries"),
    "report": (deliveries.DailyReport, "xml_deliveries"),
    "latest": (deliveries.LatestMetrics, "xml_deliveries"),
    "windows": (deliveries.QualityWindows, "xml_deliveries"),
    "issues": (issues.IssueCompletion, "xml_deliveries"),
    "histogram": (histogram.AccuracyHistogram, "page_metrics"),
    "volumes": (volumes.VolumeIngest, "volume_files", "book_catalogue"),
    "catalogue": (
        catalogue.CatalogueSync,
        "catalogue_updates",
        "book_catalogue",
        "volume_files",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid input, print a one-line error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (InputError, FileNotFoundError) as error:
        print(f"foliomill: {error}", file=sys.stderr)
        return 1
    return 0


def _run_audit_command(args: argparse.Namespace) -> None:
    """Write OCR metrics for every page in an archive and print the run report."""
    result = run_audit(
        build_session(),
        args.data_folder,
        args.export_folder,
        args.output,
        strict=args.strict,
        depth=None if args.any_depth else ISSUE_DEPTH,
        max_files=args.max_files,
    )
    print(json.dumps(result.report))


def _run_resumable_audit_command(args: argparse.Namespace) -> None:
    """Audit an archive in batches; rerun to resume after an interruption."""
    audit = ResumableAudit(build_session(), args.data_folder, args.target)
    audit.run(args.files_per_portion)
    print(json.dumps(audit.report()))


def _run_merge_deliveries_command(args: argparse.Namespace) -> None:
    """Merge a Parquet table of file deliveries and deletions into the stored metrics."""
    spark = build_session()
    store = MetricsStore(spark, args.target)
    if args.start_from:
        store.replace(spark.read.parquet(args.start_from))
    store.merge(spark.read.parquet(args.deliveries))
    print(json.dumps({"output_records": store.metrics().count()}))


def _run_export_command(args: argparse.Namespace) -> None:
    """Export a Parquet metrics table as indexed CSV files."""
    export_metrics(build_session().read.parquet(args.metrics), args.csv_folder)


def _run_analyse_command(args: argparse.Namespace) -> None:
    """Compute the histograms and density curves of exported metrics."""
    _save_or_show(analyse_exports(build_session(), args.csv_path), args)


def _run_check_books_command(args: argparse.Namespace) -> None:
    """Check a catalogue and its text files for data ingestion would drop, duplicate or fail on."""
    spark = build_session()
    files = read_volume_files(spark, args.text_folder)
    _save_or_show(
        find_ingest_problems(read_catalogue(spark, args.catalogue), files), args
    )


def _run_ingest_command(args: argparse.Namespace) -> None:
    """Ingest a catalogue and its text files, and print the book and volume counts."""
    spark = build_session()
    schema = StructType.fromDDL(args.fields) if args.fields else CATALOGUE_SCHEMA
    report = ingest_books(
        spark, args.catalogue, args.text_folder, args.target, args.strict, schema
    )
    print(json.dumps(report))
    undeclared = undeclared_fields(BookStore(spark, args.target).books()).orderBy(
        "field"
    )
    for field, n_records in undeclared.toLocalIterator():
        print(
            f"kept the undeclared field {field!r} of {n_records} records",
            file=sys.stderr,
        )


def _run_update_catalogue_command(args: argparse.Namespace) -> None:
    """Merge a Parquet table of catalogue updates into the stored books and volumes."""
    spark = build_session()
    store = BookStore(spark, args.target)
    listing = list_files(spark, args.text_folder)
    store.merge(spark.read.parquet(args.updates), listing, args.text_folder)
    print(json.dumps(store.report()))


def _run_correct_command(args: argparse.Namespace) -> None:
    """Write a corrected copy of a page table and print its suspicious rate before and after."""
    spark = build_session()
    corrected = correct_pages(
        spark.read.parquet(args.pages), spark.read.parquet(args.lexicon)
    )
    corrected.write.parquet(args.target)
    print(
        json.dumps(correction_report(spark.read.parquet(args.target)).first().asDict())
    )


def _run_index_command(args: argparse.Namespace) -> None:
    """Rebuild the full-text index from a page table."""
    spark = build_session()
    SearchIndex(spark, args.index).replace(spark.read.parquet(args.pages))


def _run_search_command(args: argparse.Namespace) -> None:
    """Rank books by relevance to the search terms, using only the index."""
    results = SearchIndex(build_session(), args.index).search(args.words)
    _save_or_show(results.orderBy("score", ascending=False), args)


def _run_pack_command(args: argparse.Namespace) -> None:
    """Pack directory trees of small files into one table and print the file count."""
    packed = pack_directories(build_session(), dict(args.tree), args.target)
    print(json.dumps({"n_files": packed.count()}))


def _run_stream_command(args: argparse.Namespace) -> None:
    """Run a streaming job over a folder of tables, until caught up or on a trigger interval."""
    spark = build_session()
    job_class, source_table, *static_tables = _STREAM_JOBS[args.job]
    job = job_class(
        spark,
        args.target,
        *(read_table(spark, args.data_dir, name) for name in static_tables),
    )
    job.start(
        stream_table(spark, args.data_dir, source_table), args.every
    ).awaitTermination()
    _save_or_show(job.result(), args)


def _run_lookup_command(args: argparse.Namespace) -> None:
    """Print the stored records or volumes of one book as JSON lines."""
    df = BookStore(build_session(), args.target).fetch(args.table, args.identifier)
    for line in df.toJSON().toLocalIterator():
        print(line)


def _run_query_command(args: argparse.Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables."""
    query = all_queries().get(args.name)
    if query is None:
        raise InputError(
            f"there is no query {args.name!r}; the command 'queries' lists them"
        )
    _save_or_show(query(build_session(), args.data_dir), args)


def _run_list_queries_command(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliomill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    audit = add_command(
        "audit", _run_audit_command, "data_folder", "export_folder", "output"
    )
    audit.add_argument(
        "--strict", action="store_true", help="stop at a page with faulty figures"
    )
    audit.add_argument(
        "--any-depth", action="store_true", help="look beyond the issue folders"
    )
    audit.add_argument(
        "--max-files", type=int, default=MAX_FILES, help="most files to write"
    )

    resumable_audit = add_command(
        "audit-in-portions", _run_resumable_audit_command, "data_folder", "target"
    )
    resumable_audit.add_argument(
        "--files-per-portion", type=int, default=FILES_PER_PORTION
    )

    merge = add_command(
        "merge-deliveries", _run_merge_deliveries_command, "deliveries", "target"
    )
    merge.add_argument(
        "--start-from", metavar="METRICS", help="first take a full audit's output"
    )

    stream = add_command("stream", _run_stream_command, "data_dir", "target")
    stream.add_argument("--job", choices=_STREAM_JOBS, required=True)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )

    ingest = add_command(
        "ingest", _run_ingest_command, "catalogue", "text_folder", "target"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="stop at an undecodable volume"
    )
    ingest.add_argument(
        "--fields", help="the declared fields, such as 'identifier string'"
    )

    pack = add_command("pack", _run_pack_command, "target")
    pack.add_argument(
        "--tree", nargs=2, action="append", required=True, metavar=("NAME", "URI")
    )

    lookup = add_command("lookup", _run_lookup_command, "target", "identifier")
    lookup.add_argument("--table", choices=("books", "volumes"), default="books")

    add_command(
        "update-catalogue",
        _run_update_catalogue_command,
        "updates",
        "text_folder",
        "target",
    )
    add_command("export", _run_export_command, "metrics", "csv_folder")
    add_command("correct", _run_correct_command, "pages", "lexicon", "target")
    add_command("index", _run_index_command, "pages", "index")
    add_command("queries", _run_list_queries_command)
    for table_command in (
        add_command("analyse", _run_analyse_command, "csv_path"),
        add_command(
            "check-books", _run_check_books_command, "catalogue", "text_folder"
        ),
        add_command("query", _run_query_command, "name", "data_dir"),
        add_command("search", _run_search_command, "index", "words"),
        stream,
    ):
        table_command.add_argument(
            "--save", metavar="FOLDER", help="write to a new Parquet folder"
        )
    return parser
