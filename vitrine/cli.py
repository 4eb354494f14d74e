"""Command-line interface for the catalogue pipeline, table maintenance, streaming jobs and queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine import queries
from vitrine.functions.documents import Provenance
from vitrine.ml.classifier import Settings, TextClassifier
from vitrine.ml.word_vectors import SkipGram
from vitrine.plans.archive import sync_documents
from vitrine.plans.full_run import run_catalogue
from vitrine.plans.publishing import unpack_documents
from vitrine.plans.records import apply_delivery
from vitrine.schema import KEY
from vitrine.session import get_session
from vitrine.sinks.exports import export_parquet
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.catalogue import ESCAPES
from vitrine.sources.documents import read_document_files
from vitrine.sources.tables import SCHEMAS
from vitrine.storage import create_small_dataframe
from vitrine.streaming.catalogue import FolderIngest
from vitrine.streaming.documents import DocumentIndexer
from vitrine.streaming.sources import (
    watch_catalogue_files,
    watch_document_files,
    read_text_stream,
)
from vitrine.streaming.words import TopWords

# Maps each ``watch`` subject to its landing directory reader and streaming job class.
_WATCHERS = {
    "catalogue": (watch_catalogue_files, FolderIngest),
    "documents": (watch_document_files, DocumentIndexer),
    "words": (
        lambda spark, landing_dir: read_text_stream(
            spark, landing_dir, feed=landing_dir
        ),
        TopWords,
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``vitrine.queries`` functions that take ``(spark, data_dir)``, by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(
            queries.__path__, f"{queries.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _run(options: argparse.Namespace) -> None:
    spark = get_session(options.master)
    outputs = run_catalogue(
        spark,
        options.catalogue,
        options.dictionary,
        options.output,
        now=options.as_of,
        csv_files=options.csv_files,
        classifier=(
            TextClassifier.load(options.use_model) if options.use_model else None
        ),
        escape=options.escape,
        settings=Settings(
            skip_gram=SkipGram(*options.skip_gram) if options.skip_gram else None
        ),
    )
    if options.model:
        outputs.classifier.save(options.model)


def _unpack(options: argparse.Namespace) -> None:
    unpack_documents(get_session(options.master), options.documents, options.folder)


def _upsert(options: argparse.Namespace) -> None:
    spark = get_session(options.master)
    master_table = VersionedTable(spark, options.records, KEY, options.buckets)
    initial_df = _load_initial_rows(
        spark, "catalogue_records", options.start_from, spark.read.parquet
    )
    _show_action_counts(
        apply_delivery(spark.read.parquet(options.delivery), initial_df, master_table)
    )


def _sync(options: argparse.Namespace) -> None:
    spark = get_session(options.master)
    records_df = VersionedTable(spark, options.records, KEY).read()
    if records_df is None:
        raise SystemExit(f"{options.records} holds no master table.")
    document_table = VersionedTable(
        spark, options.documents, "file_name", options.buckets
    )
    read_files = partial(read_document_files, spark)
    initial_df = _load_initial_rows(
        spark, "stored_documents", options.start_from, read_files
    )
    _show_action_counts(
        sync_documents(
            records_df,
            initial_df,
            document_table,
            Provenance(document_table.folder, datetime.now()),
        )
    )


def _load_initial_rows(
    spark: SparkSession,
    table_name: str,
    seed_path: str | None,
    read: Callable[[str], DataFrame],
) -> DataFrame:
    """Load the seed rows for a new table, or return an empty DataFrame if no path is given."""
    return (
        read(seed_path)
        if seed_path
        else create_small_dataframe(spark, [], SCHEMAS[table_name])
    )


def _show_action_counts(df: DataFrame) -> None:
    df.groupBy("action").count().orderBy("action").show()


def _watch(options: argparse.Namespace) -> None:
    spark = get_session(options.master)
    read_stream, job_cls = _WATCHERS[options.subject]
    job = job_cls(spark, options.folder)
    job.start(read_stream(spark, options.inbox), options.every).awaitTermination()
    _write_or_show(job.result(), options)


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    _write_or_show(query(get_session(options.master), options.data_dir), options)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        export_parquet(result_df, options.output)
    else:
        result_df.show(options.rows)


def _list(_: argparse.Namespace) -> None:
    for name, function in sorted(discover_queries().items()):
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    output_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    bucket_parser = argparse.ArgumentParser(add_help=False)
    bucket_parser.add_argument(
        "--buckets", type=int, default=256, help="hash buckets of a new table"
    )

    run = commands.add_parser(
        "run", help="from raw CSV to documents, catalogue and schedule"
    )
    run.add_argument(
        "catalogue", help="CSV file, folder or glob, or a .parquet table of files"
    )
    run.add_argument("dictionary", help="CSV file, or a .parquet table of its lines")
    run.add_argument(
        "output", help="folder for the outputs; earlier ones in it are replaced"
    )
    run.add_argument(
        "--as-of", type=datetime.fromisoformat, help="time of the run; default: now"
    )
    run.add_argument("--csv-files", type=int, help="number of files per CSV export")
    run.add_argument(
        "--escape", choices=ESCAPES, default=ESCAPES[0], help="the quotes' escape"
    )
    run.add_argument(
        "--skip-gram",
        type=int,
        nargs=2,
        metavar=("EPOCHS", "PARTITIONS"),
        help="train the word vectors with Word2Vec instead of deriving them from counts",
    )
    model_group = run.add_mutually_exclusive_group()
    model_group.add_argument(
        "--model", help="save the fitted classifier in this folder"
    )
    model_group.add_argument(
        "--use-model", help="classify with the one saved here instead of training"
    )
    run.set_defaults(action=_run)

    unpack = commands.add_parser(
        "unpack", help="write each document to a file of its own"
    )
    unpack.add_argument("documents", help="the documents folder of a run")
    unpack.add_argument(
        "folder", help="where to put them; files of the same name are replaced"
    )
    unpack.set_defaults(action=_unpack)

    upsert = commands.add_parser(
        "upsert", parents=[bucket_parser], help="merge a delivery into the master"
    )
    upsert.add_argument("delivery", help="Parquet table of ragged rows")
    upsert.add_argument("records", help="folder with the versions of the master table")
    upsert.add_argument(
        "--start-from", help="Parquet table of records for the first version"
    )
    upsert.set_defaults(action=_upsert)

    sync = commands.add_parser(
        "sync", parents=[bucket_parser], help="rebuild the outdated documents"
    )
    sync.add_argument("records", help="folder with the versions of the master table")
    sync.add_argument(
        "documents", help="folder with the versions of the document table"
    )
    sync.add_argument("--start-from", help="folder of JSON files for the first version")
    sync.set_defaults(action=_sync)

    watch = commands.add_parser(
        "watch", parents=[output_parser], help="follow a landing folder"
    )
    watch.add_argument(
        "subject", choices=_WATCHERS, help="what the files that land there hold"
    )
    watch.add_argument("inbox", help="the landing folder")
    watch.add_argument("folder", help="where the job keeps its tables and its progress")
    watch.add_argument(
        "--every", help="keep running, e.g. '5 seconds'; default: catch up and stop"
    )
    watch.set_defaults(action=_watch)

    query = commands.add_parser(
        "query", parents=[output_parser], help="run a query over Parquet tables"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.set_defaults(action=_query)

    commands.add_parser("list", help="list the queries").set_defaults(action=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    options.action(options)
