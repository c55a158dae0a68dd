"""Commands that ingest files and downloads into a data folder."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql.functions import count, inline

from stayframe.cli.common import (
    DATA_ARG,
    KIND_ARG,
    argument,
    command,
    session,
    show,
    table,
    get_output_table,
)
from stayframe.ingest import archives, folders, raw_records
from stayframe.ingest.json_tables import ResumableLoader
from stayframe.schemas import FIELDS

_FOLDER_ARGS = (
    argument("folder"),
    argument("--recursive", action="store_true", help="take subfolders too"),
)


@command("check-folder", *_FOLDER_ARGS)
def check_folder(args: Namespace) -> None:
    """Dry-run a folder import: show the total, then the files with the fewest records."""
    report = folders.build_import_report(
        session(), args.folder, recursive=args.recursive
    )
    show(report.orderBy(report.path.isNotNull(), "n_records", "path"))


@command(
    "import-folder",
    KIND_ARG,
    *_FOLDER_ARGS,
    argument(
        "--any-encoding",
        action="store_true",
        help="tell UTF-8 and UTF-16 files by their byte order marks",
    ),
    DATA_ARG,
)
def import_folder(args: Namespace) -> None:
    """Append a folder of CSV and JSON files to the listings or reviews table."""
    import_func = (
        folders.import_any_encoding if args.any_encoding else folders.import_folder
    )
    import_func(
        args.folder,
        get_output_table(args, args.kind),
        FIELDS[args.kind],
        recursive=args.recursive,
    )
    print(f"{args.kind}: {table(args, args.kind).count()} rows stored")


@command(
    "load-json",
    KIND_ARG,
    argument("folder"),
    argument("--numbers", type=int, nargs="+", help="only these"),
    DATA_ARG,
)
def load_json(args: Namespace) -> None:
    """Incrementally load a folder's numbered JSON tables, skipping those already loaded."""
    loader = ResumableLoader(get_output_table(args, args.kind), args.kind)
    print(f"{args.kind}: {loader.run(args.folder, args.numbers)} new files loaded")


@command("stage", *_FOLDER_ARGS, DATA_ARG)
def stage(args: Namespace) -> None:
    """Append a folder of listing CSV files to csv_records as untyped records, and show each field's inferred type."""
    folders.stage_records(
        args.folder, get_output_table(args, "csv_records"), recursive=args.recursive
    )
    show(raw_records.column_types(table(args, "csv_records")).orderBy("field"))


@command("validate", DATA_ARG)
def validate(args: Namespace) -> None:
    """Validate newly staged records: append valid ones to listings and quarantine the rest with their errors."""
    raw_records.validate_staged(
        *(
            get_output_table(args, name)
            for name in ("csv_records", "listings", "quarantine")
        )
    )
    show(
        table(args, "quarantine")
        .select(inline("problems"))
        .groupBy("problem")
        .count()
        .orderBy("problem")
    )


@command(
    "download",
    argument("urls", nargs="+"),
    argument(
        "--connections", type=int, default=8, help="how many downloads may run at once"
    ),
    DATA_ARG,
)
def download(args: Namespace) -> None:
    """Download catalogue pages and each city's latest archives into the data folder."""
    archives.download_catalogue(
        session(), args.urls, args.data, connections=args.connections
    )


@command("harvest", argument("output"), DATA_ARG)
def harvest(args: Namespace) -> None:
    """Save the downloaded archives as a folder tree, and count the links found, missing and not saved."""
    links = archives.harvest(
        table(args, "catalogue_pages"), table(args, "archive_files"), args.output
    )
    archives.record_failed_downloads(links, args.data)
    show(
        links.groupBy("kind", "status").agg(
            count("*").alias("n_links"), count("problem").alias("n_unsaved")
        )
    )


@command("load-archives", DATA_ARG)
def load_archives(args: Namespace) -> None:
    """Incrementally load the downloaded archives and show the failed links."""
    archives.load_catalogue(
        table(args, "catalogue_pages"), table(args, "archive_files"), args.data
    )
    show(table(args, "failed_links"))
