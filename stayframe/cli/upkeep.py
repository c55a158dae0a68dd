"""Maintenance commands that update, copy, compare and export the tables in a data folder."""

from __future__ import annotations

from argparse import Namespace

from stayframe.cli.common import (
    DATA_ARG,
    KIND_ARG,
    OUTPUT_ARG,
    argument,
    command,
    deliver,
    session,
    show,
    table,
    get_output_table,
)
from stayframe.plans import estimates, maintenance, reviews
from stayframe.plans.history import CurrentListings
from stayframe.plans.questions import CITY
from stayframe.plans.replicas import Replica
from stayframe.sources.tables import read_table, stored_table
from stayframe.storage import exports


@command("require-verification", argument("--city", default=CITY), DATA_ARG)
def require_verification(args: Namespace) -> None:
    """Update the imported listings so that a city's large homes require phone verification."""
    maintenance.require_verification(get_output_table(args, "listings"), args.city)


@command(
    "upsert", argument("location", help="where the current listings are kept"), DATA_ARG
)
def upsert(args: Namespace) -> None:
    """Upsert the data folder's listings into a table with one current row per listing."""
    current_listings = CurrentListings(session(), args.location)
    current_listings.merge(table(args, "listings"))
    print(f"{current_listings.table.read().count()} current listings")


@command(
    "sample",
    argument("output", help="the data folder to fill"),
    argument("--fraction", type=float, default=0.1),
    argument("--seed", type=int, default=0),
    DATA_ARG,
)
def sample(args: Namespace) -> None:
    """Write a sample of the listings, with all their reviews, to another data folder."""
    estimates.write_sample(
        table(args, "listings"),
        table(args, "reviews"),
        args.output,
        args.fraction,
        args.seed,
    )


@command(
    "reconcile",
    argument("other", help="the data folder to compare with"),
    DATA_ARG,
    OUTPUT_ARG,
)
def reconcile(args: Namespace) -> None:
    """List the reviews that differ between two data folders."""
    deliver(
        args,
        reviews.reconcile_reviews(
            table(args, "reviews"), read_table(session(), args.other, "reviews")
        ),
    )


@command(
    "sync",
    argument("replica", help="the data folder whose stored reviews are to follow"),
    DATA_ARG,
)
def sync(args: Namespace) -> None:
    """Sync the reviews to a replica data folder, and count the rows copied and keys deleted."""
    replica = Replica(stored_table(session(), args.replica, "reviews"))
    replica.sync(table(args, "reviews"))
    show(replica.changes.read().groupBy("action").count())


@command(
    "export",
    KIND_ARG,
    argument("format", choices=["csv", "json"]),
    argument("output"),
    DATA_ARG,
)
def export(args: Namespace) -> None:
    """Write a table as files that import-folder or load-json reads back, replacing the last export."""
    df = table(args, args.kind)
    if args.format == "csv":
        print(exports.export_csv(df, args.output))
    else:
        print(exports.export_numbered_json(df, args.output, args.kind, ["row_id"]))


@command("drop", argument("table"), DATA_ARG)
def drop(args: Namespace) -> None:
    """Mark a stored table as dropped. No files are deleted; see the superseded command."""
    print(
        f"{args.table}: {'dropped' if get_output_table(args, args.table).drop() else 'absent'}"
    )


@command("superseded", argument("table"), DATA_ARG)
def superseded(args: Namespace) -> None:
    """Print the folders of a stored table that readers no longer need, one per line, for a retention job."""
    for folder in get_output_table(args, args.table).folder.superseded():
        print(folder)
