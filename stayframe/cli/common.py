"""Subcommand definition helpers, plus the arguments and utilities shared by all commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayframe.schemas import FIELDS
from stayframe.session import build_session
from stayframe.sources.tables import read_table, stored_table
from stayframe.storage.tables import StoredTable

ArgumentAdder = Callable[[ArgumentParser], object]
CommandHandler = Callable[[Namespace], None]

_MAX_DISPLAY_ROWS = 50
_MAX_CELL_WIDTH = 60


class Command(NamedTuple):
    """A CLI subcommand and its handler."""

    name: str
    purpose: str
    arguments: Sequence[ArgumentAdder]
    run: CommandHandler

    def declare(self, parser: ArgumentParser) -> None:
        """Register the handler and arguments on the subcommand's parser."""
        parser.set_defaults(run=self.run)
        for add_argument in self.arguments:
            add_argument(parser)


def command(
    name: str, *arguments: ArgumentAdder
) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a handler in a `Command`, using its docstring as the help text."""
    return lambda handler: Command(name, handler.__doc__, arguments, handler)


def argument(*names: str, **options) -> ArgumentAdder:
    """Define a CLI argument. Takes the same parameters as `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(*names, **options)


DATA_ARG = argument(
    "--data", required=True, help="the folder of tables, each named <table>.parquet"
)
KIND_ARG = argument("kind", choices=FIELDS)
OUTPUT_ARG = argument(
    "--output",
    help="store the whole result as a table here, instead of showing its first rows",
)


def session() -> SparkSession:
    """Return the active SparkSession, creating one if needed."""
    return SparkSession.getActiveSession() or build_session()


def table(args: Namespace, name: str) -> DataFrame:
    """Read a table from the `--data` folder."""
    return read_table(session(), args.data, name)


def get_output_table(args: Namespace, name: str) -> StoredTable:
    """Return a writable handle to a table in the `--data` folder."""
    return stored_table(session(), args.data, name)


def show(df: DataFrame) -> None:
    """Print the first rows of a DataFrame."""
    df.show(_MAX_DISPLAY_ROWS, truncate=_MAX_CELL_WIDTH)


def deliver(args: Namespace, df: DataFrame) -> None:
    """Write the DataFrame to `--output` if set, otherwise print its first rows."""
    if args.output:
        output_table = StoredTable(session(), args.output)
        output_table.replace(df)
        print(f"Stored as Parquet in {output_table.folder.latest()}")
    else:
        show(df)
