"""Load, maintain and analyse short-term rental listings and reviews with Spark."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stayframe.cli import analysis, loading, streams, upkeep
from stayframe.cli.common import Command
from stayframe.plans.suite import EmptyTargetError
from stayframe.storage.tables import EmptyLoadError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. On input errors, exit with a message and a non-zero status."""
    parser = argparse.ArgumentParser(prog="stayframe", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loading, upkeep, analysis, streams):
        for command in vars(module).values():
            if isinstance(command, Command):
                command.declare(
                    subcommands.add_parser(
                        command.name, help=command.purpose, description=command.purpose
                    )
                )

    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (
        FileNotFoundError,
        FileExistsError,
        EmptyLoadError,
        EmptyTargetError,
    ) as error:
        raise SystemExit(f"stayframe: {error}") from error
