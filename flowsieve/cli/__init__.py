"""Command-line interface with one subcommand per job. Scheduling is left to an external scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from flowsieve.cli import batch, streams
from flowsieve.cli.options import add_deployment_options, build_deployment
from flowsieve.deployment import Deployment
from flowsieve.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowsieve", description="Threat analytics for network flows."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for command in (*batch.commands, *streams.commands):
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
        if command.needs_site:
            add_deployment_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    spark = build_session(f"flowsieve {args.name}")
    site = (
        build_deployment(spark, args)
        if args.command.needs_site
        else Deployment.scratch(spark)
    )
    try:
        args.command.run(site, args)
    except FileNotFoundError as error:
        raise SystemExit(f"flowsieve {args.name}: {error}") from error
