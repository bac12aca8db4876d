"""Command registration, shared CLI options and deployment configuration."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from flowsieve.deployment import Deployment
from flowsieve.functions.verdicts import ALERT_SEVERITY
from flowsieve.model.registry import ModelRegistry
from flowsieve.sources.reporting import JdbcRollupTable
from flowsieve.sources.stores import HarmfulStore, NormalStore, SearchIndex
from flowsieve.sources.topics import FolderTopic, KafkaTopic

Option = tuple[str, dict[str, Any]]
Handler = Callable[[Deployment, Namespace], None]


class Command(NamedTuple):
    name: str
    run: Handler
    options: Sequence[Option]
    needs_site: bool


class CommandRegistry(list[Command]):
    def add(
        self, name: str, *options: Option, needs_site: bool = True
    ) -> Callable[[Handler], Handler]:
        """Register the decorated function as a command, using its docstring as the help text."""

        def decorator(handler: Handler) -> Handler:
            self.append(Command(name, handler, options, needs_site))
            return handler

        return decorator


def option(flag: str, description: str, **kwargs: Any) -> Option:
    if "default" in kwargs:
        description += " (default: %(default)s)"
    return flag, {"help": description, **kwargs}


def flag_option(flag: str, description: str) -> Option:
    return option(flag, description, action="store_true")


def attempts_option(required: bool) -> Option:
    return option(
        "--attempts", "Parquet folder with the mailer's delivery log", required=required
    )


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("must look like NAME=VALUE")
    return name, value


DATA_OPTION = option(
    "--data", "folder of input tables, each NAME.parquet", required=True
)
SEVERITY_OPTION = option(
    "--severity", "alert flows of exactly this severity", default=ALERT_SEVERITY
)
RECIPIENT_OPTION = option(
    "--recipient", "queue mail for this address; without one, alerts are only logged"
)


def add_deployment_options(parser: ArgumentParser) -> None:
    root = os.environ.get("FLOWSIEVE_ROOT")
    repeatable_kwargs = {
        "action": "append",
        "type": _parse_setting,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    add = parser.add_argument_group("deployment").add_argument
    add(
        "--root",
        default=root,
        required=not root,
        help="folder of every part not named below ($FLOWSIEVE_ROOT)",
    )
    add("--models", help="folder of saved models")
    add("--normal-store", help="folder of the normal store")
    add("--harmful-store", help="folder of the harmful store")
    add("--topic-folder", help="folder that serves as the topic")
    add(
        "--kafka",
        metavar="SERVERS",
        help="use a Kafka topic on these brokers instead of a folder",
    )
    add("--kafka-topic", default="raw-logs", help="its name (default: %(default)s)")
    add("--kafka-option", help="option of Spark's Kafka connector", **repeatable_kwargs)
    add("--search-index", help="keep searchable documents in this Elasticsearch index")
    add(
        "--search-option",
        help="option of the Elasticsearch connector",
        **repeatable_kwargs,
    )
    add(
        "--reporting-url",
        default=os.environ.get("FLOWSIEVE_REPORTING_URL"),
        help="keep the reporting table in this database; pass a URL with a password as $FLOWSIEVE_REPORTING_URL",
    )


def build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    component_specs = (
        ("models", args.models, ModelRegistry),
        ("normal", args.normal_store, NormalStore),
        ("harmful", args.harmful_store, HarmfulStore),
        ("topic", args.topic_folder, FolderTopic),
        ("rollup", args.reporting_url, JdbcRollupTable.from_url),
    )
    overrides = {
        name: factory(spark, location)
        for name, location, factory in component_specs
        if location
    }
    if args.kafka:
        overrides["topic"] = KafkaTopic(
            spark, args.kafka, args.kafka_topic, dict(args.kafka_option)
        )
    if args.search_index:
        overrides["documents"] = SearchIndex(
            spark, args.search_index, dict(args.search_option)
        )
    return Deployment.at(spark, args.root, **overrides)
