"""Commands that run batch jobs."""

from __future__ import annotations

import itertools
import json
import re
from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from flowsieve import plans
from flowsieve.cli.options import (
    DATA_OPTION,
    RECIPIENT_OPTION,
    SEVERITY_OPTION,
    CommandRegistry,
    attempts_option,
    option,
    positive,
    flag_option,
)
from flowsieve.deployment import Deployment
from flowsieve.jobs import (
    alerting,
    indexing,
    ingestion,
    maintenance,
    publishing,
    reporting,
    training,
)
from flowsieve.jobs.bring_up import bring_up
from flowsieve.model.forest import STANDARD_FOREST, ForestParams
from flowsieve.model.registry import ModelRegistry, load_pipeline
from flowsieve.operators.captures import filter_valid_flows
from flowsieve.operators.store_audit import union_stores, store_summary
from flowsieve.schemas import ALERT_ATTEMPT
from flowsieve.session import materialize_as_parquet
from flowsieve.sources.captures import read_capture_lines
from flowsieve.sources.files import read_file
from flowsieve.sources.parquet import read_parquet
from flowsieve.sources.stores import SearchIndex

commands = CommandRegistry()

_CAPTURES_OPTION = option(
    "--captures", "CSV capture file, folder or pattern", required=True
)
_INCREMENTAL_OPTION = flag_option(
    "--incremental", "redo only the hours that changed since the last refresh"
)
_OUTPUT_OPTIONS = (
    option(
        "--output",
        "write the result to this new folder instead of showing its first rows",
    ),
    option("--format", "format of the written result", default="parquet"),
)
_FOREST_OPTIONS = (
    option(
        "--trees", "number of trees", type=positive, default=STANDARD_FOREST.num_trees
    ),
    option(
        "--depth",
        "greatest depth of a tree",
        type=positive,
        default=STANDARD_FOREST.max_depth,
    ),
    option(
        "--bins",
        "split candidates per feature",
        type=positive,
        default=STANDARD_FOREST.max_bins,
    ),
    option(
        "--seed",
        "seed of the split and the forest",
        type=int,
        default=STANDARD_FOREST.seed,
    ),
    option(
        "--partitions",
        "tasks that share the training rows; by default they grow with the rows",
        type=positive,
    ),
    option(
        "--max-rows",
        "flows to learn from; by default, or with 0, all of them",
        type=int,
    ),
)


def _read_lines(site: Deployment, args: Namespace) -> DataFrame:
    return read_capture_lines(site.spark, args.captures)


def _build_forest_params(args: Namespace) -> ForestParams:
    return ForestParams(
        args.trees,
        args.depth,
        args.bins,
        args.seed,
        args.partitions,
        args.max_rows or None,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format)
    else:
        df.show(truncate=False)


@commands.add("bring-up", _CAPTURES_OPTION, *_FOREST_OPTIONS)
def start_from_nothing(site: Deployment, args: Namespace) -> None:
    """Train a model, start the classifier, publish the captures and count the stored flows."""
    print(bring_up(site, _read_lines(site, args), _build_forest_params(args)))


@commands.add(
    "train",
    _CAPTURES_OPTION,
    *_FOREST_OPTIONS,
    option("--labels", "also write the label dictionary to this file"),
)
def train(site: Deployment, args: Namespace) -> None:
    """Train the classifier on labelled captures, evaluate it and register it as the current model."""
    print(
        training.train(
            _read_lines(site, args),
            site.models,
            _build_forest_params(args),
            args.labels,
        )
    )


@commands.add("tune", _CAPTURES_OPTION)
def tune(site: Deployment, args: Namespace) -> None:
    """Compare four forest sizes on held-out flows, and register the best as the current model."""
    print(
        *training.tune(
            materialize_as_parquet(filter_valid_flows(_read_lines(site, args))),
            site.models,
        ),
        sep="\n",
    )


@commands.add(
    "compare-models",
    option("--candidate", "folder that train --models has filled", required=True),
    *_OUTPUT_OPTIONS,
)
def compare_models(site: Deployment, args: Namespace) -> None:
    """Count the retained messages whose label or severity would change under a candidate model."""
    _write_or_show(
        training.compare_models(
            site.topic.read(), site.models, ModelRegistry(site.spark, args.candidate)
        ),
        args,
    )


@commands.add("load", _CAPTURES_OPTION)
def load(site: Deployment, args: Namespace) -> None:
    """Load captures into the typed flow table, and quarantine invalid lines."""
    print(
        f"Loaded {ingestion.load_captures(_read_lines(site, args), site.captures)} new lines."
    )


@commands.add(
    "publish",
    _CAPTURES_OPTION,
    option(
        "--passes",
        "send the captures this many times, each pass with keys of its own",
        type=positive,
    ),
    flag_option("--loop", "send pass after pass until stopped"),
    option(
        "--report-every",
        "messages between two reports of progress",
        type=positive,
        default=1_000_000,
    ),
)
def publish(site: Deployment, args: Namespace) -> None:
    """Publish flows from capture files to the topic."""
    progress_args = args.report_every, site.status("publish")
    if args.passes or args.loop:
        pass_timestamps = itertools.islice(publishing.wall_clock_seconds(), args.passes)
        print(
            publishing.publish_passes(
                _read_lines(site, args), site.topic, pass_timestamps, *progress_args
            )
        )
    else:
        print(publishing.publish(_read_lines(site, args), site.topic, *progress_args))


@commands.add("backfill")
def backfill(site: Deployment, args: Namespace) -> None:
    """Score the topic's retained messages with the current model, and quarantine unscorable ones."""
    messages = site.topic.read()
    print(
        f"Scored {ingestion.backfill_scores(messages, site.models, site.scores)} messages."
    )
    print(f"In quarantine: {ingestion.quarantine_messages(messages, site.quarantine)}")


@commands.add("rollup", _INCREMENTAL_OPTION)
def rollup(site: Deployment, args: Namespace) -> None:
    """Refresh the hourly rollup table from the normal and harmful stores."""
    if args.incremental:
        print(f"Refreshed {len(reporting.refresh_changed_hours(site))} hours.")
    else:
        print(reporting.refresh_rollup(site))


@commands.add(
    "report",
    _INCREMENTAL_OPTION,
    option(
        "--as-of",
        "ISO time at which the 24 hours end; now if omitted",
        type=datetime.fromisoformat,
    ),
    option("--output", "text file to write; threat_summary.txt in the root if omitted"),
)
def report(site: Deployment, args: Namespace) -> None:
    """Refresh the rollup table, then report event counts per threat for the last 24 hours."""
    path = args.output or site.path("threat_summary.txt")
    reporting.write_threat_report(
        site, args.as_of or datetime.now(timezone.utc), path, args.incremental
    )
    print(read_file(site.spark, path), end="")


@commands.add(
    "alerts",
    SEVERITY_OPTION,
    RECIPIENT_OPTION,
    option("--poll-size", "alerts per poll", type=positive, default=alerting.POLL_SIZE),
    option(
        "--interval",
        "seconds between polls",
        type=float,
        default=alerting.POLL_INTERVAL_SECONDS,
    ),
    flag_option(
        "--whole-backlog", "write all pending alerts in each cycle, numbered in polls"
    ),
    flag_option(
        "--replacements", "also alert a flow that replaces one whose log id was alerted"
    ),
    flag_option("--once", "run one cycle and stop"),
)
def alerts(site: Deployment, args: Namespace) -> None:
    """Write an alert to the outbox for each pending harmful flow, oldest first."""
    service = alerting.AlertService(
        site.harmful,
        site.outbox,
        args.severity,
        args.poll_size,
        args.recipient,
        args.replacements,
    )
    if args.once:
        print(f"Processed {service.poll(args.whole_backlog)} alerts.")
    else:
        service.serve(args.interval, whole_backlog=args.whole_backlog)


@commands.add("mark-delivered", attempts_option(required=True))
def mark_delivered(site: Deployment, args: Namespace) -> None:
    """Mark documents as alerted when the delivery log shows a successful delivery."""
    mark_results = alerting.mark_delivered(
        site.harmful, read_parquet(site.spark, args.attempts, ALERT_ATTEMPT)
    )
    print(f"Marked {mark_results.filter('newly_marked').count()} documents.")


@commands.add("index")
def index(site: Deployment, args: Namespace) -> None:
    """Sync new and changed harmful documents to the search index."""
    print(indexing.sync_index(site))


@commands.add("index-mapping", needs_site=False)
def index_mapping(site: Deployment, args: Namespace) -> None:
    """Print the mapping used to create the search index."""
    print(json.dumps(SearchIndex.mapping(), indent=2))


@commands.add(
    "adopt",
    option("--normal", "Parquet folder of flows judged normal; it is read in place"),
    option(
        "--harmful",
        "Parquet folder of harmful flows, one per log id; it is read in place",
    ),
    flag_option("--from-index", "copy the harmful flows from the search index"),
)
def adopt(site: Deployment, args: Namespace) -> None:
    """Initialize new stores with flows imported from an external system."""
    if args.normal:
        ingestion.import_store(args.normal, site.normal)
    if args.harmful:
        ingestion.import_store(args.harmful, site.harmful)
    if args.from_index:
        print(f"Copied {indexing.import_index(site)} documents.")


@commands.add(
    "adopt-model",
    option(
        "--pipeline",
        "folder of a saved MLlib pipeline that ends in a random forest",
        required=True,
    ),
    option("--labels", "JSON object from its class indices to labels", required=True),
)
def adopt_model(site: Deployment, args: Namespace) -> None:
    """Register an externally trained model as the current model."""
    print(
        f"Saved model {site.models.save(load_pipeline(site.spark, args.pipeline, args.labels))}."
    )


@commands.add("regrade")
def regrade(site: Deployment, args: Namespace) -> None:
    """Apply the current severity rule to the harmful store."""
    print(f"Regraded {maintenance.regrade(site.harmful).count()} documents.")


@commands.add(
    "compact", flag_option("--whole", "also rewrite what earlier runs have compacted")
)
def compact(site: Deployment, args: Namespace) -> None:
    """Compact small batch files and deduplicate the normal store."""
    print(maintenance.compact_all(site, args.whole))


@commands.add("obsolete")
def obsolete(site: Deployment, args: Namespace) -> None:
    """List superseded files eligible for retention cleanup. Nothing is deleted."""
    for path in maintenance.obsolete_paths(site):
        print(path)


@commands.add("status")
def status(site: Deployment, args: Namespace) -> None:
    """Show each store's size and freshness, the pending alert count and publishing progress."""
    union_stores(
        store_summary(site.normal.read()), store_summary(site.harmful.read())
    ).show(truncate=False)
    if last_run := site.status("publish").latest_version()[1]:
        print(f"Publishing: {json.dumps(last_run)}")


@commands.add(
    "sql",
    option("statement", "for example: SELECT subject FROM outbox WHERE position > 100"),
    *_OUTPUT_OPTIONS,
)
def sql(site: Deployment, args: Namespace) -> None:
    """Run Spark SQL over the deployment's tables, such as normal, harmful, rollup and outbox."""
    site.create_views(re.findall(r"\w+", args.statement.lower()))
    _write_or_show(site.spark.sql(args.statement), args)


@commands.add(
    "query",
    option(
        "query", "one of: %(choices)s", choices=sorted(plans.catalog()), metavar="QUERY"
    ),
    DATA_OPTION,
    *_OUTPUT_OPTIONS,
    needs_site=False,
)
def query(site: Deployment, args: Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(plans.catalog()[args.query](site.spark, args.data), args)
