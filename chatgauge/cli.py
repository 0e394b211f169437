"""Livestream chat analytics on Spark."""

from __future__ import annotations

import difflib
import logging
import os
import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chatgauge.functions.links import VideoSite
from chatgauge.functions.times import HOUR
from chatgauge.jobs import corpus, experiments, ingest, own_corpus, reports, training
from chatgauge.models.classifier import TrainedModels
from chatgauge.models.designs import DEFAULT_DESIGN, DESIGNS
from chatgauge.models.examples import ModelSize
from chatgauge.models.exported import ExportedModels
from chatgauge.models.labeler import Labeler, ModelLoadError
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.datasets import DATASETS
from chatgauge.operators.signals import SIGNAL_COLUMNS
from chatgauge.operators.snapshots import (
    KEY_PREFIX,
    build_dashboard_tiles,
    decode_snapshots,
)
from chatgauge.operators.wire import BATCH_SECONDS
from chatgauge.plans import inputs
from chatgauge.plans.catalog import QUERIES
from chatgauge.plans.dashboard import dashboard_status
from chatgauge.session import build_session
from chatgauge.sources.labeled_csv import read_labeled_csv, read_unnumbered_csv
from chatgauge.sources.tables import read_table
from chatgauge.sources.topics import FileTopics, KafkaTopics, Topics
from chatgauge.stores.database import DatabaseTable
from chatgauge.stores.snapshot_store import KeyValueSnapshots
from chatgauge.streaming.live import LiveTables, Mirrors, run_live_job
from chatgauge.streaming.runner import TriggerSchedule


def _create_topics(
    spark: SparkSession, options: Namespace, max_per_trigger: int | None = None
) -> Topics:
    limit_args = [] if max_per_trigger is None else [max_per_trigger]
    if options.kafka:
        return KafkaTopics(spark, options.kafka, *limit_args)
    return FileTopics(spark, options.topics_folder, *limit_args)


def _load_labeler(spark: SparkSession, options: Namespace) -> Labeler:
    if options.onnx_models:
        return ExportedModels(spark, options.onnx_models)
    if options.trained_models:
        return TrainedModels(spark, options.trained_models)
    return inputs.load_served_models(spark, options.model_tables)


def _create_mirrors(options: Namespace) -> Mirrors:
    snapshot_sinks = []
    message_sinks = []
    signal_sinks = []
    if options.redis_url:
        import redis

        snapshot_sinks.append(
            KeyValueSnapshots(
                partial(redis.Redis.from_url, options.redis_url, socket_timeout=2)
            )
        )
    if options.jdbc_url:
        env_vars = {
            "user": "CHATGAUGE_JDBC_USER",
            "password": "CHATGAUGE_JDBC_PASSWORD",
        }
        credentials = {
            key: os.environ[name]
            for key, name in env_vars.items()
            if name in os.environ
        }
        message_sinks.append(
            DatabaseTable(options.jdbc_url, options.message_table, credentials)
        )
        signal_sinks.append(
            DatabaseTable(options.jdbc_url, options.signal_table, credentials)
        )
    return Mirrors(snapshot_sinks, message_sinks, signal_sinks)


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows)


def _model_size(options: Namespace) -> ModelSize:
    return ModelSize(options.slots, options.max_classes)


def _dataset_names(options: Namespace) -> list[str]:
    return options.datasets or ([] if options.corpus else list(DATASETS))


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query, and write its result or show its first rows."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Publish archived chat polls to their topics."""
    site = VideoSite(options.host, options.short_host)
    ingest.publish_archive(spark, options.data, _create_topics(spark, options), site)


def _run_live(spark: SparkSession, options: Namespace) -> None:
    """Label messages from the chat topics and store snapshots, message history and signal history."""
    schedule = TriggerSchedule(
        None if options.drain else max(options.batch_seconds, 1), options.restarts
    )
    if not options.drain:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: schedule.stop.set())
    run_live_job(
        _create_topics(spark, options, options.per_trigger),
        _load_labeler(spark, options),
        options.output,
        options.checkpoint,
        options.topics,
        options.batch_seconds,
        schedule,
        _create_mirrors(options),
        options.period_seconds,
    )


def _run_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show each topic's six tiles, from the live job's snapshots or from recorded polls."""
    thresholds = Thresholds(*(getattr(options, name) for name in SIGNAL_COLUMNS))
    if options.live_output:
        snapshots_df = LiveTables.under(spark, options.live_output).snapshots.read()
        if snapshots_df.isEmpty():
            raise ValueError(
                f"no live job has stored a snapshot under {options.live_output} yet"
            )
        tiles_df = build_dashboard_tiles(
            decode_snapshots(snapshots_df), "batch_start", thresholds
        )
    else:
        tiles_df = dashboard_status(spark, options.data, thresholds)
    if options.topics:
        tiles_df = tiles_df.filter(
            tiles_df["cache_key"].isin([KEY_PREFIX + topic for topic in options.topics])
        )
    tiles_df.orderBy("cache_key", "signal_name").show(options.rows, truncate=False)


def _run_chart(spark: SparkSession, options: Namespace) -> None:
    """Show or write each topic's last 60 readings from the live job's signal history."""
    _write_or_show(
        reports.build_live_chart(spark, options.live_output, options.topics).orderBy(
            "topic", "point_no"
        ),
        options,
    )


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Run a history report on the messages that the live job stored."""
    date_range = options.first_day, options.last_day
    _write_or_show(
        reports.build_live_report(
            spark, options.live_output, options.name, options.data, *date_range
        ),
        options,
    )


def _run_metrics(spark: SparkSession, options: Namespace) -> None:
    """Show or write the live job's row counts and labelling time per trigger and topic, newest first."""
    metrics_df = reports.require_live_tables(spark, options.live_output).metrics.read()
    _write_or_show(
        metrics_df.orderBy(metrics_df["trigger_id"].desc(), "topic"), options
    )


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact completed days of the live job's messages into an archive that reports can also query."""
    source = reports.require_live_tables(spark, options.live_output)
    archive = LiveTables.under(spark, options.output)
    for day in options.days:
        source.messages.compact_into(archive.messages, day)


def _run_prepare_corpus(spark: SparkSession, options: Namespace) -> None:
    """Load a labelled CSV, drop duplicate and mislabelled rows, and write the result."""
    read_csv = read_unnumbered_csv if options.unnumbered else read_labeled_csv
    corpus.prepare_corpus(read_csv(spark, options.csv), options.output)


def _run_training_sets(spark: SparkSession, options: Namespace) -> None:
    """Write encoded train and test sets with their label maps."""
    names = _dataset_names(options)
    corpus.build_training_sets(
        spark, options.data, options.output, names, options.tokenizer, options.corpus
    )


def _run_compare(spark: SparkSession, options: Namespace) -> None:
    """Train classifier designs on datasets and compare their test scores."""
    datasets = corpus.split_datasets(
        spark, options.data, _dataset_names(options), options.corpus
    )
    models = {design: design for design in options.designs}
    report_df = experiments.compare_models(
        datasets, models, options.output, _model_size(options)
    )
    report_df.orderBy("dataset", "model_name").show(truncate=False)


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train and save the three classifiers that the live job can serve."""
    if options.corpus:
        corpus_df = corpus.read_prepared_corpus(spark, options.corpus)
    else:
        corpus_df = corpus.read_chat_corpus(spark, options.data)
    lexicon_df = read_table(spark, options.data, "lexicon")
    training.train_labelers(
        corpus_df, lexicon_df, options.output, options.design, _model_size(options)
    )


def _run_train_csv(spark: SparkSession, options: Namespace) -> None:
    """Train one classifier on a text and a label column of your own CSV files, and show its test scores."""
    csv_args = options.csv, options.text_column, options.label_column
    own_corpus.train_on_csv(
        spark,
        *csv_args,
        options.output,
        options.data,
        options.design,
        _model_size(options),
    )
    spark.read.parquet(f"{options.output}/report").show()


def _validate_query_name(name: str) -> str:
    if name not in QUERIES:
        suggestions = difflib.get_close_matches(name, QUERIES, cutoff=0)
        raise ArgumentTypeError(
            f"there is no query {name!r}; the closest are {', '.join(suggestions)}"
        )
    return name


def _add_topic_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument("--topics-folder", help="topics kept as Parquet files")


def _add_live_options(parser: ArgumentParser) -> None:
    _add_topic_options(parser)
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--model-tables", help="folder with model_tokens and model_heads"
    )
    model_group.add_argument(
        "--onnx-models", help="folder with exported transformer models"
    )
    model_group.add_argument("--trained-models", help="output of the train command")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--topics", nargs="+", help="default: all")
    parser.add_argument("--batch-seconds", type=int, default=BATCH_SECONDS)
    parser.add_argument(
        "--period-seconds",
        type=int,
        default=HOUR,
        help="span of older signal history per folder",
    )
    parser.add_argument(
        "--per-trigger",
        type=int,
        help="most Kafka records, or files, to read in one trigger",
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="stop once the topics are read to their end",
    )
    parser.add_argument(
        "--restarts", type=int, default=3, help="how often to redo a failing trigger"
    )
    parser.add_argument("--redis-url", help="also write snapshots to Redis")
    parser.add_argument(
        "--jdbc-url",
        help="also append history to a database; see CHATGAUGE_JDBC_USER and _PASSWORD",
    )
    parser.add_argument("--message-table", default="message_history")
    parser.add_argument("--signal-table", default="signal_history")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each Spark subcommand sets ``run`` to a handler taking the session and options."""
    parser = ArgumentParser(prog="chatgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    query = add_command("query", _run_query, "--data")
    query.add_argument("name", type=_validate_query_name)

    ingest_parser = add_command("ingest", _run_ingest, "--data")
    _add_topic_options(ingest_parser)
    ingest_parser.add_argument(
        "--host", default=VideoSite.host, help="host name of the video site"
    )
    ingest_parser.add_argument(
        "--short-host",
        default=VideoSite.short_host,
        help="host name of its short links",
    )

    _add_live_options(add_command("live", _run_live, "--output"))

    dashboard = add_command("dashboard", _run_dashboard)
    source_group = dashboard.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--live-output", metavar="PATH", help="output of the live command"
    )
    source_group.add_argument("--data", metavar="PATH", help="folder with signal_polls")
    for number, name in enumerate(SIGNAL_COLUMNS, start=1):
        dashboard.add_argument(
            f"--s{number}",
            dest=name,
            type=float,
            default=Thresholds()[name],
            help="threshold",
        )

    chart = add_command("chart", _run_chart, "--live-output")
    metrics = add_command("metrics", _run_metrics, "--live-output")
    report = add_command("report", _run_report, "--live-output")
    report.add_argument("name", choices=reports.REPORTS)
    report.add_argument(
        "--data",
        metavar="PATH",
        help="lexicon and model tables, for reports that read the text",
    )
    report.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=date.min,
        help="UTC day of arrival",
    )
    report.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    compact = add_command("compact", _run_compact, "--live-output", "--output")
    compact.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        required=True,
        help="UTC days of arrival",
    )

    prepare = add_command("prepare-corpus", _run_prepare_corpus, "--csv", "--output")
    prepare.add_argument(
        "--unnumbered", action="store_true", help="the files have no row_id column"
    )

    training_sets = add_command(
        "training-sets", _run_training_sets, "--data", "--output"
    )
    training_sets.add_argument(
        "--tokenizer",
        metavar="PATH",
        help="a tokenizer.json to use instead of model_tokens",
    )
    compare = add_command("compare", _run_compare, "--data", "--output")
    compare.add_argument("--designs", nargs="+", choices=DESIGNS, default=list(DESIGNS))
    train = add_command("train", _run_train, "--data", "--output")
    train_csv = add_command("train-csv", _run_train_csv, "--csv", "--data", "--output")
    train_csv.add_argument("--text-column", default="message")
    train_csv.add_argument("--label-column", default="emotion")

    for command in (query, dashboard, chart, metrics, report):
        command.add_argument(
            "--rows", type=int, default=60, help="how many rows to show"
        )
    for command in (query, chart, metrics, report):
        command.add_argument(
            "--output", metavar="PATH", help="write all rows there instead"
        )
    for command in (dashboard, chart):
        command.add_argument("--topics", nargs="+", help="default: all")
    for command in (training_sets, compare):
        command.add_argument(
            "--datasets",
            nargs="+",
            choices=DATASETS,
            help="default: all, or none beside a --corpus",
        )
    for command in (training_sets, compare, train):
        command.add_argument(
            "--corpus", metavar="PATH", help="output of prepare-corpus or train-csv"
        )
    for command in (train, train_csv):
        command.add_argument("--design", choices=DESIGNS, default=DEFAULT_DESIGN)
    for command in (compare, train, train_csv):
        command.add_argument(
            "--slots",
            type=int,
            default=ModelSize.slots,
            help="how many features tokens are hashed to",
        )
        command.add_argument("--max-classes", type=int, default=ModelSize.max_classes)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "".join(
                f"{name:28}{query.__doc__.splitlines()[0]}\n"
                for name, query in QUERIES.items()
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatgauge").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession()
            or build_session(f"chatgauge {options.command}"),
            options,
        )
    except (AnalysisException, ModelLoadError, ValueError) as error:
        parser.exit(1, f"chatgauge {options.command}: {error}\n")
