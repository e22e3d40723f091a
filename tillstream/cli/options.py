"""Shared CLI option groups and factory functions that build objects from the parsed arguments."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillstream.clustering.model import Model, OnlineSettings
from tillstream.clustering.saved import (
    CURRENT_MODEL_NAME,
    load_model,
    read_saved_models,
)
from tillstream.schemas import (
    BATCH_SECONDS,
    DIALECTS,
    HOME_COUNTRY,
    PENDING_LINES_SCHEMA,
    TOPIC_NAME,
)
from tillstream.sources.database import DatabaseConfig
from tillstream.sources.paths import stream_parquet
from tillstream.sources.serving import WRITE_MODES, ServingTables
from tillstream.sources.topics import FolderTopic, KafkaTopic, Topic
from tillstream.streaming.feeds import Feed, LiveFeed, ReplayFeed

PASSWORD_ENV_VAR = "TILLSTREAM_JDBC_PASSWORD"

OptionGroup = Callable[[ArgumentParser], object]


def option(name: str, help_text: str, required: bool = True) -> OptionGroup:
    return lambda parser: parser.add_argument(
        f"--{name}", required=required, help=help_text
    )


def choice(name: str, choices: Iterable[str]) -> OptionGroup:
    kwargs = {"choices": sorted(choices), "metavar": name, "help": "%(choices)s"}
    return lambda parser: parser.add_argument(name, **kwargs)


add_workbook = option("workbook", "Parquet table of the workbook's rows")
add_pending = option("pending", "Parquet table of typed lines in batches")
add_result = option(
    "output", "a new Parquet folder; otherwise rows are shown", required=False
)


def add_home(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--home-country", default=HOME_COUNTRY, help="default: %(default)s"
    )


def add_mode(parser: ArgumentParser) -> None:
    parser.add_argument("--mode", choices=WRITE_MODES, default="append")


def add_topic(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="Parquet envelopes, in place of brokers"
    )
    group.add_argument(
        "--topic", default=TOPIC_NAME, help="its name; default: %(default)s"
    )
    group.add_argument(
        "--partitions", type=int, help="number of partitions to publish to"
    )
    group.add_argument(
        "--topic-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's source or sink, such as maxOffsetsPerTrigger",
    )


def topic(spark: SparkSession, args: Namespace) -> Topic:
    topic_args = args.topic, dict(args.topic_option), args.partitions
    if args.brokers:
        return KafkaTopic(spark, args.brokers, *topic_args)
    return FolderTopic(spark, args.topic_folder, *topic_args)


def add_tables(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("serving tables")
    group.add_argument(
        "--tables", required=True, help="their folder; with JDBC, of rejects only"
    )
    group.add_argument("--jdbc-url", help="keep the serving tables in this database")
    group.add_argument(
        "--jdbc-class", help="the connector's class, if loaded with --packages"
    )
    group.add_argument(
        "--jdbc-user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    group.add_argument("--connections", type=int, default=DatabaseConfig.connections)
    group.add_argument(
        "--home-table", default="home_lines", help="its name in the database"
    )
    group.add_argument(
        "--other-table", default="other_lines", help="its name in the database"
    )


def database(args: Namespace) -> DatabaseConfig:
    if not args.jdbc_url:
        raise SystemExit("this command needs --jdbc-url")
    credentials = args.jdbc_user, os.environ.get(PASSWORD_ENV_VAR)
    return DatabaseConfig(
        args.jdbc_url, *credentials, args.jdbc_class, args.connections
    )


def tables(
    spark: SparkSession, args: Namespace, dialect: str = "quoted"
) -> ServingTables:
    if not args.jdbc_url:
        return ServingTables.in_folder(spark, args.tables, dialect)
    table_names = args.home_table, args.other_table
    return ServingTables.in_database(
        spark, database(args), args.tables, *table_names, dialect
    )


def add_dialect(parser: ArgumentParser) -> None:
    help_text = (
        "legacy: split at every comma, with integer identifiers and a float price"
    )
    parser.add_argument(
        "--dialect", choices=DIALECTS, default=DIALECTS[0], help=help_text
    )


def add_legacy_tables(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("legacy tables, in the database of --jdbc-url")
    group.add_argument("--legacy-home-table", required=True)
    group.add_argument("--legacy-other-table", required=True)
    group.add_argument(
        "--to-folders", action="store_true", help="import into --tables instead"
    )


def add_model(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("saved model")
    group.add_argument(
        "--models", required=required, help="saved models, or a stream's versions"
    )
    group.add_argument(
        "--model-name", default=CURRENT_MODEL_NAME, help="default: %(default)s"
    )


def model(spark: SparkSession, args: Namespace) -> Model:
    saved_model = load_model(read_saved_models(spark, args.models), args.model_name)
    if not saved_model:
        raise SystemExit(f"{args.models} holds no model named {args.model_name!r}")
    return saved_model


def add_clustering(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("clustering")
    group.add_argument(
        "--k", type=int, default=OnlineSettings.k, help="number of clusters"
    )
    group.add_argument(
        "--decay", type=float, default=OnlineSettings.decay, help="per batch"
    )
    group.add_argument(
        "--seed", type=int, default=OnlineSettings.seed, help="of the first centres"
    )
    group.add_argument(
        "--features", nargs="+", default=OnlineSettings.features, metavar="COLUMN"
    )


def clustering(args: Namespace) -> OnlineSettings:
    return OnlineSettings(args.k, args.decay, args.seed, tuple(args.features))


def add_clock(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="folder to resume from after a stop"
    )
    parser.add_argument(
        "--seconds", type=int, default=BATCH_SECONDS, help="interval of batches"
    )


def add_stream(parser: ArgumentParser) -> None:
    add_clock(parser)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is there, and stop"
    )
    trigger_group.add_argument(
        "--replay", action="store_true", help="batch as recorded, and stop"
    )


def topic_feed(
    spark: SparkSession, args: Namespace, after: dict[int, int] | None = None
) -> Feed:
    source = topic(spark, args).starting_after(after or {})
    if args.replay:
        return ReplayFeed.by_interval(source.read(), args.seconds)
    return _live_feed(source.stream(), args)


def pending(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(PENDING_LINES_SCHEMA).parquet(args.pending)


def pending_feed(spark: SparkSession, args: Namespace) -> Feed:
    if args.replay:
        return ReplayFeed.by_batch_no(pending(spark, args))
    return _live_feed(stream_parquet(spark, args.pending, PENDING_LINES_SCHEMA), args)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _live_feed(stream_df: DataFrame, args: Namespace) -> LiveFeed:
    return LiveFeed(stream_df, None if args.once else args.seconds)
