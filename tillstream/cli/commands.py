"""CLI command handlers. Function names become command names, and docstrings become help text."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from tillstream.cli import options
from tillstream.cli.options import (
    add_clock,
    add_clustering,
    add_dialect,
    add_home,
    add_legacy_tables,
    add_mode,
    add_model,
    add_pending,
    add_result,
    add_stream,
    add_tables,
    add_topic,
    add_workbook,
    choice,
    option,
)
from tillstream.clustering import offline
from tillstream.clustering.evaluation import model_from_labels
from tillstream.clustering.saved import save_models
from tillstream.jobs import (
    intake,
    maintenance,
    producers,
    rebuilding,
    reconciliation,
    segments,
)
from tillstream.jobs.legacy_import import import_legacy_lines
from tillstream.jobs.live_load import publish_and_process
from tillstream.plans.catalog import named_queries
from tillstream.reports.data_quality import audit_files
from tillstream.schemas import (
    HOME_LINES_SCHEMA,
    OTHER_LINES_SCHEMA,
    WORKBOOK_ROWS_SCHEMA,
)
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.legacy_tables import (
    LEGACY_HOME_LINES,
    LEGACY_OTHER_LINES,
    read_legacy_table,
)
from tillstream.sources.paths import with_source_file
from tillstream.sources.sales_files import export_workbook, read_file_lines
from tillstream.sources.serving import ServingTables
from tillstream.streaming import learning, routing, totals
from tillstream.streaming.processor import (
    ProcessorSettings,
    process_stream,
    stored_offsets,
)

_MAINTAINED_TABLES = {
    "market-totals": totals.keep_market_totals,
    "invoice-totals": totals.keep_invoice_totals,
    "first-sends": totals.keep_first_sends,
}


def export(spark: SparkSession, given: Namespace) -> None:
    """Export the workbook as indexed CSV files, overwriting any previous export."""
    print(
        export_workbook(
            spark.read.schema(WORKBOOK_ROWS_SCHEMA).parquet(given.workbook),
            given.output,
        )
    )


def check_files(spark: SparkSession, given: Namespace) -> None:
    """Parse sales files into typed rows, quarantine malformed lines, and audit each file."""
    lines_df = read_file_lines(spark, given.files)
    intake.scan_file_lines(lines_df, given.output)
    audit_df = audit_files(lines_df)
    FolderTable(spark, f"{given.output}/audit", audit_df.schema).replace(audit_df)


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish each line of the sales files as a message, excluding headers."""
    producers.publish_file_lines(
        read_file_lines(spark, given.files), options.topic(spark, given)
    )


def republish(spark: SparkSession, given: Namespace) -> None:
    """Republish stored lines to replay history that the topic no longer retains."""
    stored_df = options.tables(spark, given).read()
    producers.publish_stored_lines(
        stored_df, options.topic(spark, given), given.home_country
    )


def process(spark: SparkSession, given: Namespace) -> None:
    """Stream the topic into the serving tables, assigning clusters to home-market lines."""
    tables = options.tables(spark, given, given.dialect)
    settings = _build_settings(given, given.mode)
    process_stream(
        options.topic_feed(
            spark, given, after=stored_offsets(tables, given.state, settings)
        ),
        tables,
        given.state,
        settings,
        start_model=options.model(spark, given) if given.models else None,
        late_redeliveries=not (given.brokers or given.replay),
    )


def live(spark: SparkSession, given: Namespace) -> None:
    """Publish sales files in batches and process them concurrently until all are stored."""
    lines_df = read_file_lines(spark, given.files)
    topic = options.topic(spark, given)
    tables = options.tables(spark, given, given.dialect)
    publish_and_process(
        lines_df, topic, tables, given.state, _build_settings(given), given.seconds
    )


def import_legacy(spark: SparkSession, given: Namespace) -> None:
    """Import the legacy tables, recovering message keys from the topic, and show outcome counts."""
    database = options.database(given)
    home_df = read_legacy_table(
        spark, database, given.legacy_home_table, LEGACY_HOME_LINES
    )
    other_df = read_legacy_table(
        spark, database, given.legacy_other_table, LEGACY_OTHER_LINES
    )
    folder_tables = ServingTables.in_folder(spark, given.tables)
    tables = folder_tables if given.to_folders else options.tables(spark, given)
    deliveries_df = options.topic(spark, given).read()
    imported_df = import_legacy_lines(
        home_df, other_df, deliveries_df, tables, given.home_country
    )
    imported_df.groupBy("target", "outcome").count().show()


def rebuild(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the serving tables by processing the entire topic as a single batch."""
    topic = options.topic(spark, given)
    tables = options.tables(spark, given)
    settings = ProcessorSettings(given.home_country, options.clustering(given))
    rebuilding.rebuild_from_backlog(topic, tables, given.models, settings)


def load_workbook(spark: SparkSession, given: Namespace) -> None:
    """Run the full pipeline: workbook to sales files to messages to serving tables."""
    workbook_df = spark.read.schema(WORKBOOK_ROWS_SCHEMA).parquet(given.workbook)
    settings = ProcessorSettings(given.home_country, options.clustering(given))
    rebuilding.load_workbook(
        workbook_df, options.tables(spark, given), given.work, settings
    )


def load_tables(spark: SparkSession, given: Namespace) -> None:
    """Overwrite the serving tables with the contents of two Parquet tables."""
    tables = options.tables(spark, given)
    tables.home.replace(spark.read.schema(HOME_LINES_SCHEMA).parquet(given.home))
    tables.other.replace(spark.read.schema(OTHER_LINES_SCHEMA).parquet(given.other))


def scan(spark: SparkSession, given: Namespace) -> None:
    """Read both serving tables as one dataset."""
    options.write_or_show(options.tables(spark, given, given.dialect).read(), given)


def append(spark: SparkSession, given: Namespace) -> None:
    """Write pending lines from other markets to their serving table, one batch at a time."""
    pending_df = options.pending(spark, given)
    batches = maintenance.other_market_batches(
        pending_df, given.quarantine, given.home_country
    )
    maintenance.load_batches(batches, options.tables(spark, given).other, given.mode)


def upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert replayed and corrected lines into both serving tables by message key."""
    pending_df = options.pending(spark, given)
    tables = options.tables(spark, given)
    model = options.model(spark, given)
    maintenance.merge_corrections(
        pending_df, tables, model, given.intake, given.home_country
    )


def reconcile(spark: SparkSession, given: Namespace) -> None:
    """Reconcile the topic with the serving tables, write a repair list, and show status counts."""
    deliveries_df = options.topic(spark, given).read()
    tables = options.tables(spark, given)
    home_df = tables.home.read()
    other_df = tables.other.read()
    findings_df = reconciliation.reconcile(
        deliveries_df, home_df, other_df, given.output, given.home_country
    )
    findings_df.groupBy("status").count().show()


def repair(spark: SparkSession, given: Namespace) -> None:
    """Move misrouted home-market lines out of the other-markets table and show outcome counts."""
    deliveries_df = options.topic(spark, given).read()
    tables = options.tables(spark, given)
    model = options.model(spark, given)
    repaired_df = maintenance.repair_misrouted(
        deliveries_df, tables, model, given.home_country
    )
    repaired_df.groupBy("outcome").count().show()


def relabel(spark: SparkSession, given: Namespace) -> None:
    """Rewrite the home-market table with cluster labels from a saved model."""
    maintenance.relabel(options.tables(spark, given).home, options.model(spark, given))


def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files that a long-running stream leaves in folder tables."""
    tables = ServingTables.in_folder(spark, given.tables, given.dialect)
    for table in (tables.home, tables.other):
        table.compact()


def compact_kept(spark: SparkSession, given: Namespace) -> None:
    """Compact an aggregate table to its current rows. Its stream must be stopped first."""
    totals.open_aggregate_table(spark, given.table, given.output).compact()


def refit(spark: SparkSession, given: Namespace) -> None:
    """Fit a model to all stored home-market lines, initialized from a saved model or stored labels."""
    home_df = options.tables(spark, given).home.read()
    initial_model = (
        options.model(spark, given) if given.models else model_from_labels(home_df)
    )
    save_models(
        spark,
        {given.model_name: offline.refit(home_df, initial_model).model},
        given.output,
    )


def segment(spark: SparkSession, given: Namespace) -> None:
    """Segment home-market customers by recency, frequency and monetary value (RFM)."""
    segments.segment_customers(options.tables(spark, given).home.read(), given.output)


def archive(spark: SparkSession, given: Namespace) -> None:
    """Stream every message delivery into a human-readable text archive."""
    if given.replay:
        raise SystemExit(
            "batches don't matter to an archive; use --once in place of --replay"
        )
    routing.archive_deliveries(
        options.topic_feed(spark, given), given.output, given.state
    )


def score(spark: SparkSession, given: Namespace) -> None:
    """Stream home-market lines into a table, scoring them with a saved model without updating it."""
    feed = options.topic_feed(spark, given)
    model = options.model(spark, given)
    routing.score_home_lines(feed, model, given.output, given.state, given.home_country)


def keep(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update an aggregate table from the topic."""
    _MAINTAINED_TABLES[given.table](
        options.topic_feed(spark, given), given.output, given.state
    )


def ledger(spark: SparkSession, given: Namespace) -> None:
    """Maintain per-interval counts of dropped, rejected and stored messages."""
    feed = options.topic_feed(spark, given)
    totals.maintain_ledger(
        feed, given.output, given.state, given.home_country, given.seconds
    )


def fan_out(spark: SparkSession, given: Namespace) -> None:
    """Stream pending lines into home, other and rejected outputs, without clustering."""
    feed = options.pending_feed(spark, given)
    routing.route_to_tables(
        feed, given.output, given.state, given.column or "country", given.home_country
    )


def train(spark: SparkSession, given: Namespace) -> None:
    """Train online models on pending lines for the home market, all markets or home customers."""
    feed = options.pending_feed(spark, given).map(with_source_file)
    job_args = feed, given.output, given.state, options.clustering(given)
    if given.subject == "markets":
        learning.train_market_models(*job_args)
    elif given.subject == "customers":
        learning.segment_customers_online(*job_args, given.home_country)
    else:
        learning.train_home_model(*job_args, given.home_country)


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query over a folder of shop tables without modifying them."""
    options.write_or_show(named_queries()[given.name](spark, given.data), given)


def _build_settings(given: Namespace, mode: str = "append") -> ProcessorSettings:
    return ProcessorSettings(
        given.home_country, options.clustering(given), mode, given.dialect
    )


_PROCESSING_OPTIONS = add_tables, add_home, add_clustering
_OPTIONAL_MODEL = partial(add_model, required=False)
_FILES = option("files", "a sales file, or a folder or pattern of them")
_OUTPUT = option("output", "folder to write to")

COMMANDS = {
    export: [add_workbook, _OUTPUT],
    check_files: [_FILES, _OUTPUT],
    publish: [_FILES, add_topic],
    republish: [add_tables, add_home, add_topic],
    process: [
        add_topic,
        *_PROCESSING_OPTIONS,
        add_mode,
        add_dialect,
        _OPTIONAL_MODEL,
        add_stream,
    ],
    live: [_FILES, add_topic, *_PROCESSING_OPTIONS, add_dialect, add_clock],
    import_legacy: [add_legacy_tables, add_topic, add_tables, add_home],
    rebuild: [
        add_topic,
        *_PROCESSING_OPTIONS,
        option("models", "folder to save the model in"),
    ],
    load_workbook: [
        add_workbook,
        *_PROCESSING_OPTIONS,
        option("work", "folder for files, log and model"),
    ],
    load_tables: [
        option("home", "Parquet table"),
        option("other", "Parquet table"),
        add_tables,
    ],
    scan: [add_tables, add_dialect, add_result],
    append: [
        add_pending,
        add_tables,
        add_home,
        add_mode,
        option("quarantine", "for unfit lines"),
    ],
    upsert: [
        add_pending,
        add_tables,
        add_home,
        add_model,
        option("intake", "for checked lines"),
    ],
    reconcile: [add_topic, add_tables, add_home, _OUTPUT],
    repair: [add_topic, add_tables, add_home, add_model],
    relabel: [add_tables, add_model],
    compact: [option("tables", "folder of the serving tables"), add_dialect],
    compact_kept: [
        choice("table", totals.AGGREGATE_TABLES),
        option("output", "the table's folder"),
    ],
    refit: [add_tables, _OPTIONAL_MODEL, _OUTPUT],
    segment: [add_tables, _OUTPUT],
    archive: [add_topic, _OUTPUT, add_stream],
    score: [add_topic, _OUTPUT, add_home, add_model, add_stream],
    keep: [choice("table", _MAINTAINED_TABLES), add_topic, _OUTPUT, add_stream],
    ledger: [add_topic, _OUTPUT, add_home, add_stream],
    fan_out: [
        add_pending,
        _OUTPUT,
        add_home,
        option("column", "to route by", False),
        add_stream,
    ],
    train: [
        choice("subject", ["lines", "markets", "customers"]),
        *(add_pending, _OUTPUT, add_home, add_clustering, add_stream),
    ],
    query: [
        choice("name", named_queries()),
        option("data", "folder of the tables"),
        add_result,
    ],
}
