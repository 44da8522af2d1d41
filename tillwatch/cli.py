"""Run the jobs from the command line."""

import argparse
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.catalog import discover_queries
from tillwatch.cleaning.messages import to_messages
from tillwatch.cleaning.repair import repair_records
from tillwatch.events import EVENT_TOPIC
from tillwatch.fraud import reports
from tillwatch.fraud.countries import get_latest_country_changes
from tillwatch.fraud.rules import DEFAULT_RULES, FraudRules
from tillwatch.funnel.mart import get_latest_funnel
from tillwatch.plans import compaction, exports, history, layers, previews, refresh
from tillwatch.plans.run import STAGES, process_run, summarise_run
from tillwatch.session import build_session
from tillwatch.sources import schemas
from tillwatch.sources.datasets import stream_parquet
from tillwatch.sources.lake import Lake, MissingLayerError, require_run_id
from tillwatch.sources.scratch import materialize
from tillwatch.sources.topics import FolderTopic, KafkaTopic, StoredMessages
from tillwatch.streaming import corrections, counters
from tillwatch.streaming.ingest import (
    summarize_ingest_progress,
    start_incremental_refresh,
    start_ingest,
    start_silver,
)

# Maps each streaming table to its start function and input schema.
_STREAMS = {
    "silver": (start_silver, schemas.RAW_EVENTS),
    "funnel": (counters.start_funnel, schemas.CLEAN_EVENTS),
    "traffic": (counters.start_traffic, schemas.CLEAN_EVENTS),
    "bursts": (counters.start_bursts, schemas.CLEAN_EVENTS),
    "alerts": (corrections.start_alerts, schemas.CLEAN_EVENTS),
    "sessions": (corrections.start_sessions, schemas.CLEAN_EVENTS),
    "carts": (corrections.start_cart_conversions, schemas.CLEAN_EVENTS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command."""
    parser = ArgumentParser(
        prog="tillwatch", description="Funnel and fraud analytics for shop events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        args.command(args)
    except (
        argparse.ArgumentError,
        MissingLayerError,
        exports.NothingToExportError,
    ) as error:
        parser.exit(1, f"tillwatch: {error}\n")


def _run_ingest(args: Namespace) -> None:
    """Append the topic's records to the run's bronze layer until stopped."""
    start_ingest(
        _open_lake(args), args.run_id, _resolve_topic(args), args.every
    ).awaitTermination()


def _run_adopt(args: Namespace) -> None:
    """Start a run from messages that another job stored as Parquet."""
    lake = _open_lake(args)
    start_ingest(lake, args.run_id, StoredMessages(args.source)).awaitTermination()
    _print_rows(
        "Stored records",
        summarize_ingest_progress(lake.bronze.read([args.run_id])).orderBy(
            "topic", "kafka_partition"
        ),
    )


def _run_stream(args: Namespace) -> None:
    """Update a streaming table from new Parquet files in a directory until stopped."""
    lake = _open_lake(args)
    start_stream, schema = _STREAMS[args.table]
    start_stream(
        lake,
        stream_parquet(lake.spark, args.source, schema, args.files_per_batch),
        args.every,
    ).awaitTermination()


def _run_build(args: Namespace) -> None:
    """Run the pipeline from the topic to both marts, or rerun selected stages."""
    topic = _resolve_topic(args) if "bronze" in args.stages else None
    _print_rows(
        "Stored per day",
        process_run(
            _open_lake(args), args.run_id, topic, args.stages, _build_fraud_rules(args)
        ),
    )


def _run_refresh(args: Namespace) -> None:
    """Merge the run's new bronze records into silver and the marts, rewriting only affected date partitions."""
    lake = _open_lake(args)
    lake.require_layer("bronze", args.run_id)
    start_incremental_refresh(
        lake, args.run_id, rules=_build_fraud_rules(args)
    ).awaitTermination()
    _print_rows("Stored per day", summarise_run(lake, args.run_id))


def _run_quarantine(args: Namespace) -> None:
    """Quarantine the run's invalid records with their rejection reasons."""
    lake = _open_lake(args)
    rejected = layers.build_quarantine(
        lake, lake.read_layer("bronze", args.run_id), [args.run_id]
    )
    _print_rows(
        "Rejected records", rejected.groupBy("reason").count().orderBy("reason")
    )


def _run_replay(args: Namespace) -> None:
    """Repair and merge the run's quarantined records. Rerun this after rebuilding silver."""
    lake = _open_lake(args)
    delta = refresh.catch_up(
        lake,
        repair_records(lake.read_layer("quarantine", args.run_id)),
        _build_fraud_rules(args),
    )
    _print_rows("Recovered events", delta.actions().groupBy("merge_action").count())


def _run_compact(args: Namespace) -> None:
    """Compact the run's small bronze files into larger ones."""
    profile = compaction.summarise_storage(
        compaction.compact_bronze(_open_lake(args), [args.run_id])
    )
    _print_rows(
        "Compacted records", profile.orderBy("ingest_date", "topic", "kafka_partition")
    )


def _run_history(args: Namespace) -> None:
    """Merge the run's silver layer into the history of all runs."""
    lake = _open_lake(args)
    history.merge_into_history(lake, lake.read_layer("silver", args.run_id))


def _run_publish(args: Namespace) -> None:
    """Publish the run's clean events to a topic for replay or backfill."""
    _resolve_topic(args).publish(
        to_messages(_open_lake(args).read_layer("silver", args.run_id), args.topic)
    )


def _run_report(args: Namespace) -> None:
    """Show the latest day's funnel, alerts per rule and riskiest users."""
    lake = _open_lake(args)
    alerts = lake.read_layer("fraud", args.run_id)
    _print_rows("Funnel", get_latest_funnel(lake.read_layer("funnel", args.run_id)))
    _print_rows("Alerts per rule", reports.get_latest_rule_summary(alerts))
    _print_rows("Riskiest users", reports.get_latest_riskiest_users(alerts))


def _run_volume(args: Namespace) -> None:
    """Compare the latest day's alerts with its purchases, to check for over-detection."""
    lake = _open_lake(args)
    alerts = lake.read_layer("fraud", args.run_id)
    _print_rows(
        "Alerts against purchases",
        reports.get_latest_alert_volume(lake.read_layer("silver", args.run_id), alerts),
    )
    _print_rows(
        "Alerts per rule", reports.get_latest_rule_summary(alerts).drop("total_amount")
    )


def _run_country_flow(args: Namespace) -> None:
    """List the latest day's first country changes, computed directly from silver."""
    _print_rows(
        "Country changes",
        get_latest_country_changes(_open_lake(args).read_layer("silver", args.run_id)),
    )


def _run_preview(args: Namespace) -> None:
    """Show the schema and a few rows of one of the run's layers."""
    _print_rows(
        args.layer,
        previews.preview(
            args.layer, _open_lake(args).read_layer(args.layer, args.run_id)
        ),
    )


def _run_export(args: Namespace) -> None:
    """Write the four CSV extracts that compare the listed runs."""
    lake = _open_lake(args)
    exports.export_all(
        lake,
        exports.Snapshots(exports.build_run_catalog(lake, args.runs), args.start_date),
        args.export_dir,
    )


def _run_sql(args: Namespace) -> None:
    """Run a Spark SQL statement over the lake's tables, such as clean_events, funnel_mart and fraud_mart."""
    lake = _open_lake(args)
    lake.create_views()
    _write_or_print("Result", lake.spark.sql(args.statement), args.output)


def _list_queries(_args: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__}")


def _run_query(args: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_print(
        args.name,
        discover_queries()[args.name](build_session(), args.data_dir),
        args.output,
    )


def _write_or_print(title: str, df: DataFrame, output_path: str | None) -> None:
    if output_path:
        materialize(df, output_path)
    else:
        _print_rows(title, df)


def _print_rows(title: str, df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(title)
    print(*df.columns, sep="\t")
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    for row in positional_df.select(
        [positional_df[name].cast("string") for name in positional_df.columns]
    ).toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")
    print()


def _open_lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake)


def _resolve_topic(args: Namespace) -> KafkaTopic | FolderTopic:
    if args.servers:
        trigger_interval = getattr(args, "every", None)
        if args.starting_offsets == "latest" and not trigger_interval:
            raise argparse.ArgumentError(
                None, "a job that stops at the latest offsets cannot also start there"
            )
        default_offsets = "latest" if trigger_interval else "earliest"
        return KafkaTopic(
            args.servers, args.topic, args.starting_offsets or default_offsets
        )
    if args.topic_folder:
        return FolderTopic(args.topic_folder)
    raise argparse.ArgumentError(
        None, "name the topic with --servers or --topic-folder"
    )


def _build_fraud_rules(args: Namespace) -> FraudRules:
    return FraudRules(
        gap_limit_sec=args.gap_limit_sec, amount_threshold=args.amount_threshold
    )


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the stored runs")


def _add_run_options(parser: ArgumentParser) -> None:
    _add_lake_options(parser)
    env_run_id = os.environ.get("RUN_ID")
    parser.add_argument(
        "--run-id",
        type=require_run_id,
        default=env_run_id,
        required=not env_run_id,
        help="default: $RUN_ID",
    )


def _add_topic_options(parser: ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group()
    topic_group.add_argument("--servers", help="Kafka bootstrap servers, as host:port")
    topic_group.add_argument(
        "--topic-folder", help="Parquet records that stand in for a topic"
    )
    parser.add_argument("--topic", default=EVENT_TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--starting-offsets",
        help="where a new run starts; default: latest if the job keeps running, else earliest",
    )


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        default="10 seconds",
        help="time between batches; default: %(default)s",
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="take what is there, then stop",
    )


def _add_adopt_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help=f"Parquet folder with the columns {schemas.STORED_MESSAGES}",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=_STREAMS)
    parser.add_argument(
        "--source",
        required=True,
        help="bronze rows for silver, clean events for all other tables",
    )
    parser.add_argument("--files-per-batch", type=int, help="default: all new files")


def _add_stage_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="default: all"
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--gap-limit-sec",
        type=int,
        default=DEFAULT_RULES.gap_limit_sec,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--amount-threshold",
        type=float,
        default=DEFAULT_RULES.amount_threshold,
        help="default: %(default)s",
    )


def _add_layer_options(parser: ArgumentParser) -> None:
    parser.add_argument("layer", choices=previews.PREVIEWS)


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument("--runs", nargs="+", required=True, help="the runs to compare")
    parser.add_argument("--export-dir", required=True, help="folder for the extracts")
    parser.add_argument(
        "--start-date",
        default=os.environ.get("START_SNAPSHOT_DATE", exports.FIRST_SNAPSHOT_DATE),
        help="the first run's snapshot date, as YYYY-MM-DD; default: $START_SNAPSHOT_DATE or %(default)s",
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command `queries`",
    )
    parser.add_argument(
        "data_dir", help="folder with clean_events.parquet and the other input tables"
    )


def _add_sql_options(parser: ArgumentParser) -> None:
    parser.add_argument("statement")


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are shown",
    )


_COMMANDS = {
    "ingest": (
        _run_ingest,
        [_add_run_options, _add_topic_options, _add_trigger_options],
    ),
    "adopt": (_run_adopt, [_add_run_options, _add_adopt_options]),
    "follow": (
        _run_stream,
        [_add_lake_options, _add_stream_options, _add_trigger_options],
    ),
    "build": (
        _run_build,
        [_add_run_options, _add_topic_options, _add_stage_options, _add_rule_options],
    ),
    "refresh": (_run_refresh, [_add_run_options, _add_rule_options]),
    "quarantine": (_run_quarantine, [_add_run_options]),
    "replay": (_run_replay, [_add_run_options, _add_rule_options]),
    "compact": (_run_compact, [_add_run_options]),
    "history": (_run_history, [_add_run_options]),
    "publish": (_run_publish, [_add_run_options, _add_topic_options]),
    "report": (_run_report, [_add_run_options]),
    "volume": (_run_volume, [_add_run_options]),
    "country-flow": (_run_country_flow, [_add_run_options]),
    "preview": (_run_preview, [_add_run_options, _add_layer_options]),
    "export": (_run_export, [_add_lake_options, _add_export_options]),
    "sql": (_run_sql, [_add_lake_options, _add_sql_options, _add_output_options]),
    "queries": (_list_queries, []),
    "query": (_run_query, [_add_query_options, _add_output_options]),
}
