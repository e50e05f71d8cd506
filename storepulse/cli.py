"""Run the shop's analytics: ready-made queries, streaming jobs, loads and backfills."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from storepulse import queries
from storepulse.plans.backfill import ANALYSES, backfill
from storepulse.plans.hourly_traffic import HourlyTraffic
from storepulse.plans.ingest import ingest_log, load_valid_files
from storepulse.plans.ledger import TransactionLedger
from storepulse.plans.new_visitors import NewVisitors
from storepulse.plans.order_state import OrderStates
from storepulse.plans.verdict_repair import repair_verdicts
from storepulse.plans.visitor_sketches import VisitorSketches
from storepulse.session import build_session
from storepulse.sources.feeds import (
    BEHAVIOR,
    FEEDS,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
    Feed,
    table_path,
)
from storepulse.sources.logs import (
    ACCESS_LOG,
    BEHAVIOR_LOG,
    LOGS,
    ORDER_LOG,
    RECEIPT_LOG,
    Log,
)
from storepulse.sources.text_files import read_text_lines, stream_text_lines
from storepulse.storage.tables import TableStore
from storepulse.streaming import alerts, logins, orders, payments, shopping, traffic

# Streaming jobs and stored tables, each with its sources in the order of the ``--input`` paths.
STREAMS = {
    "hot_items": (shopping.hot_items_job, [BEHAVIOR_LOG]),
    "hot_pages": (shopping.hot_pages_job, [ACCESS_LOG]),
    "page_views": (traffic.page_views_job, [BEHAVIOR_LOG]),
    "unique_visitors": (traffic.unique_visitors_job, [BEHAVIOR_LOG]),
    "bitmap_visitors": (traffic.bitmap_visitors_job, [BEHAVIOR_LOG]),
    "live_visitors": (traffic.live_visitors_job, [BEHAVIOR]),
    "approx_visitors": (traffic.approx_visitors_job, [BEHAVIOR]),
    "traffic_board": (traffic.traffic_board_job, [BEHAVIOR]),
    "late_views": (traffic.late_views_job, [BEHAVIOR]),
    "deduplicate": (traffic.deduplicate_job, [BEHAVIOR]),
    "user_sessions": (shopping.user_sessions_job, [BEHAVIOR]),
    "abandoned_carts": (shopping.abandoned_carts_job, [BEHAVIOR]),
    "channel_counts": (shopping.channel_counts_job, [MARKETING]),
    "login_bursts": (logins.login_bursts_job, [LOGINS]),
    "consecutive_failures": (logins.consecutive_failures_job, [LOGINS]),
    "takeover_alerts": (logins.takeover_alerts_job, [LOGINS]),
    "login_anomalies": (logins.login_anomalies_job, [LOGINS]),
    "order_timeouts": (orders.order_timeouts_job, [ORDERS]),
    "order_outcomes": (orders.order_outcomes_job, [ORDERS]),
    "match_payments": (payments.match_payments_job, [ORDER_LOG, RECEIPT_LOG]),
    "reconcile_payments": (payments.reconcile_payments_job, [ORDER_LOG, RECEIPT_LOG]),
    "reconcile_interval": (payments.reconcile_interval_job, [ORDERS, RECEIPTS]),
    "live_alerts": (alerts.live_alerts_job, [LOGINS, ORDERS, RECEIPTS]),
}
TABLES = {
    "hourly_traffic": (HourlyTraffic, [BEHAVIOR_LOG]),
    "visitor_sketches": (VisitorSketches, [BEHAVIOR]),
    "new_visitors": (NewVisitors, [BEHAVIOR]),
    "order_states": (OrderStates, [ORDERS]),
    "transaction_ledger": (TransactionLedger, [ORDERS, RECEIPTS]),
}
_LOGS = {log.table: log for log in LOGS}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_catalogue())
        return
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if options.show != 0 and options.command != "stream":
        result.show(
            result.count() if options.show is None else options.show, truncate=False
        )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions defined in :mod:`storepulse.queries`."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries_by_name[name] = function
    return queries_by_name


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    for source in (*FEEDS, *LOGS):
        source.check_schema(spark, table_path(options.data, source.table))
    query = discover_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, options.data, options.output)
    result = query(spark, options.data)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    build_job, sources = STREAMS[options.name]
    parameters = dict(options.set)
    accepted = list(inspect.signature(build_job).parameters)[len(sources) + 1 :]
    if unknown := sorted(parameters.keys() - {*accepted}):
        raise ValueError(f"unknown parameters {unknown}; choose from {accepted}")
    reader_options = (
        {"maxFilesPerTrigger": options.files_per_batch}
        if options.files_per_batch
        else {}
    )
    streams = [
        (stream_text_lines if options.text else source.stream)(
            spark, path, **reader_options
        )
        for source, path in _inputs(sources, options)
    ]
    job = build_job(*streams, options.output, **parameters).printing(options.show)
    if options.until == "stopped":
        job.run(options.every)
    elif options.until == "caught-up":
        job.catch_up()
    else:
        job.finish()
    return job.results()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    log = _LOGS[options.name]
    (lines,) = _read(spark, [log], options)
    if options.on_malformed == "refuse-file":
        return load_valid_files({log: lines}, options.output)
    return ingest_log(log, lines, options.output, strict=options.on_malformed == "stop")


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table_class, sources = TABLES[options.name]
    table = table_class(spark, options.output)
    table.apply(*_read(spark, sources, options))
    return table.read()


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    streaming_verdicts = options.verdicts and spark.read.parquet(options.verdicts)
    return repair_verdicts(
        ORDERS.read(spark, options.input),
        options.output,
        options.within,
        streaming_verdicts,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    parameters = {}
    for qualified_name, value in options.set:
        analysis, _, name = qualified_name.partition(".")
        parameters.setdefault(analysis, {})[name] = value
    return backfill(
        spark, options.data, options.output, options.names or [*ANALYSES], parameters
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in TableStore(spark, options.folder.rstrip("/")).unused_paths():
        print(path)


def _inputs(
    sources: list[Feed | Log], options: argparse.Namespace
) -> list[tuple[Feed | Log, str]]:
    if len(options.input) != len(sources):
        raise ValueError(
            f"give one --input path for each of {[s.table for s in sources]}"
        )
    if options.text and not all(isinstance(source, Log) for source in sources):
        raise ValueError("--text is for log lines, but this command reads typed events")
    return list(zip(sources, options.input))


def _read(
    spark: SparkSession, sources: list[Feed | Log], options: argparse.Namespace
) -> list[DataFrame]:
    return [
        (read_text_lines if options.text else source.read)(spark, path)
        for source, path in _inputs(sources, options)
    ]


def _setting(text: str) -> tuple[str, int | str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"write NAME=VALUE, not {text!r}")
    return name, int(value) if value.removeprefix("-").isdecimal() else value


def _row_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _format_catalogue() -> str:
    groups = {
        "query": discover_queries(),
        "stream": {name: build_job for name, (build_job, _) in STREAMS.items()},
        "update": {name: table_class for name, (table_class, _) in TABLES.items()},
    }
    return "\n".join(
        f"{command:7}{name:28}{inspect.getdoc(item).splitlines()[0].replace('``', '')}"
        for command, items in groups.items()
        for name, item in items.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="list the queries, streaming jobs and stored tables"
    )

    def add_command(
        name: str, handler: Callable, summary: str, choices=None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help="one of %(choices)s"
            )
        subparser.add_argument(
            "--output", required=handler is not _query, help="folder for the results"
        )
        subparser.add_argument(
            "--show", type=_row_limit, default=20, help="rows to print, or 'all'"
        )
        return subparser

    query_parser = add_command(
        "query", _query, "run a ready-made query", discover_queries()
    )
    stream_parser = add_command(
        "stream", _stream, "start or resume a streaming job", STREAMS
    )
    ingest_parser = add_command(
        "ingest", _ingest, "load log lines into a typed table", _LOGS
    )
    update_parser = add_command(
        "update", _update, "merge a delivery into a stored table", TABLES
    )
    backfill_parser = add_command(
        "backfill", _backfill, "recompute core analyses over stored history"
    )
    repair_parser = add_command(
        "repair", _repair, "correct published order verdicts from the full history"
    )
    repair_parser.add_argument("--input", required=True, help="all order events")
    repair_parser.add_argument(
        "--verdicts", help="the results folder of the order_timeouts job"
    )
    repair_parser.add_argument(
        "--within", default="15 seconds", help="the time limit for paying"
    )
    unused_parser = subparsers.add_parser(
        "unused", help="list what earlier runs left in a table store"
    )
    unused_parser.add_argument(
        "folder", help="the folder that holds the store's commits"
    )
    unused_parser.set_defaults(run=_unused, show=0)

    for subparser in (query_parser, backfill_parser):
        subparser.add_argument(
            "--data", required=True, help="folder with the <table>.parquet tables"
        )
    for subparser in (stream_parser, ingest_parser, update_parser):
        subparser.add_argument(
            "--input", required=True, nargs="+", help="logins, orders, receipts"
        )
        subparser.add_argument(
            "--text", action="store_true", help="the logs are plain text files"
        )
    setting_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "change a parameter",
    }
    stream_parser.add_argument("--set", metavar="NAME=VALUE", **setting_kwargs)
    backfill_parser.add_argument(
        "--set", metavar="ANALYSIS.NAME=VALUE", **setting_kwargs
    )
    backfill_parser.add_argument(
        "names", nargs="*", metavar="ANALYSIS", help="all of them by default"
    )
    stream_parser.add_argument(
        "--until",
        choices=["stopped", "caught-up", "finished"],
        default="stopped",
        help="'finished' declares the input complete and settles all that is open",
    )
    stream_parser.add_argument(
        "--every", default="5 seconds", help="how often to look for new input"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    ingest_parser.add_argument(
        "--on-malformed",
        choices=["quarantine", "stop", "refuse-file"],
        default="quarantine",
    )
    return parser
