"""Idempotent ingestion of log lines into typed tables: rerunning a load adds no rows.

Output directory layout::

    <log>/event_date=<date>/                        the events of each log
    quarantine/log_name=<log>/reason=<reason>/      malformed lines
    manifest/                                       the status of each file in a whole-file load
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import utc_date
from storepulse.sources.logs import Log, get_valid_events, get_malformed_lines
from storepulse.storage.appends import append_new
from storepulse.storage.scratch import materialize, scratch_scope
from storepulse.storage.tables import TableStore

_LINE_KEY = ["file_name", "seq"]
_FILE_KEY = ["log_name", "file_name"]


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that cannot be parsed."""


def ingest_log(
    log: Log, lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Load valid lines, quarantine malformed ones, and return the log's full table.

    A ``strict`` load instead fails on the first malformed line, before writing any output.
    """
    with scratch_scope():
        parsed = materialize(log.parse_to_store(lines), "parsed")
        if not strict:
            quarantine(log, parsed, output)
        elif (
            bad_line := get_malformed_lines(parsed).orderBy("seq", "file_name").first()
        ):
            location = f"{bad_line.file_name}, seq {bad_line.seq}"
            raise MalformedLineError(
                f"{location}: {bad_line.reason}: {bad_line.raw_line!r}"
            )
        return _append_valid_lines(log, parsed, output)


def quarantine_logs(logs: Mapping[Log, DataFrame], output: str) -> DataFrame:
    """Quarantine each log's malformed lines with their reasons, and return the combined table."""
    quarantined = (
        quarantine(log, log.parse(lines), output) for log, lines in logs.items()
    )
    return reduce(DataFrame.union, quarantined)


def load_valid_files(logs: Mapping[Log, DataFrame], output: str) -> DataFrame:
    """Load only files with no malformed lines, and return the manifest of all processed files.

    A rejected file can be fixed and redelivered; its new manifest entry replaces the old one.
    """
    file_statuses = (
        _load_clean_files(log, lines, output) for log, lines in logs.items()
    )
    manifest = reduce(DataFrame.union, file_statuses)
    store = TableStore(manifest.sparkSession, f"{output}/manifest")
    if (existing := store.read("files")) is not None:
        manifest = manifest.unionByName(existing.join(manifest, _FILE_KEY, "left_anti"))
    with store.step():
        return store.replace("files", manifest)


def _append_valid_lines(log: Log, parsed: DataFrame, output: str) -> DataFrame:
    events = get_valid_events(parsed).withColumn("event_date", utc_date("ts"))
    return append_new(events, f"{output}/{log.table}", _LINE_KEY, "event_date")


def quarantine(log: Log, parsed: DataFrame, output: str) -> DataFrame:
    """Append the malformed lines in ``parsed`` to the log's quarantine table, and return it."""
    path = f"{output}/quarantine/log_name={log.table}"
    quarantined = append_new(get_malformed_lines(parsed), path, _LINE_KEY, "reason")
    return quarantined.select(F.lit(log.table).alias("log_name"), "*")


def _load_clean_files(log: Log, lines: DataFrame, output: str) -> DataFrame:
    is_malformed = F.col("reason").isNotNull()
    is_clean_file = F.col("malformed_lines") == 0
    parsed = materialize(log.parse_to_store(lines), "parsed")
    lines_by_file = parsed.groupBy(F.lit(log.table).alias("log_name"), "file_name")
    file_stats = materialize(
        lines_by_file.agg(
            F.count("*").alias("line_count"),
            F.count_if(is_malformed).alias("malformed_lines"),
            F.min(F.when(is_malformed, F.col("seq"))).alias("first_bad_seq"),
        ),
        "files",
    )
    table = _append_valid_lines(
        log,
        parsed.join(file_stats.filter(is_clean_file), "file_name", "left_semi"),
        output,
    )
    return file_stats.join(
        table.groupBy("file_name").count(), "file_name", "left"
    ).select(
        *file_stats.columns,
        F.when(is_clean_file, "loaded").otherwise("refused").alias("status"),
        F.coalesce("count", F.lit(0)).alias("loaded_rows"),
    )
