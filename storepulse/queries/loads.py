"""Queries that load the raw logs into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.ingest import ingest_log, load_valid_files, quarantine_logs
from storepulse.sources.logs import (
    ACCESS_LOG,
    BEHAVIOR_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
    SHOP_LOGS,
    CsvLog,
    Log,
)
from storepulse.storage.scratch import scratch_folder


def _parsed_sql(log: CsvLog) -> str:
    """Build SQL that parses each log line into typed fields, with a ``reason`` if malformed."""
    field_exprs, not_null_checks = [], []
    for position, (name, data_type) in enumerate(log.fields.items(), start=1):
        raw_field = f"texts[{position}]"
        if data_type == "string":
            field_exprs.append(f"nullif({raw_field}, '') AS {name}")
        else:
            is_integer = f"regexp_full_match({raw_field}, '[+-]?[0-9]+')"
            field_exprs.append(
                f"CASE WHEN {is_integer} THEN try_cast({raw_field} AS {data_type}) END AS {name}"
            )
            not_null_checks.append(f"{name} IS NOT NULL")
    return f"""
    SELECT '{log.table}' AS log_name, seq, file_name, raw_line, {", ".join(field_exprs)},
           CASE WHEN len(texts) < {len(field_exprs)} THEN 'too_few_fields'
                WHEN NOT ({" AND ".join(not_null_checks)}) THEN 'bad_number'
                WHEN epoch_s NOT BETWEEN 0 AND 9999999999 THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS texts FROM {log.table})
    """


def with_log_sources(sql: str, *logs: CsvLog) -> str:
    """Wrap ``sql`` with CTEs that replace each feed's event table with its log's valid lines."""
    ctes = [
        f"{log.feed.table} AS (SELECT seq, file_name, {', '.join(log.fields)} "
        f"FROM ({_parsed_sql(log)}) WHERE reason IS NULL)"
        for log in logs
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM ({sql})"


def _ingest(spark: SparkSession, data_dir: str, log: Log) -> DataFrame:
    return ingest_log(log, log.load(spark, data_dir), scratch_folder(spark, "ingest"))


def _ingest_sql(log: CsvLog) -> str:
    events_sql = f"""
    SELECT * EXCLUDE (epoch_s), epoch_ms(epoch_s * 1000) AS ts, ts::DATE AS event_date
    FROM {log.feed.table}
    """
    return with_log_sources(events_sql, log)


def behavior_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the behaviour log into a date-partitioned table, quarantining malformed lines."""
    return _ingest(spark, data_dir, BEHAVIOR_LOG)


BEHAVIOR_LOG_INGEST_SQL = _ingest_sql(BEHAVIOR_LOG)


def order_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order log into a date-partitioned table, quarantining malformed lines."""
    return _ingest(spark, data_dir, ORDER_LOG)


ORDER_LOG_INGEST_SQL = _ingest_sql(ORDER_LOG)


def receipt_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the receipt log into a date-partitioned table, quarantining malformed lines."""
    return _ingest(spark, data_dir, RECEIPT_LOG)


RECEIPT_LOG_INGEST_SQL = _ingest_sql(RECEIPT_LOG)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access logs into one table partitioned by UTC date, quarantining malformed lines."""
    return _ingest(spark, data_dir, ACCESS_LOG)


REQUESTS_SQL = r"""
WITH matched AS (
    SELECT seq, file_name, unnest(regexp_extract(raw_line,
        '^([^ "]+) [^ "]+ [^ "]+ \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d) ([+-])(\d\d)(\d\d)'
            || '\] "([^ "]+) ([^ "]+) [^ "]+" (\d{3}) (-|\d{1,18})(?: |$)',
        ['ip', 'written', 'sign', 'hours', 'minutes', 'method', 'target', 'status', 'size']))
    FROM access_log
), timed AS (
    SELECT *, try_strptime(written, '%d/%b/%Y:%H:%M:%S') - to_minutes(
        60 * try_cast(sign || hours AS INT) + try_cast(sign || minutes AS INT)) AS ts
    FROM matched WHERE hours <= '14' AND minutes <= '59'
)
SELECT seq, file_name, ip, ts, method, split_part(target, '?', 1) AS url,
       if('?' IN target, target[strpos(target, '?') + 1:], NULL) AS query_string,
       status::INT AS status, try_cast(nullif(size, '-') AS BIGINT) AS bytes_sent,
       ts::DATE AS event_date
FROM timed WHERE epoch(ts) BETWEEN 0 AND 9999999999
"""

_ALL_LINES_SQL = " UNION ALL BY NAME ".join(map(_parsed_sql, SHOP_LOGS))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines from all three logs, each with its rejection reason."""
    lines_by_log = {log: log.load(spark, data_dir) for log in SHOP_LOGS}
    return quarantine_logs(lines_by_log, scratch_folder(spark, "quarantine"))


REJECTED_LINES_SQL = f"""
SELECT log_name, seq, file_name, raw_line, reason FROM ({_ALL_LINES_SQL}) WHERE reason IS NOT NULL
"""


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid log files, and report each file's status and first malformed line."""
    lines_by_log = {log: log.load(spark, data_dir) for log in SHOP_LOGS}
    return load_valid_files(lines_by_log, scratch_folder(spark, "whole-files"))


STRICT_FILE_LOAD_SQL = f"""
SELECT log_name, file_name, count(*) AS line_count, count(reason) AS malformed_lines,
       min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
       if(malformed_lines = 0, 'loaded', 'refused') AS status,
       if(malformed_lines = 0, line_count, 0) AS loaded_rows
FROM ({_ALL_LINES_SQL})
GROUP BY log_name, file_name
"""
