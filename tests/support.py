"""Helpers for building test inputs and comparing results with expected rows or DuckDB queries."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from storepulse.sources.feeds import ACCOUNT_REVIEWS_SCHEMA, FEEDS
from storepulse.sources.logs import LINE_SCHEMA, LOGS

SCHEMAS = {
    **{source.table: source.schema for source in (*FEEDS, *LOGS)},
    "account_reviews": ACCOUNT_REVIEWS_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[position] for row in rows], _ARROW_TYPES[data_type])
            for position, (name, data_type) in enumerate(fields)
        }
    )


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(data_dir, tables):
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def frame(spark, schema, rows):
    """Create a DataFrame, converting any ``ts`` from (fractional) epoch seconds to a timestamp."""
    df = spark.createDataFrame(make_arrow_table(schema, list(rows)))
    if "ts" not in df.columns:
        return df
    return df.withColumn("ts", F.timestamp_seconds(F.col("ts").cast("decimal(20, 6)")))


def make_events_df(spark, feed, rows):
    """Create a feed's events DataFrame from rows ending in epoch seconds; ``seq`` starts at 1."""
    if "seq" in feed.columns:
        rows = [(seq, *row) for seq, row in enumerate(rows, start=1)]
    return frame(
        spark, feed.schema.replace(f"{feed.epoch_column} bigint", "ts double"), rows
    )


def make_log_lines_df(spark, **lines_by_file):
    """Create a DataFrame from log lines keyed by file name; ``seq`` starts at 1 in each file."""
    rows = [
        (seq, name, line)
        for name, lines in lines_by_file.items()
        for seq, line in enumerate(lines, 1)
    ]
    return frame(spark, LINE_SCHEMA, rows)


def inject_task_failures(df, failures):
    """Pass rows through unchanged, but fail each task's first attempt after it yields its rows.

    Each injected failure writes a marker file to the ``failures`` directory.
    """
    failures.mkdir(exist_ok=True)

    def fail_first_attempt(batches):
        yield from batches
        if (task_context := TaskContext.get()).attemptNumber() == 0:
            (failures / str(task_context.taskAttemptId())).touch()
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first, with timestamps as epoch seconds."""
    df = df.select(*columns) if columns else df
    select_exprs = [
        F.col(name).cast("double") if data_type == "timestamp" else F.col(name)
        for name, data_type in df.dtypes
    ]
    return sort_rows(map(tuple, df.select(*select_exprs).collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the schema and rows match the DuckDB query ``sql``, and return the row count."""
    connection = connect_duckdb(data_dir)
    connection.register("spark_result", df.toArrow())
    columns = (
        f'"{name}"::TIMESTAMP AS "{name}"' if data_type == "timestamp" else f'"{name}"'
        for name, data_type in df.dtypes
    )
    actual = connection.sql(f"SELECT {', '.join(columns)} FROM spark_result")
    expected = connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])
    return actual_counts.total()


def _row_counts(relation):
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in relation.fetchall()
    )


def count_shuffle_rows(df):
    """Execute ``df`` and return the number of rows written by each shuffle, last shuffle first."""

    def get_shuffle_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_shuffle_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = [
            n
            for i in range(children.size())
            for n in get_shuffle_counts(children.apply(i))
        ]
        return (
            [metric.get().value(), *child_counts]
            if metric.isDefined()
            else child_counts
        )

    df.collect()
    return get_shuffle_counts(df._jdf.queryExecution().executedPlan())


def run_cases_concurrently(request, param_name, check):
    """Run ``check`` on the ``param_name`` value of each test that uses the calling fixture.

    Returns a dict mapping each value to its future. Tiny Spark jobs leave most cores idle, so
    running the cases concurrently is several times faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [test.callspec.params[param_name] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(check, case) for case in cases}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
