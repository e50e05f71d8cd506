"""Replay stored tables through a streaming job, one delivery at a time."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.deliveries import (
    DELIVERY_COLUMN,
    compute_delivery_boundaries,
    delivery_number,
    write_deliveries,
)
from storepulse.sources.feeds import Feed, table_path
from storepulse.sources.logs import Log
from storepulse.storage.files import HadoopFileSystem
from storepulse.storage.scratch import scratch_folder, scratch_scope
from storepulse.streaming.job import StreamJob


def load_source_table(
    spark: SparkSession, data_dir: str, source: Feed | Log
) -> DataFrame:
    """Read a source's raw Parquet table from ``data_dir``."""
    return spark.read.schema(source.schema).parquet(table_path(data_dir, source.table))


def replay(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[..., StreamJob],
    *sources: Feed | Log,
    deliveries: int = 3,
    in_arrival_order: bool = False,
) -> DataFrame:
    """Stream the source tables through ``build_job(*streams, output)`` and return its results.

    The tables are split by event time into ``deliveries`` of roughly equal size, so no row is late
    even if it was recorded out of order. ``in_arrival_order`` splits by ``seq`` instead, to show
    how the job would have handled the out-of-order data.
    """
    numbered_tables, boundaries = {}, None
    for source in sources:
        table = load_source_table(spark, data_dir, source)
        df, sort_key = (
            (table, F.col("seq"))
            if in_arrival_order
            else _extract_event_time(source, table)
        )
        boundaries = boundaries or compute_delivery_boundaries(df, sort_key, deliveries)
        delivery_index = delivery_number(sort_key, boundaries).alias(DELIVERY_COLUMN)
        numbered_tables[source] = df.select(*table.columns, delivery_index)
    return deliver(
        build_job, numbered_tables, deliveries, ends_with=deliveries
    ).results()


def deliver(
    build_job: Callable[..., StreamJob],
    tables: Mapping[Feed | Log, DataFrame],
    deliveries: int,
    ends_with: int | None = None,
) -> StreamJob:
    """Feed the stored rows to a new job in the order of their zero-based ``DELIVERY_COLUMN``.

    The job finishes each delivery before it gets the next, in one micro-batch unless it keeps
    state in Spark. ``ends_with`` is the one-based delivery that signals end of input: the last
    one, an extra empty one (``deliveries + 1``), or None to leave the input open.
    """
    spark = next(iter(tables.values())).sparkSession
    output = scratch_folder(spark, "replay")
    with scratch_scope():
        input_dir = scratch_folder(spark, "inbox")
        staged_folders = [write_deliveries(df, deliveries) for df in tables.values()]
        streams = (
            source.stream(spark, f"{input_dir}/{source.table}/*") for source in tables
        )
        job = build_job(*streams, output)
        for number, delivery_folders in enumerate(zip(*staged_folders), start=1):
            for source, folder in zip(tables, delivery_folders):
                HadoopFileSystem(spark, input_dir).move(
                    folder, f"{input_dir}/{source.table}/{number}"
                )
            if number == ends_with:
                job.end_input()
            job.catch_up()
        if ends_with == deliveries + 1:
            job.end_input()
            job.catch_up()
    return job


def _extract_event_time(
    source: Feed | Log, table: DataFrame
) -> tuple[DataFrame, Column]:
    if isinstance(source, Log):
        return source.parse(table), F.unix_seconds("ts")
    return table, F.unix_seconds(source.event_time)
