"""Backfill of the core analyses over historical data, with one output directory per analysis."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import reduce
from inspect import getfullargspec, signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses import items, logins, marketing, orders, payments, traffic
from storepulse.functions.durations import format_duration, positive_micros
from storepulse.session import rebind_to_session, clone_session
from storepulse.sources.feeds import (
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
    Feed,
    table_path,
)
from storepulse.storage.scratch import materialize, scratch_scope
from storepulse.storage.tables import TableStore

# Running analyses concurrently uses executors that would otherwise sit idle during small stages.
CONCURRENT_ANALYSES = 4


@dataclass(frozen=True)
class Analysis:
    """An analysis function, its input ``feeds``, and the column that partitions its output."""

    compute: Callable[..., DataFrame]
    feeds: tuple[Feed, ...]
    split_by: str | None = None


ANALYSES = {
    "hot_items": Analysis(items.hot_items, (BEHAVIOR,)),
    "page_views": Analysis(traffic.page_views, (BEHAVIOR,)),
    "unique_visitors": Analysis(traffic.unique_visitors, (BEHAVIOR,)),
    "bitmap_visitors": Analysis(traffic.bitmap_visitors, (BEHAVIOR,)),
    "running_unique_visitors": Analysis(traffic.running_unique_visitors, (BEHAVIOR,)),
    "channel_counts": Analysis(marketing.channel_counts, (MARKETING,)),
    "login_failure_bursts": Analysis(logins.login_failure_bursts, (LOGINS,)),
    "consecutive_login_failures": Analysis(
        logins.consecutive_login_failures, (LOGINS,)
    ),
    "order_timeouts": Analysis(orders.order_timeouts, (ORDERS,), "status"),
    "match_payments": Analysis(payments.match_payments, (ORDERS, RECEIPTS)),
    "reconcile_payments": Analysis(
        payments.reconcile_payments, (ORDERS, RECEIPTS), "status"
    ),
}


def backfill(
    spark: SparkSession,
    data_dir: str,
    output: str,
    names: Sequence[str] = tuple(ANALYSES),
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Run the named analyses and return the ``row_count`` of each stored result.

    ``parameters`` maps an analysis to its keyword arguments. Names, parameters and input schemas
    are validated before any result is written. The new results replace the previous ones in a
    single commit, once all are complete; read them with ``TableStore(spark, output).read(name)``.
    """
    parameters = parameters or {}
    _validate_request(names, parameters)
    selected = {name: ANALYSES[name] for name in names}
    for feed in {feed for analysis in selected.values() for feed in analysis.feeds}:
        feed.check_schema(spark, table_path(data_dir, feed.table))

    def build_plan(name: str) -> DataFrame:
        inputs = (feed.load(spark, data_dir) for feed in selected[name].feeds)
        return selected[name].compute(
            *inputs, **parameters.get(name, {}), **shared_kwargs.get(name, {})
        )

    def write_result(name: str) -> DataFrame:
        return store.replace(name, results[name], selected[name].split_by)

    store = TableStore(spark, output)
    with scratch_scope(), store.step():
        shared_kwargs = _materialize_first_views(spark, data_dir, names, parameters)
        results = _run_concurrently(build_plan, selected)
        _run_concurrently(write_result, selected)
    counts = (
        store.read(name).agg(
            F.lit(name).alias("analysis"), F.count("*").alias("row_count")
        )
        for name in selected
    )
    return reduce(DataFrame.union, counts)


def _materialize_first_views(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    parameters: Mapping[str, Mapping[str, object]],
) -> dict[str, dict[str, DataFrame]]:
    """Materialize the first views needed by ``running_unique_visitors`` so others can reuse them.

    Return a ``firsts`` keyword argument for each analysis that accepts it and has the same window
    size. Without the running count nothing is materialized, as the others need less data than this.
    """
    window_sizes = {}
    for name in names:
        if "firsts" in (accepted := signature(ANALYSES[name].compute).parameters):
            size = parameters.get(name, {}).get("size", accepted["size"].default)
            window_sizes[name] = positive_micros(size)
    if (size_micros := window_sizes.get("running_unique_visitors")) is None:
        return {}
    first_views = traffic.first_views(
        BEHAVIOR.load(spark, data_dir), format_duration(size_micros)
    )
    # Aggregation cannot shrink these rows. Read one file per task, so no task holds more data
    # than the task that wrote the file.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read_session = clone_session(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )
    first_views = rebind_to_session(
        spark, materialize(first_views, "first-views", read_session)
    )
    return {
        name: {"firsts": first_views}
        for name in window_sizes
        if window_sizes[name] == size_micros
    }


def _run_concurrently[Result](
    func: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Call ``func`` for each name in threads that share the caller's scratch scope."""
    with ThreadPoolExecutor(CONCURRENT_ANALYSES) as pool:
        futures = {name: pool.submit(copy_context().run, func, name) for name in names}
    return {name: future.result() for name, future in futures.items()}


def _validate_request(
    names: Sequence[str], parameters: Mapping[str, Mapping[str, object]]
) -> None:
    if unknown := sorted({*names} - ANALYSES.keys()):
        raise ValueError(f"unknown analyses {unknown}; choose from {list(ANALYSES)}")
    if not names:
        raise ValueError("name at least one analysis")
    if unselected := sorted(parameters.keys() - {*names}):
        raise ValueError(
            f"parameters were given for analyses that are not run: {unselected}"
        )
    for name, kwargs in parameters.items():
        analysis = ANALYSES[name]
        accepted = getfullargspec(analysis.compute).args[len(analysis.feeds) :]
        if unknown := sorted(kwargs.keys() - {*accepted}):
            raise ValueError(
                f"unknown parameters {unknown} for {name}; choose from {accepted}"
            )
