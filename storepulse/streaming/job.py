"""Shared streaming job infrastructure: inputs, watermarks, outputs and end-of-input handling.

A job runs as a single streaming query and stores everything under its output directory::

    results/          published results; some jobs write additional outputs alongside it
    quarantine/       malformed log lines
    late/             events that arrived too late to be fully counted
    ledger/           per micro-batch and input: total, malformed and late rows, max event time
    tables/           tables maintained by the job (see ``storepulse.storage.tables``)
    checkpoints/      Spark's offsets and state
    end-of-input/     empty until the input is marked complete

Most jobs process each micro-batch themselves, using the per-input watermarks described in
:mod:`storepulse.streaming.intake`. Where Spark's stateful operators are sufficient, a job uses
those and Spark's watermark instead. Building the same job on the same directory resumes it.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storepulse.functions.durations import (
    MILLISECOND,
    Duration,
    format_duration,
    non_negative_micros,
)
from storepulse.operators.tumbling import EVENT_TIME_COLUMN
from storepulse.sources.feeds import Feed
from storepulse.sources.logs import Log, get_malformed_lines
from storepulse.storage.appends import BATCH_COLUMN, publish_batch
from storepulse.storage.files import HadoopFileSystem
from storepulse.storage.scratch import materialize_measured, scratch_scope
from storepulse.storage.tables import TableStore
from storepulse.streaming.intake import (
    END_OF_TIME,
    Arrival,
    Input,
    packed,
    unpack_input,
)
from storepulse.streaming.settings import query_defaults

DEFAULT_LATENESS = "1 minute"
RESULTS = "results"
LEDGER_SCHEMA = (
    "batch bigint, input string, rows bigint, malformed bigint, late bigint, clock bigint, "
    "windows bigint"
)

_IS_END = "is_end"


def no_rows_like(rows: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of a batch or streaming DataFrame."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return rows.sparkSession.range(0).select(*null_cols)


class StreamJob:
    """A job with one stream per source. ``lateness`` is how far events may be out of order."""

    def __init__(
        self, inputs: Mapping[Feed | Log, DataFrame], output: str, lateness: Duration
    ):
        self.spark = next(iter(inputs.values())).sparkSession
        self.output = output
        self.lateness = non_negative_micros(lateness)
        self.tables = TableStore(self.spark, f"{output}/tables")
        self._inputs = [Input(source, stream) for source, stream in inputs.items()]
        self._files = HadoopFileSystem(self.spark, output)
        self._end_folder = f"{output}/end-of-input"
        self._watermarks = 0
        self._rows_to_print: int | None = 0
        self._writer: DataStreamWriter | None = None
        self._read_results: Callable[[], DataFrame] | None = None

    # Job definition

    def for_each_arrival(
        self, handler: Callable[..., int | None], deadline: Column | None = None
    ) -> None:
        """Call ``handler`` for each micro-batch with one :class:`Arrival` per input.

        Each call runs in one transaction on :attr:`tables`, and committed batches are not
        reprocessed. The handler may return the number of windows it published, for the ledger. An
        event is recorded as late if the watermark had already passed its ``deadline``, which
        defaults to its event time.
        """
        expiry_micros = (
            F.unix_micros("ts") if deadline is None else F.unix_micros(deadline) - 1
        )
        self._make_query(
            lambda _, arrivals: handler(*arrivals), expiry_micros, batches_back=0
        )

    def clocked(self, events: DataFrame, clock: Column | None = None) -> DataFrame:
        """Drop null timestamps and apply a watermark that also advances on :meth:`end_input`.

        Spark closes windows only when later events arrive, so the end of input emits a sentinel
        row that advances the watermark past all events and is then filtered out. The watermark
        starts at the epoch, so earlier event times are clamped to just after it.
        """
        self._watermarks += 1
        min_ts = F.timestamp_micros(F.lit(MILLISECOND))
        sentinel_ts = F.timestamp_micros(F.lit(2 * END_OF_TIME))
        return (
            events.filter(F.col("ts").isNotNull())
            .withColumn(
                EVENT_TIME_COLUMN, F.greatest("ts", min_ts) if clock is None else clock
            )
            .unionByName(
                self._at_end_of_input(sentinel_ts.alias(EVENT_TIME_COLUMN)),
                allowMissingColumns=True,
            )
            # The extra millisecond accepts events exactly at the allowed lateness.
            .withWatermark(
                EVENT_TIME_COLUMN, format_duration(self.lateness + MILLISECOND)
            )
            .filter(F.col(EVENT_TIME_COLUMN) < sentinel_ts)
            # observe() blocks predicate pushdown, so every event still advances the watermark.
            .observe(f"input_{self._watermarks}", F.count("*").alias("timed_events"))
        )

    def append_results(self, rows: DataFrame, deadline: Column) -> "StreamJob":
        """Publish ``rows``, the output of Spark's stateful operators on :meth:`clocked` events.

        These operators drop an event if the watermark from two batches earlier had already passed
        its ``deadline``.
        """

        def publish_results(batch: DataFrame, arrivals: list[Arrival]) -> None:
            self.publish(unpack_input(batch, RESULTS), arrivals[0].batch)

        self._make_query(
            publish_results,
            F.unix_micros(deadline),
            packed(rows, RESULTS),
            batches_back=1,
        )
        return self.with_results(partial(self.published, partial(no_rows_like, rows)))

    def publish(
        self, rows: DataFrame, batch: int, name: str = RESULTS, **options
    ) -> int:
        """Append a batch to an output and return its row count.

        ``options`` are passed to ``publish_batch``.
        """
        row_count, written_paths = publish_batch(
            rows, f"{self.output}/{name}", batch, **options
        )
        if name == RESULTS and self._rows_to_print != 0:
            for label, path in written_paths.items():
                self._print(label or name, self.spark.read.parquet(path))
        return row_count

    def published(
        self,
        default_factory: Callable[[], DataFrame],
        name: str = RESULTS,
        batch: bool = False,
    ) -> DataFrame:
        """Read an output written by :meth:`publish`, including batch IDs if ``batch`` is set."""
        path = f"{self.output}/{name}"
        if self._files.names(path):
            rows = self.spark.read.parquet(path)
        else:
            rows = default_factory().withColumn(BATCH_COLUMN, F.lit(0))
        return rows if batch else rows.drop(BATCH_COLUMN)

    def stored(self, default_df: DataFrame) -> DataFrame:
        """Read the results table of an upserting job, or return ``default_df`` if there is none."""
        rows = self.tables.read(RESULTS)
        return default_df if rows is None else rows

    def no_events(self) -> list[DataFrame]:
        """Return one empty DataFrame per input, with that input's event schema."""
        return [source.events(no_rows_like(source.rows)) for source in self._inputs]

    def with_results(self, reader: Callable[[], DataFrame]) -> "StreamJob":
        """Set the function that :meth:`results` uses to read the job's output."""
        self._read_results = reader
        return self

    # Job execution

    def printing(self, rows: int | None = None) -> "StreamJob":
        """Print labeled results as they are emitted, optionally at most ``rows`` per batch and label."""
        self._rows_to_print = rows
        return self

    def show_changes(self, rows: DataFrame) -> None:
        """Print an upserting job's changed rows if :meth:`printing` is enabled."""
        if self._rows_to_print != 0:
            self._print("updated", rows)

    def run(self, trigger_interval: Duration = "5 seconds") -> None:
        """Process input as it arrives, until the process is stopped or the query fails."""
        self._run(processingTime=format_duration(non_negative_micros(trigger_interval)))

    def catch_up(self) -> None:
        """Process all available input and stop, preserving open windows and pending timeouts."""
        self._run(availableNow=True)

    def finish(self) -> None:
        """Process the remaining input, then finalize all open windows and pending timeouts."""
        self.catch_up()
        self.end_input()
        self.catch_up()

    def end_input(self) -> None:
        """Mark the next micro-batch as the last. Any subsequent event is treated as late."""
        if not self._files.names(self._end_folder):
            self._files.write_text(f"{self._end_folder}/end", "end\n")

    def results(self) -> DataFrame:
        """Return the results produced so far."""
        return self._read_results()

    def ledger(self) -> DataFrame:
        """Return progress metrics per micro-batch, including malformed and late row counts."""
        self._files.make_folder(path := f"{self.output}/ledger")
        ledger_df = self.spark.read.schema(LEDGER_SCHEMA).json(path)
        return ledger_df.withColumn("clock", F.timestamp_micros("clock"))

    def _make_query(
        self,
        handler: Callable[[DataFrame, list[Arrival]], int | None],
        expiry_micros: Column,
        *extra_streams: DataFrame,
        batches_back: int,
    ) -> None:
        """Union all inputs into one query so that each is read and parsed once.

        An event is late if its ``expiry_micros`` is behind the watermark as of ``batches_back``
        batches before the last committed batch.
        """
        streams = [packed(source.rows, source.name) for source in self._inputs]
        streams += [*extra_streams, self._at_end_of_input(F.lit(True).alias(_IS_END))]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        aggregates = {source.name: source.figures() for source in self._inputs}
        aggregates[_IS_END] = F.count(_IS_END)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            last_committed_id = self.tables.progress.get("batch", -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"the checkpoints in {self.output} are older than its results"
                )
            predicate = (
                self._bound_for_an_output(batches_back) if extra_streams else None
            )
            with scratch_scope():
                # Reading the batch exactly once commits the query's state. Then switch to the job's
                # session, since adaptive query execution is disabled in the query's cloned session.
                batch, metrics = materialize_measured(
                    batch, "batch", self.spark, predicate, **aggregates
                )
                if batch_id == last_committed_id:
                    return
                with self.tables.step(batch=batch_id):
                    arrivals = self._take_in(batch, batch_id, metrics)
                    late_counts = self._set_late_aside(
                        arrivals, expiry_micros, batches_back
                    )
                    self._add_to_ledger(
                        batch_id, metrics, late_counts, windows=handler(batch, arrivals)
                    )

        self._writer = combined_df.writeStream.foreachBatch(process_batch)

    def _bound_for_an_output(self, batches_back: int) -> Column:
        """Return a predicate matching result rows, malformed lines and potentially late events.

        When a batch already contains its results, all other rows are counted but not materialized.
        """
        predicate = F.col(RESULTS).isNotNull()
        for source in self._inputs:
            predicate |= source.may_be_set_aside(
                self._clock(source, batches_back) - self.lateness
            )
        return predicate

    def _clock(self, source: Input, batches_back: int = 0) -> int:
        """Return the input's max event time as of the last committed batch or the one before it."""
        clocks = self.tables.progress.get("clocks", [{}, {}])
        return clocks[batches_back].get(source.name, -END_OF_TIME)

    def _take_in(self, batch: DataFrame, batch_id: int, metrics: dict) -> list[Arrival]:
        """Quarantine malformed lines, advance watermarks and return one ``Arrival`` per input."""
        arrivals, prev_clocks, new_clocks = [], {}, {}
        for source in self._inputs:
            rows = unpack_input(batch, source.name)
            stats = metrics[source.name]
            if stats.malformed:
                self.publish(
                    get_malformed_lines(rows), batch_id, f"quarantine/{source.name}"
                )
            prev_ts = prev_clocks[source.name] = self._clock(source)
            new_ts = new_clocks[source.name] = (
                END_OF_TIME if metrics[_IS_END] else max(prev_ts, stats.latest)
            )
            bounds = (
                stats.earliest,
                stats.latest,
                prev_ts - self.lateness,
                new_ts - self.lateness,
            )
            arrivals.append(Arrival(batch_id, source.events(rows), *bounds))
        self.tables.record(clocks=[new_clocks, prev_clocks])
        return arrivals

    def _set_late_aside(
        self, arrivals: list[Arrival], expiry_micros: Column, batches_back: int
    ) -> list[int]:
        """Publish late events and return their count for each input."""
        late_counts = []
        for source, arrival in zip(self._inputs, arrivals):
            watermark = self._clock(source, batches_back) - self.lateness
            if arrival.earliest < watermark:
                late_df = arrival.events.filter(expiry_micros < watermark)
                late_counts.append(
                    self.publish(late_df, arrival.batch, f"late/{source.name}")
                )
            else:
                late_counts.append(0)
        return late_counts

    def _add_to_ledger(
        self, batch: int, metrics: dict, late_counts: list[int], windows: int | None
    ) -> None:
        def format_record(source: Input, late_count: int) -> str:
            stats = metrics[source.name]
            clock = max(self._clock(source), stats.latest)
            counts = {
                "rows": stats.rows,
                "malformed": stats.malformed,
                "late": late_count,
            }
            progress = {
                "clock": clock if abs(clock) < END_OF_TIME else None,
                "windows": windows,
            }
            return json.dumps(
                {"batch": batch, "input": source.name} | counts | progress
            )

        if not self._files.exists(path := f"{self.output}/ledger/{batch:012d}.json"):
            self._files.write_text(
                path, "\n".join(map(format_record, self._inputs, late_counts))
            )

    def _print(self, label: str, rows: DataFrame) -> None:
        display_df = rows.orderBy(*rows.columns)
        if self._rows_to_print is not None:
            display_df = display_df.limit(self._rows_to_print)
        json_col = F.to_json(F.struct("*"), {"timeZone": "UTC"})
        for (line,) in display_df.select(json_col).toLocalIterator():
            print(f"{label}> {line}", flush=True)

    def _at_end_of_input(self, column: Column) -> DataFrame:
        """Return a stream that emits a single row once the end-of-input marker is written."""
        self._files.make_folder(self._end_folder)
        return self.spark.readStream.text(self._end_folder).select(column)

    def _run(self, **trigger) -> None:
        writer = self._writer.option("checkpointLocation", f"{self.output}/checkpoints")
        with query_defaults(self.spark):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
