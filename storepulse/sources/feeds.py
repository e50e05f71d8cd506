"""Typed event feeds, stored as Parquet with a Unix epoch value as event time.

Readers replace the epoch column with the timestamp ``ts``; tables loaded from logs already have
it. ``seq`` is a row's arrival sequence number within its feed and breaks ties between events with
the same timestamp. All other columns are nullable.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from storepulse.functions.times import ntz_to_utc_timestamp
from storepulse.session import rebind_to_session, clone_session

# Stateful jobs sort or aggregate a task's entire input, using about 30 times its stored size in
# memory. Limit the split size so that a large micro-batch gets more tasks instead of larger ones.
_STREAM_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def validate_schema(
    spark: SparkSession, path: str, table: str, *schemas: dict[str, str]
) -> None:
    """Raise ``ValueError`` if Parquet files exist at ``path`` but match none of the schemas."""
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return
        raise
    if not any(schema.items() <= actual_types.items() for schema in schemas):
        mismatches = (
            f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in schemas[0].items()
            if actual_types.get(name) != data_type
        )
        raise ValueError(f"{path} is not a {table} table: {'; '.join(mismatches)}")


@dataclass(frozen=True, eq=False)
class Feed:
    """An event table definition: its name, column types and known event types."""

    table: str
    columns: dict[str, str]
    kind_column: str
    known_kinds: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def epoch_column(self) -> str:
        return "epoch_ms" if "epoch_ms" in self.columns else "epoch_s"

    @property
    def event_time(self) -> Column:
        to_timestamp = {"epoch_s": F.timestamp_seconds, "epoch_ms": F.timestamp_millis}
        return to_timestamp[self.epoch_column](self.epoch_column)

    def events(self, df: DataFrame) -> DataFrame:
        """Replace the epoch column of a batch or streaming DataFrame with the timestamp ``ts``."""
        return df.withColumn("ts", self.event_time).drop(self.epoch_column)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Validate the schema and read events from the feed table or loaded log at ``path``."""
        self.check_schema(spark, path)
        return self._either_layout(spark.read, path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load events from this feed's table in ``data_dir``."""
        return self.events(
            spark.read.schema(self.schema).parquet(table_path(data_dir, self.table))
        )

    def stream(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream events from files arriving in ``path``, as in :meth:`read` minus ``file_name``."""
        self.check_schema(spark, path)
        # File splits use the config of the session that created the stream, whichever one runs it.
        reader = clone_session(spark, _STREAM_SPLIT_SETTINGS).readStream.options(
            **options
        )
        return rebind_to_session(
            spark, self._either_layout(reader, path).drop("file_name")
        )

    def from_rows(self, spark: SparkSession, rows: list[tuple]) -> DataFrame:
        """Create events from literal rows in schema order, for testing a rule."""
        return self.events(spark.createDataFrame(rows, self.schema))

    def check_schema(self, spark: SparkSession, path: str) -> None:
        """Raise ``ValueError`` if a required column is missing or has the wrong type."""
        base_types = {
            name: dtype
            for name, dtype in self.columns.items()
            if name != self.epoch_column
        }
        validate_schema(
            spark, path, self.table, self.columns, base_types | {"ts": "timestamp"}
        )

    def _either_layout(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        """Read events in the feed or loaded-log schema, with the log's ``file_name`` or null."""
        reader = reader.schema(f"{self.schema}, file_name string, ts timestamp")
        df = reader.parquet(path, recursiveFileLookup=True)
        return df.withColumn("ts", F.coalesce("ts", self.event_time)).drop(
            self.epoch_column
        )


BEHAVIOR = Feed(
    table="behavior_events",
    columns={
        "seq": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
        "epoch_s": "bigint",
    },
    kind_column="behavior",
    known_kinds=("pv", "cart", "fav", "buy"),
)
MARKETING = Feed(
    table="marketing_events",
    columns={
        "user_id": "string",
        "behavior": "string",
        "channel": "string",
        "epoch_ms": "bigint",
    },
    kind_column="behavior",
    known_kinds=("view", "download", "install", "uninstall"),
)
LOGINS = Feed(
    table="login_events",
    columns={
        "seq": "bigint",
        "user_id": "bigint",
        "ip": "string",
        "event_type": "string",
        "epoch_s": "bigint",
    },
    kind_column="event_type",
    known_kinds=("success", "fail"),
)
ORDERS = Feed(
    table="order_events",
    columns={
        "seq": "bigint",
        "order_id": "bigint",
        "event_type": "string",
        "tx_id": "string",
        "epoch_s": "bigint",
    },
    kind_column="event_type",
    known_kinds=("create", "pay", "modify", "cancel", "refund"),
)
RECEIPTS = Feed(
    table="receipt_events",
    columns={
        "seq": "bigint",
        "tx_id": "string",
        "pay_channel": "string",
        "epoch_s": "bigint",
    },
    kind_column="pay_channel",
    known_kinds=("wallet", "card", "transfer"),
)
FEEDS = (BEHAVIOR, MARKETING, LOGINS, ORDERS, RECEIPTS)

ACCOUNT_REVIEWS_SCHEMA = "user_id bigint, taken_over boolean, held_out boolean"


def load_account_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load manual account review labels. ``held_out`` rows are reserved for model evaluation."""
    path = table_path(data_dir, "account_reviews")
    return spark.read.schema(ACCOUNT_REVIEWS_SCHEMA).parquet(path)


def load_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general ``events`` table, interpreting its stored ``ts`` timestamp as UTC."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        events = events.withColumn("ts", ntz_to_utc_timestamp("ts"))
    return events.select("event_id", "user_id", "event_type", "ts")
