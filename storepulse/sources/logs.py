"""Parse raw log lines into typed events or rejected records.

Input rows are ``(seq, file_name, raw_line)``, read from a Parquet line table or from plain
text files through :mod:`storepulse.sources.text_files`.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.functions.times import ntz_to_utc_timestamp
from storepulse.sources.feeds import (
    BEHAVIOR,
    ORDERS,
    RECEIPTS,
    Feed,
    validate_schema,
    table_path,
)

LINE_TYPES = {"seq": "bigint", "file_name": "string", "raw_line": "string"}
LINE_SCHEMA = ", ".join(map(" ".join, LINE_TYPES.items()))
LATEST_EPOCH_S = 9_999_999_999
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


@dataclass(frozen=True, eq=False)
class Log(ABC):
    """Base class for a log source, defined by its table name and line format."""

    table: str

    schema = LINE_SCHEMA

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into typed fields and ``ts``, setting ``reason`` if it is malformed."""

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Validate the schema and read raw lines from the Parquet table at ``path``."""
        self.check_schema(spark, path)
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load raw lines from this log's table in ``data_dir``."""
        return spark.read.schema(self.schema).parquet(table_path(data_dir, self.table))

    def stream(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream raw lines from Parquet files arriving in ``path``."""
        self.check_schema(spark, path)
        return spark.readStream.schema(self.schema).options(**options).parquet(path)

    def check_schema(self, spark: SparkSession, path: str) -> None:
        validate_schema(spark, path, self.table, LINE_TYPES)

    def events(self, lines: DataFrame) -> DataFrame:
        """Parse the lines and return the valid events, each with its ``file_name``."""
        return get_valid_events(self.parse(lines))

    def parse_to_store(self, lines: DataFrame) -> DataFrame:
        """Parse lines as in :meth:`parse`, keeping ``raw_line`` only for malformed lines."""
        malformed_text = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
        return self.parse(lines).withColumn("raw_line", malformed_text)


def get_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as events."""
    return parsed_df.filter(F.col("reason").isNull()).drop("raw_line", "reason")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, each with its rejection ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(*LINE_TYPES, "reason")


@dataclass(frozen=True, eq=False)
class CsvLog(Log):
    """A CSV log whose fields map by position to the columns of ``feed``, excluding ``seq``.

    Every comma is a delimiter; there is no header, quoting or trimming, and extra trailing fields
    are ignored.
    """

    feed: Feed

    @property
    def fields(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.feed.columns.items()
            if name != "seq"
        }

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse CSV lines into typed fields.

        ``reason`` is the first failed check: ``too_few_fields``, ``bad_number`` or ``bad_time``.
        Numbers must be ASCII digits with an optional sign, within the range of their type. Empty
        strings become null.
        """
        num_fields = len(self.fields)
        typed_df = _split_fields(
            lines, ",", num_fields, self._line_pattern()
        ).withColumns(
            {
                name: _cast_field(F.get("texts", position), data_type)
                for position, (name, data_type) in enumerate(self.fields.items())
            }
        )
        numeric_cols = [
            name for name, data_type in self.fields.items() if data_type != "string"
        ]
        is_short = F.size("texts") < num_fields
        error = F.when(is_short, "too_few_fields").when(
            ~all_present(*numeric_cols), "bad_number"
        )
        return _parse_event_time(typed_df, self.fields, error)

    def _line_pattern(self) -> str:
        """Build a regex that validates numeric fields, since a cast alone would accept padding."""
        patterns = [
            "[^,]*" if dtype == "string" else "[+-]?[0-9]+"
            for dtype in self.fields.values()
        ]
        return rf"\A{','.join(patterns)}(?:,|\z)"


class AccessLog(Log):
    """A web access log in the Common Log Format, where each server uses its own time zone::

        10.4.0.17 - - [29/Feb/2024:07:15:09 +0800] "GET /item/42?from=mail HTTP/1.1" 200 5120

    Fields are delimited by single spaces, nothing is escaped, and trailing text is ignored.
    """

    _WORD = '[^ "]++'
    _STAMP = rf"[0-9]{{2}}/(?:{'|'.join(MONTHS)})/[0-9]{{4}}:[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]"
    _ZONE = "[+-](?:0[0-9]|1[0-4])[0-5][0-9]"
    _LINE = (
        rf'\A{_WORD} {_WORD} {_WORD} \[{_STAMP} {_ZONE}\] "{_WORD} {_WORD} {_WORD}" '
        r"[0-9]{3} (?:-|[0-9]{1,18})(?: |\z)"
    )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse access log lines into typed fields.

        ``reason`` is ``bad_form`` for a format mismatch, or ``bad_time`` for an invalid or
        out-of-range timestamp. The request target is split at its first question mark into
        ``url`` and ``query_string``.
        """
        parts = [
            F.when(F.col("fits"), F.get("texts", position)) for position in range(10)
        ]
        address, _, _, raw_ts, zone, method, target, _, status, size = parts

        def parse_int(part: Column, start: int, length: int = 2) -> Column:
            return F.substring(part, start, length).cast("int")

        month = F.array_position(F.lit(list(MONTHS)), F.substring(raw_ts, 5, 3)).cast(
            "int"
        )
        time_of_day = (
            parse_int(raw_ts, 14),
            parse_int(raw_ts, 17),
            parse_int(raw_ts, 20),
        )
        local_ts = F.try_make_timestamp_ntz(
            parse_int(raw_ts, 9, 4), month, parse_int(raw_ts, 2), *time_of_day
        )
        utc_offset_s = F.when(zone.startswith("-"), -60).otherwise(60)
        utc_offset_s *= 60 * parse_int(zone, 2) + parse_int(zone, 4)
        fields = {
            "ip": address,
            "epoch_s": F.unix_seconds(ntz_to_utc_timestamp(local_ts)) - utc_offset_s,
            "method": F.substr(method, F.lit(2)),
            "url": F.substring_index(target, "?", 1),
            "query_string": F.get(F.split(target, r"\?", 2), 1),
            "status": status.cast("int"),
            "bytes_sent": F.nullif(size, F.lit("-")).cast("bigint"),
        }
        typed_df = _split_fields(lines, " ", len(parts), self._LINE).withColumns(fields)
        return _parse_event_time(typed_df, fields, F.when(~F.col("fits"), "bad_form"))


def _split_fields(
    lines: DataFrame, separator: str, num_fields: int, pattern: str
) -> DataFrame:
    """Split each line into the ``texts`` array and set ``fits`` if it matches ``pattern``."""
    # Using a generator expression stops downstream filters from re-evaluating the split
    # for every field they reference.
    split_result = F.struct(
        F.split("raw_line", separator, num_fields + 1).alias("texts"),
        F.col("raw_line").rlike(pattern).alias("fits"),
    )
    return lines.select(*LINE_TYPES, F.inline(F.array(split_result)))


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(F.col("fits"), text.try_cast(data_type))


def _parse_event_time(
    typed_df: DataFrame, fields: Iterable[str], error: Column
) -> DataFrame:
    """Convert ``epoch_s`` to ``ts``. Invalid times get ``bad_time`` unless ``error`` applies."""
    seconds = F.when(F.col("epoch_s").between(0, LATEST_EPOCH_S), F.col("epoch_s"))
    reason = error.when(seconds.isNull(), "bad_time")
    event_time = F.when(reason.isNull(), F.timestamp_seconds(seconds))
    columns = (event_time.alias("ts") if name == "epoch_s" else name for name in fields)
    return typed_df.select(*LINE_TYPES, *columns, reason.alias("reason"))


BEHAVIOR_LOG = CsvLog("behavior_log", BEHAVIOR)
ORDER_LOG = CsvLog("order_log", ORDERS)
RECEIPT_LOG = CsvLog("receipt_log", RECEIPTS)
ACCESS_LOG = AccessLog("access_log")
SHOP_LOGS = (BEHAVIOR_LOG, ORDER_LOG, RECEIPT_LOG)
LOGS = (*SHOP_LOGS, ACCESS_LOG)
