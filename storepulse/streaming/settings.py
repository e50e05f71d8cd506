"""Default Spark settings for streaming queries, applied unless already set on the session."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge events into sessions before the shuffle to limit skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Checkpoints rely on the same atomic renames as the outputs do. The default manager would
    # spawn subprocesses for every rename when Hadoop's native libraries are missing.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# The defaults temporarily change the shared session config, so serialize starts across threads.
_START_LOCK = Lock()


@contextmanager
def query_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the defaults within this block. Queries started inside it keep them after it exits."""
    settings = _DEFAULTS | {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with _START_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
