"""Working folders in the shared place that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storepulse.storage.files import HadoopFileSystem, OwnPath

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there
    is no enclosing scope.
    """
    return _create_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block on exit. Intended for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, using the ``spark`` session if given.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    table's actual size, so a join broadcasts it only if it is below the broadcast threshold.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(rows, scratch_folder(spark, label), spark)


def materialize_measured(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    keep: Column | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return ``aggregates`` computed in the same pass.

    If ``keep`` is given, only matching rows are stored, but the aggregates still cover all rows.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    filtered_df = observed_df if keep is None else observed_df.filter(keep)
    return materialize(filtered_df, label, spark), observation.get


class IterationCheckpointer:
    """Checkpoints each iteration of an algorithm, retaining only the latest two checkpoints."""

    def __init__(self, label: str):
        self._label = label
        self._folders: deque[OwnPath] = deque()

    def store(self, rows: DataFrame) -> DataFrame:
        self._folders.append(_create_folder(rows.sparkSession, self._label))
        checkpointed_df = _write_and_read(
            rows, self._folders[-1].path, rows.sparkSession
        )
        if len(self._folders) > 2:
            self._folders.popleft().remove()
        return checkpointed_df


def _write_and_read(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _create_folder(spark: SparkSession, label: str) -> OwnPath:
    root = _shared_root(spark)
    folder = HadoopFileSystem(spark, root).new_folder(root, f"storepulse-{label}")
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
