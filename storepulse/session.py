"""Spark session configuration for these jobs. The library also works with any other session."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.app.name": "storepulse",
    "spark.ui.enabled": "false",
    # Results do not depend on the session time zone, but are easiest to read in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and iterations repeat the same plans, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the configured master with :data:`SETTINGS` and ``overrides``."""
    return SparkSession.builder.config(
        map={**SETTINGS, **(overrides or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` and apply ``overrides`` only to the clone."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Lazily rebind a batch or streaming DataFrame from the same SparkContext to ``spark``."""
    df.createGlobalTempView(view := f"storepulse_{uuid4().hex}")
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def build_iterative_session(spark: SparkSession) -> SparkSession:
    """Create a session from ``spark`` tuned for many iterations of the same plan without skew.

    Adaptive query execution is disabled, and identical stages share compiled code. Shuffle files
    are deleted when their query ends. Parquet read batches are small as rows may hold large arrays.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.checkpoint.dir"):
        if (value := spark.conf.get(key, None)) not in (
            None,
            session.conf.get(key, None),
        ):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "8")
    return session
