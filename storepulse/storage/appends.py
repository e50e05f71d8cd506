"""Idempotent appends to file-based tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storepulse.storage.files import HadoopFileSystem

BATCH_COLUMN = "batch"


def append_new(
    rows: DataFrame, path: str, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Append rows whose ``keys`` are not in the partitioned Parquet table, and return the table.

    Reruns are idempotent and complete an interrupted load. Only the partitions present in
    ``rows`` are scanned for existing keys.
    """
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema)
    new_rows = rows
    if HadoopFileSystem(spark, path).names(path):
        partition_key = F.col(partition_col).cast("string")
        values = [value for (value,) in rows.select(partition_key).distinct().collect()]
        new_rows = rows.join(
            reader.parquet(path).filter(partition_key.isin(values)), keys, "left_anti"
        )
    new_rows.select(*rows.columns).write.mode("append").partitionBy(
        partition_col
    ).parquet(path)
    return reader.parquet(path).select(*rows.columns)


def publish_batch(
    rows: DataFrame,
    folder: str,
    batch: int,
    split_by: str | None = None,
    file_format: str = "parquet",
) -> tuple[int, dict[str, str]]:
    """Write ``rows`` to ``folder/batch=<batch>``, unless that batch already exists.

    With ``split_by``, the output is partitioned as ``folder/<column>=<value>/batch=...``. Files
    are staged in a hidden folder and then moved, so readers never see a partial batch folder. An
    empty batch creates no folder. Returns the row count and the newly published paths, keyed by
    partition value (an empty string without ``split_by``).
    """
    fs = HadoopFileSystem(rows.sparkSession, folder)
    observation = Observation()
    staging_dir = fs.new_folder(folder, "_draft")
    staged_path = f"{staging_dir.path}/rows"
    published_paths = {}
    try:
        rows = rows.observe(observation, F.count("*").alias("rows"))
        rows.write.save(staged_path, format=file_format, partitionBy=split_by)
        row_count = observation.get["rows"]
        for subdir in (
            [f"/{name}" for name in fs.names(staged_path)] if split_by else [""]
        ):
            target = f"{folder}{subdir}/{BATCH_COLUMN}={batch}"
            if row_count and not fs.exists(target):
                fs.move(f"{staged_path}{subdir}", target)
                published_paths[subdir.partition("=")[2]] = target
    finally:
        staging_dir.remove()
    return row_count, published_paths
