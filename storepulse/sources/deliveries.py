"""Split historical data into consecutive batches (deliveries) to replay in incremental jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import rebind_to_session, clone_session
from storepulse.storage.files import HadoopFileSystem
from storepulse.storage.scratch import scratch_folder

DELIVERY_COLUMN = "delivery"
# Row groups cannot be split across tasks, so small ones let a job control its input size per task.
ROW_GROUP_BYTES = 2 << 20


def compute_delivery_boundaries(
    df: DataFrame, order_col: Column, count: int
) -> list[int]:
    """Return quantiles of the integer ``order_col`` that split ``df`` into ``count`` deliveries."""
    fractions = F.lit([index / count for index in range(count)])
    boundaries = df.agg(F.percentile_approx(order_col, fractions, 100 * count)).first()[
        0
    ]
    return (boundaries or [0] * count)[1:]


def delivery_number(order_col: Column, boundaries: list[int]) -> Column:
    """Return the number of boundaries at or below ``order_col``. Nulls map to delivery 0."""
    return sum(
        (F.when(order_col >= bound, 1).otherwise(0) for bound in boundaries), F.lit(0)
    )


def write_deliveries(df: DataFrame, count: int) -> list[str]:
    """Write ``df`` to one scratch folder per ``DELIVERY_COLUMN`` value, from 0 to ``count - 1``."""
    folder = f"{scratch_folder(df.sparkSession, 'deliveries')}/rows"
    # One concurrent writer per delivery avoids buffering and sorting all of a task's rows.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(count + 1)}
    writer = rebind_to_session(
        clone_session(df.sparkSession, writer_settings), df
    ).write
    writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        DELIVERY_COLUMN
    ).parquet(folder)
    fs = HadoopFileSystem(df.sparkSession, folder)
    delivery_paths = [f"{folder}/{DELIVERY_COLUMN}={index}" for index in range(count)]
    for path in delivery_paths:
        if not fs.exists(path):
            df.drop(DELIVERY_COLUMN).limit(0).write.parquet(path)
    return delivery_paths


def split_into_deliveries(df: DataFrame, order_col: str, count: int) -> list[DataFrame]:
    """Split ``df`` into ``count`` DataFrames by ascending ranges of the integer ``order_col``."""
    index = delivery_number(
        F.col(order_col), compute_delivery_boundaries(df, F.col(order_col), count)
    )
    delivery_paths = write_deliveries(df.withColumn(DELIVERY_COLUMN, index), count)
    return list(map(df.sparkSession.read.schema(df.schema).parquet, delivery_paths))


def split_by_date(df: DataFrame, date_col: str) -> list[tuple[date, DataFrame]]:
    """Split ``df`` by ``date_col`` into sorted (date, DataFrame) pairs, scanning it only once."""
    spark = df.sparkSession
    folder = f"{scratch_folder(spark, 'dates')}/rows"
    df.write.partitionBy(date_col).parquet(folder)
    partitioned_df = spark.read.schema(df.schema).parquet(folder)
    partition_names = HadoopFileSystem(spark, folder).names(folder)
    days = [
        date.fromisoformat(name.removeprefix(f"{date_col}="))
        for name in partition_names
    ]
    return [(day, partitioned_df.filter(F.col(date_col) == day)) for day in days]
