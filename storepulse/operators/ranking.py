"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.parameters import require_positive_int


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, ranked from 1 in ``rank_col``.

    Ties are broken by ascending ``tiebreak_col``. Spark applies the limit in each task before the
    shuffle, so a large group is never collected in a single partition.
    """
    require_positive_int(n, "n")
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col), tiebreak_col)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )
