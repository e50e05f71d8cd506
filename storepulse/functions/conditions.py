"""Filter predicates that Spark can push down to the scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(*columns: str) -> Column:
    """Return a predicate that is true where all ``columns`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_non_empty(column: str) -> Column:
    """Return a predicate that is true where ``column`` is neither null nor empty."""
    return F.col(column) != ""
