"""Shuffle partition sizing that keeps the rows per task bounded as a table grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# The minimum limits per-task overhead. The maximum limits memory, since an aggregation task holds all its keys.
LEAST_ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 500_000


def repartition_by_key(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Repartition by ``key`` before aggregating on it, deriving the partition count from the estimated row ``count``.

    By default, Spark partially aggregates each file split before the shuffle, which for nearly unique keys saves nothing
    and holds the whole split in memory. Post-shuffle parallelism is also capped at the session's shuffle partitions.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(num_cores, count // LEAST_ROWS_PER_TASK),
        math.ceil(count / MOST_ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, *key)
