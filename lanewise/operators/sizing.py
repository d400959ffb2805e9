"""Size shuffle partitions by row count so task size stays constant as the input grows.

By default, Spark caps the number of shuffle partitions and sizes them by compressed bytes.
Readings compress so well that a single task can end up sorting or hashing many millions of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

TASK_ROWS = 500_000
# Add partitions to use idle cores, unless that would leave fewer rows than this per task.
_MIN_ROWS_PER_TASK = 50_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``n_rows``.

    ``n_rows`` may be an upper bound. A downstream aggregation or window whose keys include ``keys``
    reuses this partitioning.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_rows / TASK_ROWS), min(n_rows // _MIN_ROWS_PER_TASK, n_cores), 1
    )
    return df.repartition(n_partitions, *keys)
