"""Distributed row numbering for groups that are too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_shuffled_rank(
    df: DataFrame, group_col: str, key_col: str, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by a seeded hash of the key.

    Each group is split into hash ranges, several per shuffle partition. Each range is sorted
    independently and offset by the row count of the preceding ranges, so the number of ranges does
    not affect the result. ``group_col`` must not contain nulls.
    """
    range_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    key_hash = F.xxhash64(F.lit(seed), key_col)
    bucketed = df.withColumn("range", F.shiftright(key_hash, 64 - range_bits))
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("range"))
    offsets = (
        bucketed.groupBy(group_col, "range")
        .count()
        .select(
            group_col, "range", (running_count - F.col("count")).alias("rows_before")
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "range").orderBy(key_hash, key_col)
    )
    return (
        bucketed.join(offsets.hint("shuffle_hash"), [group_col, "range"])
        .withColumn("rank", F.col("rows_before") + local_rank - 1)
        .drop("range", "rows_before")
    )
