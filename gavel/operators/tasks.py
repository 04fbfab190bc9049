"""Repartitioning that scales the number of tasks with the row count.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the configured number of
shuffle partitions. Rows that compress well, or that a window function widens, can therefore exhaust
a task's memory.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from gavel.session import shuffle_partitions

ROWS_PER_TASK = 400_000


def task_count(spark: SparkSession, num_rows: int) -> int | None:
    """Return the number of tasks needed for `num_rows`, rounded up to a multiple of the core count.

    Return `None` if the number needed exceeds neither the core count nor the shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(num_rows / ROWS_PER_TASK)
    if min_tasks <= min(cores, shuffle_partitions(spark)):
        return None
    return cores * math.ceil(min_tasks / cores)


def repartition_by_size(
    df: DataFrame, estimated_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition `df` by `keys`, targeting at most `ROWS_PER_TASK` rows per partition."""
    num_tasks = task_count(df.sparkSession, estimated_rows)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)
