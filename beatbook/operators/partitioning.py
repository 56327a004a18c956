"""Repartitioning for stages that are CPU-heavy relative to their input size."""

from pyspark.sql import DataFrame

# With this many tasks per core, scheduling absorbs stragglers and a shuffle would not help.
_MIN_TASKS_PER_CORE = 4


def repartition_if_needed(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan evenly by ``unique_key``, unless it already has enough partitions to saturate the cluster.

    The partition count is explicit so that AQE does not coalesce the partitions by size. Hash partitioning is used
    instead of round-robin so that a retried task sends each row to the same partition.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df
        if num_partitions >= _MIN_TASKS_PER_CORE * num_cores
        else df.repartition(max(num_cores, num_partitions), *unique_key)
    )
