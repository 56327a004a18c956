"""SparkSession setup for the CLI. The library itself works with any session passed to it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults that suit these jobs. Sizing (executors, memory, shuffle partitions) is left to the cluster's configuration.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a small cached batch of updates is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Grid searches and streaming queries rerun the same stages; these two settings let them reuse the compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods. Casting a wide record exceeds this, so it skips whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression takes longer than many of the small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    settings: Mapping[str, str] | None = None, *, metastore: bool = False
) -> SparkSession:
    """Get or create a session. ``settings`` override :data:`DEFAULTS`, and ``metastore`` enables Hive support."""
    builder = SparkSession.builder.appName("beatbook").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()
