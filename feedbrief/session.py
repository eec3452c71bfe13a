"""SparkSession factory with defaults tuned for these jobs. The library also works with any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Use AQE to split skewed join and output partitions and coalesce small partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Delete checkpoint files once no DataFrame references them. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the INT96 default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column operation slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches rerun the same plans, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams run in cloned sessions. With isolation, each would recompile its code and start new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "feedbrief", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit`` or ``settings``."""
    conf = SparkConf().setAll(list((_DEFAULT_SPARK_CONF | (settings or {})).items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
