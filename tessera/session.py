"""Session settings the jobs are tuned for.

Clusters bring their own session; :func:`tune` only switches on the
adaptive features the plans rely on (runtime coalescing, skew-join
splitting, runtime broadcast decisions from measured sizes) and sets UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`ADAPTIVE_SETTINGS` to a running session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "tessera") -> SparkSession:
    """A local session for development runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
