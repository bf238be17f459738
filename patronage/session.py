"""Session helpers shared by jobs: settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI casts fail loudly on overflow and bad
# values, and adaptive execution re-plans joins, coalesces small shuffle
# partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Up to so many rows, a table read from files may be broadcast to join it.
BROADCAST_ROWS = 50_000


def joined_by_size(df: DataFrame, rows: int) -> DataFrame:
    """``df``, read from files of ``rows`` rows, joined by sorting if they are many.

    Spark takes a table's size from its files. Ids compress so well that a table of
    hundreds of MB would pass for a small one, and go through the driver to be broadcast.
    """
    return df.hint("merge") if rows > BROADCAST_ROWS else df


def build_session(app_name: str = "patronage", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). Jobs never invent a machine-local folder: on a cluster the
    setting must point at storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running iterative or incremental jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def streaming_checkpoint_root(spark: SparkSession) -> str:
    """Root folder for streaming query checkpoints.

    Uses ``spark.sql.streaming.checkpointLocation`` when the cluster sets it,
    else a ``streams`` folder under the shared checkpoint folder.
    """
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/streams"
