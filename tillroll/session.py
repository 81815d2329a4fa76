"""Spark session helpers.

Jobs never create sessions themselves; callers pass one in. These helpers give
scripts and tests a sensibly configured session and locate the shared folder
used for checkpoints and written tables.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every tillroll job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and no web UI.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with tillroll's defaults.

    ``checkpoint_dir`` is only used when the launcher did not already set
    ``spark.checkpoint.dir``; on a cluster that setting must name shared storage.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_shared_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configured_shared_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    A session on a single machine (master ``local``) without one gets a new
    temporary folder; on a cluster a missing setting is an error.
    """
    value = configured_shared_dir(spark)
    if not value:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir to a location "
                "every executor can read and write.")
        value = tempfile.mkdtemp(prefix="tillroll-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value
