"""Intermediate tables written to the shared folder.

Stages read by several later stages are written once as Parquet under the
folder named by ``spark.checkpoint.dir`` and read back. That cuts their
lineage (a lost executor never recomputes them), fixes any sampled or
position-based values in them, and lets each later stage read only the
columns it needs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from tillroll.session import shared_dir


def materialize(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and return it read back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tillroll/scratch/{time.time_ns()}-{uuid.uuid4().hex[:8]}-{label}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
