"""Read the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The input tables of one landing folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def input_fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Paths, sizes and modification times of the input tables' files.

    Equal fingerprints mean the landing folder has not changed, so results built
    from it can be reused.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in sorted(schemas.INPUTS):
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append((name, None))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append((name, status.getPath().toString(), status.getLen(),
                            status.getModificationTime()))
    return tuple(entries)
