"""Raw input tables, read by name from a folder of Parquet files.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads go
through ``spark.read.parquet`` so that column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The warehouse's raw inputs: the log topic, the two change-feed formats,
# the routed order streams and the dimension version logs.
RAW_TABLES = (
    "app_log",
    "binlog",
    "canal_batch",
    "order_info",
    "order_detail",
    "user_info",
    "base_province",
    "base_category3",
    "base_trademark",
    "spu_info",
    "sku_info",
)

# The most bytes of files that a micro-batch reads, and the setting that limits it by files instead.
BATCH_BYTES = 2**40
BATCH_FILES = "shopflow.stream.batchFiles"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table as a stream: its stored files are read where they lie, oldest first."""
    # Spark streams a table that is one file, not a folder of files, only when a pattern names it.
    return stream_files(spark, f"{folder.rstrip('/')}/{name}[.]parquet", read_table(spark, folder, name).schema)


def stream_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files at ``path`` as a stream.

    The position is kept in the checkpoint of the query that reads the stream: each file is read once, and files
    added later are read by the next run. The setting ``shopflow.stream.batchFiles`` says how many files a
    micro-batch takes; unless it is set, a micro-batch takes up to ``BATCH_BYTES``.
    """
    files = spark.conf.get(BATCH_FILES, None)
    limit = ("maxFilesPerTrigger", files) if files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table that jobs write to; with a declared schema, one that isn't written yet is empty.

    Only a missing folder counts as not written: any other failure is raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, folder).order_info``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
