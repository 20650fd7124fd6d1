"""Database tables over JDBC: key-restricted reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Append settings of the wide-row table: rows per statement batch, parallel
# connections, and no transaction isolation.
APPEND_BATCH_ROWS = 100
APPEND_CONNECTIONS = 4
APPEND_ISOLATION = "NONE"


def read_by_keys(spark: SparkSession, url: str, table: str, key: str, keys, properties: dict = None) -> DataFrame:
    """Rows of ``table`` whose ``key`` is in ``keys``; the ``IN`` list is pushed to the database."""
    wanted = sorted({int(k) for k in keys if k is not None})
    df = spark.read.jdbc(url, table, properties=properties or {})
    if not wanted:
        return df.limit(0)
    return df.filter(F.col(key).isin(wanted))


def append_rows(rows: DataFrame, url: str, table: str, properties: dict = None) -> None:
    """Append rows in small statement batches over a few connections, without transactions.

    A retried task may append its rows again; readers take distinct rows.
    """
    (
        rows.repartition(APPEND_CONNECTIONS)
        .write.mode("append")
        .option("batchsize", APPEND_BATCH_ROWS)
        .option("isolationLevel", APPEND_ISOLATION)
        .option("numPartitions", APPEND_CONNECTIONS)
        .jdbc(url, table, properties=properties or {})
    )
