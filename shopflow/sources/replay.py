"""Replaying a stored table as a stream.

A stored topic table (for example the app log with its offsets, or order
messages with their arrival time) is laid out as segments of consecutive
ranges of its order column, each written by its own job as ``files``
Parquet files (one per task), one segment after the other. A file stream
takes files oldest first, ``files`` per micro-batch, so each micro-batch
reads about one segment and batches follow the order of the input;
segments can be added while a stream is stopped, and a restarted stream
continues with the first file it has not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that make a file of their own worthwhile.
FILE_ROWS = 10_000


def segment_bounds(table: DataFrame, order: str, segments: int) -> list:
    """Equal-width ``[lo, hi)`` ranges of the numeric ``order`` column covering the table."""
    value = F.col(order)
    if dict(table.dtypes)[order] in ("timestamp", "timestamp_ntz"):
        value = F.unix_micros(value)
    row = table.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()[0]
    if row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, -(-(hi - lo) // segments))
    return [(lo + i * step, min(hi, lo + (i + 1) * step)) for i in range(segments) if lo + i * step < hi]


def segment_files(table: DataFrame, segments: int) -> int:
    """Files of a segment: one for each core, or more if a task would read more than one of the table's scan.

    With fewer than ``FILE_ROWS`` rows for each core, there are fewer files.
    """
    cores = min(table.sparkSession.sparkContext.defaultParallelism, table.count() // (segments * FILE_ROWS))
    return max(1, cores, -(-table.rdd.getNumPartitions() // segments))


def write_segments(table: DataFrame, folder: str, order: str, bounds: list, files: int) -> int:
    """Write the rows of each range in ``bounds`` as one segment of ``files`` files, in order.

    Returns the number of segments written. Each segment is spread over
    ``files`` tasks, so no task holds more than its share of a segment.
    """
    value = F.col(order)
    if dict(table.dtypes)[order] in ("timestamp", "timestamp_ntz"):
        value = F.unix_micros(value)
    written = 0
    for i, (lo, hi) in enumerate(bounds):
        part = table.filter((value >= F.lit(lo)) & (value < F.lit(hi)))
        part.repartition(files).write.mode("append").parquet(folder)
        written += 1
    return written


def read_stream(spark: SparkSession, folder: str, schema, files: int) -> DataFrame:
    """Stream the files of ``folder`` oldest first, ``files`` per micro-batch (about one segment)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)
