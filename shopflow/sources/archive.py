"""Raw log archive: every raw line kept unchanged as text, one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.keyed import BATCH_COLUMNS, writer_name


def archive_lines(lines: DataFrame, folder: str, day: str = "archive_dt", line: str = "value") -> None:
    """Write each row's ``line`` as one text line under ``<day>=<date>/``.

    Days present in ``lines`` are replaced as a whole (dynamic partition
    overwrite), so archiving the same input again leaves one copy.
    """
    (
        lines.select(F.col(line).alias("value"), F.col(day).alias("archive_dt"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_dt")
        .text(folder)
    )


def add_lines(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Add a batch's lines to the folders of their days; writing the same batch again replaces its own lines only."""
    (
        lines.select("value", "archive_dt", F.lit(writer_name(lines.sparkSession)).alias("writer"), F.lit(int(batch_id)).alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_dt", *BATCH_COLUMNS)
        .text(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive back: archive_dt and line."""
    return spark.read.text(folder).select(F.col("archive_dt").cast("date").alias("archive_dt"), F.col("value").alias("line"))
