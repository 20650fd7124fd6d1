"""Exactly-once commits of micro-batch results.

A batch's rows are written to ``data/writer=<name>/batch_id=<n>`` and then its commit
record (batch id, input position, row count) to ``commits/`` under the same names.
Readers take only committed batches. A restarted stream replays an
uncommitted batch with the same id and the same input, which replaces the
same folder: nothing is lost and nothing is doubled. Empty batches write
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.sources.keyed import BATCH_COLUMNS, KeyedTable, writer_name
from shopflow.sources.tables import read_stored

COMMITS = "position string, writer string, batch_id long"
PROGRESS = "run_id long, position long"


class CommittedSeries:
    """An append-only table of per-batch results under ``folder``.

    ``schema`` has the columns of the rows; it is needed only to read a table before its first batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = KeyedTable.with_batch(schema) if schema is not None else None

    def commit(self, rows: DataFrame, batch_id: int, position) -> bool:
        """Write a batch and its commit record; returns False for an empty batch.

        What was written is what gets checked, so the rows are computed once.
        """
        writer = writer_name(self.spark)
        self.schema = KeyedTable.with_batch(rows.schema)
        (
            rows.withColumn("writer", F.lit(writer)).withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*BATCH_COLUMNS)
            .parquet(f"{self.folder}/data")
        )
        if self._data().where((F.col("writer") == writer) & (F.col("batch_id") == int(batch_id))).isEmpty():
            return False
        record = self.spark.createDataFrame(
            [(None if position is None else str(position), writer, int(batch_id))], COMMITS
        )
        (
            record.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*BATCH_COLUMNS)
            .parquet(f"{self.folder}/commits")
        )
        return True

    def commits(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/commits", COMMITS)

    def _data(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/data", self.schema)

    def read(self) -> DataFrame:
        """Rows of committed batches (batch_id included)."""
        return self._data().join(self.commits().select(*BATCH_COLUMNS), list(BATCH_COLUMNS), "left_semi")


class Progress:
    """Input positions a job has processed, one record per run, under ``folder``.

    A job reads :meth:`last` before it starts, takes only input after that
    position, and records the new position once its outputs are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def last(self):
        """The highest recorded position, or None before the first run."""
        return self._runs().agg(F.max("position")).first()[0]

    def next_run(self) -> int:
        last = self._runs().agg(F.max("run_id")).first()[0]
        return 0 if last is None else last + 1

    def _runs(self) -> DataFrame:
        return read_stored(self.spark, self.folder, PROGRESS)

    def record(self, run_id: int, position) -> None:
        row = self.spark.createDataFrame([(int(run_id), None if position is None else int(position))], PROGRESS)
        row.write.mode("append").parquet(self.folder)
