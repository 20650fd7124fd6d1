"""Keyed tables on plain Parquet: insert-or-replace by key, readable while written.

Each write adds one batch folder (``writer=<name>/batch_id=<n>``) holding
versions of rows. Readers resolve the current row of each key: the version with the
highest order value (for example the change-feed ``seq`` or the message
offset). Writing a batch again replaces its folder, so retries and replays
change nothing. :meth:`KeyedTable.compact` writes the resolved rows to a new
folder, which then serves as the table's base.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from shopflow.sources.tables import read_stored

#: Columns that say which writer and which of its batches a stored version comes from.
BATCH_COLUMNS = ("writer", "batch_id")


def writer_name(spark: SparkSession) -> str:
    """The streaming query that is writing, or 'job' outside of one.

    A query keeps its id with its checkpoint. One started afresh has another id, so its
    batch numbers, which begin at 0 again, never meet those of an earlier query.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "job"


def written_by(spark: SparkSession, batch_id: int) -> Column:
    """Whether a stored version comes from this writer's batch ``batch_id``."""
    return (F.col("writer") == F.lit(writer_name(spark))) & (F.col("batch_id") == F.lit(int(batch_id)))


class KeyedTable:
    """A keyed table under ``folder``.

    ``keys``: key columns; ``order``: the column (or columns) whose highest value wins
    (``lowest_wins`` flips it); ``partition``: optional column to lay the
    batches out by (for example ``dt`` for a per-day collection); ``schema``:
    the stored columns, needed only to read a table before its first write.
    """

    def __init__(self, spark: SparkSession, folder: str, keys, order: str, partition: str = None, lowest_wins: bool = False, schema: StructType = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.order = [order] if isinstance(order, str) else list(order)
        self.partition = partition
        self.lowest_wins = lowest_wins
        self.schema = self.with_batch(schema) if schema is not None else None

    @staticmethod
    def with_batch(schema: StructType) -> StructType:
        return StructType([*schema.fields]).add("writer", StringType()).add("batch_id", LongType())

    @property
    def batches_folder(self) -> str:
        return f"{self.folder}/batches"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of versions; writing the same batch again replaces it."""
        self.schema = self.with_batch(rows.schema)
        stamped = rows.withColumn("writer", F.lit(writer_name(self.spark))).withColumn("batch_id", F.lit(int(batch_id)))
        writer = stamped.write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        parts = ([self.partition] if self.partition else []) + list(BATCH_COLUMNS)
        writer.partitionBy(*parts).parquet(self.batches_folder)

    def versions(self) -> DataFrame:
        """All stored versions, with the writer and number of their batch."""
        return read_stored(self.spark, self.batches_folder, self.schema)

    def read(self, versions: DataFrame = None) -> DataFrame:
        """The current row of every key.

        One aggregation keyed on the table key, combined map-side: a key
        written in many batches costs one row per task before the shuffle.
        """
        stored = self.versions() if versions is None else versions
        values = [c for c in stored.columns if c not in self.keys and c not in BATCH_COLUMNS]
        pick = F.min_by if self.lowest_wins else F.max_by
        row = pick(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in self.order], F.col("batch_id")))
        current = stored.groupBy(*self.keys).agg(row.alias("_row"))
        return current.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, folder: str) -> "KeyedTable":
        """Write the current rows as batch 0 of a new table at ``folder`` and return it."""
        target = KeyedTable(self.spark, folder, self.keys, self.order, self.partition, self.lowest_wins)
        target.write_batch(self.read(), 0)
        return target
