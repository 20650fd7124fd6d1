"""Tables that a job writes together: either all of a run's rows count or none.

Each run writes its rows of every table to folders named by a batch of its own. Last of all it adds one record to
``commits``, which names the batch and how far the input was read. Readers take only batches with a record, so what
a stopped run left behind is never read and never overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.sources.tables import read_stored

COMMITS = "run long, batch string, position long"


class TablesTogether:
    """One run over the tables under ``folder``; make a new one for each run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.batch = uuid.uuid4().hex
        committed = read_stored(spark, f"{self.folder}/commits", COMMITS).collect()
        self.runs = {row["batch"]: row["run"] for row in committed}
        self.run = 1 + max(self.runs.values(), default=-1)
        #: How far the input was read by the last committed run; None before the first.
        self.position = max((row["run"], row["position"]) for row in committed)[1] if committed else None

    def write(self, table: str, rows: DataFrame, partition: tuple = ()) -> None:
        """Store this run's rows of a table, in folders by the columns ``partition``."""
        writer = rows.withColumn("run", F.lit(self.run).cast("long")).write
        writer.partitionBy(*partition).parquet(f"{self.folder}/{table}/batch={self.batch}")

    def commit(self, position: int) -> None:
        """Make this run's rows count."""
        record = self.spark.createDataFrame([(self.run, self.batch, position)], COMMITS)
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        self.runs[self.batch] = self.run

    def read(self, table: str, keys, schema: StructType | str) -> DataFrame:
        """The rows of committed runs; of each key, that of the latest run."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        stored = StructType([*schema.fields]).add("run", "long").add("batch", "string")
        rows = read_stored(self.spark, f"{self.folder}/{table}", stored).where(F.col("batch").isin(list(self.runs)))
        values = [c for c in schema.names if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "run").alias("_row"))
        return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.names])
