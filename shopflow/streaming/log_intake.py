"""Taking in the log topic: each message is stored, published, quarantined or archived once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.operators import logs
from shopflow.sources import archive, topic
from shopflow.sources.keyed import KeyedTable, written_by

START_TOPIC = "APP_START"
EVENT_TOPIC = "APP_EVENT"


class CollectedLogs:
    """The messages taken in so far under ``folder``, with their topics, rejects and archive.

    ``schema`` has the columns of :func:`logs.routed`. Every output of a micro-batch replaces what an earlier
    attempt at the same batch wrote, so a stop between two writes neither loses nor repeats a line.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.messages = KeyedTable(spark, f"{self.folder}/routed", ["msg_offset"], ["msg_offset"], partition="archive_dt", schema=schema)
        self.rejects = KeyedTable(spark, f"{self.folder}/rejects", ["msg_offset"], ["msg_offset"], schema=logs.quarantined(self.messages.versions()).schema)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of raw messages; copies of messages taken in before are left out."""
        own = written_by(self.spark, batch_id)
        span = batch.agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).first()
        # Offsets grow, so this range skips nearly all of what is stored, except when messages are delivered again.
        known = self.messages.versions().where(~own & F.col("msg_offset").between(span["first"], span["last"]))
        self.messages.write_batch(logs.routed(batch).join(known.select("msg_offset"), "msg_offset", "left_anti"), batch_id)

        stored = self.messages.versions().where(own)
        name = F.when(F.col("route") == logs.ROUTE_START, START_TOPIC).otherwise(EVENT_TOPIC)
        readable = stored.where(F.col("route") != logs.ROUTE_REJECT)
        topic.publish(topic.messages(readable, name, F.col("msg_offset"), F.col("value")), f"{self.folder}/topics", batch_id)
        self.rejects.write_batch(logs.quarantined(stored), batch_id)
        archive.add_lines(stored, f"{self.folder}/archive", batch_id)
