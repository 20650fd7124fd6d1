"""Streaming daily active devices.

Start logs are aggregated per (day, device) keeping the one with the
smallest offset; the aggregation's state holds one row per (day, device)
and is evicted once the watermark on the day has passed it. Each
micro-batch's updated rows go to the keyed DAU table as one batch, whose
reader keeps the smallest offset, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import logs
from shopflow.sources.keyed import KeyedTable

# Grace for late start logs: a day stays open while it is at most two days
# behind the latest day seen. The extra half day keeps the watermark off day
# boundaries, so a log exactly two days behind is never counted as late.
DAU_LATENESS = "2 days 12 hours"


def first_starts(log_stream: DataFrame, lateness: str = DAU_LATENESS) -> DataFrame:
    """Per (dt, mid), the start log with the smallest offset seen so far (update mode)."""
    starts = logs.start_logs(log_stream).withColumn("day", F.timestamp_seconds(F.unix_date(F.col("dt")) * 86400))
    row = F.struct(*[F.col(c) for c in ("uid", "ar", "ch", "vc", "hr", "mi", "ts", "msg_offset")])
    picked = (
        starts.withWatermark("day", lateness)
        .groupBy("day", "dt", "mid")
        .agg(F.min_by(row, F.col("msg_offset")).alias("_row"))
    )
    return picked.select(
        "mid",
        *[F.col(f"_row.{c}").alias(c) for c in ("uid", "ar", "ch", "vc")],
        "dt",
        *[F.col(f"_row.{c}").alias(c) for c in ("hr", "mi", "ts", "msg_offset")],
    )


def dau_stream_table(spark, folder: str) -> KeyedTable:
    """The streamed DAU table: keyed by (dt, mid), partitioned by dt, smallest offset wins."""
    return KeyedTable(spark, folder, ["dt", "mid"], ["msg_offset"], partition="dt", lowest_wins=True)


def write_to(table: KeyedTable):
    """foreachBatch function writing each micro-batch as one batch of ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    return write
