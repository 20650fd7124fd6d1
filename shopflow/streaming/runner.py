"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> dict:
    """Start ``writer`` with ``checkpoint``, process all available input, stop.

    Returns a summary of the progress reports: batches run and rows dropped
    behind the watermark by each stateful operator.
    """
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    dropped: dict[int, int] = {}

    def note() -> None:
        for progress in query.recentProgress:
            dropped[progress.batchId] = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    # Spark keeps the latest reports only, so they are noted while the query runs.
    while not query.awaitTermination(timeout=1):
        note()
    note()
    return {"batches": len(dropped), "dropped_by_watermark": sum(dropped.values())}


def start(writer: DataStreamWriter, checkpoint: str, interval: str = "5 seconds") -> StreamingQuery:
    """Start ``writer`` as a continuously running query with micro-batches every ``interval``.

    The checkpoint holds the source position and the operator state, so a
    stopped or failed query restarted with the same checkpoint continues
    where it left off; the warehouse sinks replace a replayed batch's output.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
