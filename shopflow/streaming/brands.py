"""Brand revenue per 5-second window, from the wide fact's changes as they are stored.

Each run over the orders adds to a log of changes what its orders bring to a line's amount and, as a second row
with the amount negated, what they replace. Streams read the files of that log where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import reports
from shopflow.sources.commit import CommittedSeries

CHANGE_COLUMNS = ("order_detail_id", "create_time", "tm_id", "tm_name", "final_detail_amount")
#: A change with this time says that no more will come; it lies behind every order.
END = "9999-01-01 00:00:00"


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the lines ``before`` a run into those ``after`` it; lines that stay as they are give no rows."""
    old, new = before.select(*CHANGE_COLUMNS), after.select(*CHANGE_COLUMNS)
    amount = new.schema["final_detail_amount"].dataType
    taken = old.exceptAll(new).withColumn("final_detail_amount", (-F.col("final_detail_amount")).cast(amount))
    return new.exceptAll(old).unionByName(taken)


def with_end(log: DataFrame) -> DataFrame:
    """The changes and a last row that lets all windows close."""
    end = log.sparkSession.range(1).select(F.to_timestamp(F.lit(END)).alias("create_time"))
    return log.unionByName(end, allowMissingColumns=True)


def closed_windows(log_stream: DataFrame, late: str) -> DataFrame:
    """Each window and brand once, when orders have come that were created more than ``late`` after it."""
    timed = log_stream.withWatermark("create_time", late).where(F.col("create_time") < F.to_timestamp(F.lit(END)))
    window = F.window("create_time", f"{reports.BRAND_WINDOW_SECONDS} seconds")
    sums = timed.groupBy(window, "tm_id", "tm_name").agg(F.sum("final_detail_amount").cast(reports.SUM_TYPE).alias("amount"))
    return sums.select(F.col("window.start").alias("stat_time"), "tm_id", "tm_name", "amount")


def commit_to(series: CommittedSeries):
    """foreachBatch function: commit what a micro-batch adds to each window, with the last ``run`` it read.

    A batch without changes commits nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            series.commit(reports.brand_stat(rows), batch_id, rows.agg(F.max("run")).first()[0])
        finally:
            rows.unpersist()

    return write


def summed(series: CommittedSeries) -> DataFrame:
    """The committed deltas summed per (stat_time, tm_id, tm_name)."""
    return series.read().groupBy("stat_time", "tm_id", "tm_name").agg(F.sum("amount").cast(reports.SUM_TYPE).alias("amount"))
