"""What each day's arrivals add to the revenue of every order day.

An order's amounts change only on days on which it gets further lines. So each order is allocated once for
each such day, over the lines known by then, and no other order is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.orders import allocate
from shopflow.operators.reports import SUM_TYPE


def allocated_by_day(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of each order as known at the end of each day on which it got any, with their amounts.

    Both inputs have an ``arrived`` date and one row per id. ``known`` is the day from which a line counts, as
    its header has arrived too, and ``intake_dt`` the day for which it is allocated.
    """
    both = lines.join(headers.withColumnRenamed("arrived", "_header_arrived"), "order_id").withColumn("known", F.greatest("arrived", "_header_arrived"))
    days = both.select("order_id", F.col("known").alias("intake_dt")).distinct()
    versions = both.join(days, "order_id").where(F.col("known") <= F.col("intake_dt"))
    # Each day of an order is allocated like an order of its own.
    apart = versions.withColumn("_order", F.col("order_id")).withColumn("order_id", F.struct("order_id", "intake_dt"))
    return allocate(apart).withColumn("order_id", F.col("_order")).drop("_order", "_header_arrived")


def changes(allocated: DataFrame) -> DataFrame:
    """``new_lines`` and ``amount_change`` for each day of arrival and order day."""
    sums = allocated.groupBy("order_id", "dt", "intake_dt").agg(
        F.count_if(F.col("known") == F.col("intake_dt")).alias("new_lines"), F.sum("final_detail_amount").alias("_amount"))
    before = F.lag("_amount", 1, 0).over(Window.partitionBy("order_id").orderBy("intake_dt"))
    return sums.withColumn("_change", F.col("_amount") - before).groupBy("intake_dt", "dt").agg(
        F.sum("new_lines").alias("new_lines"), F.sum("_change").cast(SUM_TYPE).alias("amount_change"))
