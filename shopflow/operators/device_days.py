"""Daily summaries of active devices, from which any period of days can be counted.

Every device has a place from 0 to ``PLACES - 1``, given by a hash of its id. A summary keeps the devices
of a day up to the place at which there are ``KEPT`` of them. So it has a bounded size, and two summaries are samples
of the same devices: below the smaller of their limits both are complete, and can be joined and compared device by device.

A day with fewer devices is kept whole and counted exactly. Otherwise the standard error is below 0.4 % of all
devices seen up to the end of the period. Neither repeated messages nor their order change a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 20
PLACES = 1 << PLACE_BITS
#: Devices that a day's summary keeps at least, if it has as many.
KEPT = 1 << 16


def summaries(starts: DataFrame, kept: int = KEPT) -> DataFrame:
    """``dt``, ``device`` (its hash) and ``below`` (the place up to which the day is complete) from start logs."""
    devices = starts.select("dt", F.xxhash64("mid").alias("device")).distinct()
    placed = devices.withColumn("place", F.shiftrightunsigned("device", 64 - PLACE_BITS))
    upto = Window.partitionBy("dt").orderBy("place")
    counted = placed.groupBy("dt", "place").agg(F.count(F.lit(1)).alias("n")).withColumn("reached", F.sum("n").over(upto))
    full = counted.where(F.col("reached") >= kept).groupBy("dt").agg((F.min("place") + 1).alias("full"))
    limited = placed.join(full, "dt", "left").withColumn("below", F.coalesce("full", F.lit(PLACES)).cast("int"))
    return limited.where(F.col("place") < F.col("below")).select("dt", "device", "below")


def period(stored: DataFrame, start, end) -> DataFrame:
    """Estimated active, new and returning devices of the days from ``start`` to ``end``, both included.

    ``stored`` may hold several summaries of a day, as for messages that came later.
    """
    first, last = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    known = stored.where(F.col("dt") <= last)
    below = known.agg(F.min("below")).first()[0] or PLACES
    sampled = known.where(F.shiftrightunsigned("device", 64 - PLACE_BITS) < below)
    devices = sampled.groupBy("device").agg(F.max("dt").alias("_last"), F.min("dt").alias("_first")).where(F.col("_last") >= first)
    scale = F.lit(PLACES / below)
    return devices.agg(F.count(F.lit(1)).alias("_active"), F.count_if(F.col("_first") >= first).alias("_new")).select(
        first.alias("start_date"), last.alias("end_date"), (F.col("_active") * scale).alias("active"),
        (F.col("_new") * scale).alias("new_devices"), ((F.col("_active") - F.col("_new")) * scale).alias("returning_devices"))
