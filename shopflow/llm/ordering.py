"""Number the rows of groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopflow.session import settled


def numbered(rows: DataFrame, group: str, order: list[str], ties: list[str] | None = None) -> DataFrame:
    """Add ``place``, from 0 without gaps within each ``group``, ``size``, the rows of the group, and ``row_id``.

    Rows stand by ``order`` and, where that is equal, by ``ties``; nulls come first, and a null
    ``group`` is a group as well. Ranges of group and order are dealt out to tasks, so a large
    group is spread over many; only its row counts in each of them are added up. ``row_id`` is
    a unique number that ascends by group and order.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    last = [F.col(c).asc_nulls_first() for c in ties or []]
    ordered = settled(rows.repartitionByRange(*keys).sortWithinPartitions(*keys, *last).withColumn("row_id", F.monotonically_increasing_id()))
    # The upper bits of such a number are its task's, the others count the task's rows.
    ordered = ordered.withColumn("_task", F.shiftright("row_id", 33))
    whole = Window.partitionBy("_group")
    runs = (ordered.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(F.min("row_id").alias("_first"), F.count("*").alias("_rows"))
            .withColumn("_before", F.sum("_rows").over(whole.orderBy("_run")) - F.col("_rows"))
            .withColumn("size", F.sum("_rows").over(whole)))
    return (ordered.join(runs, ordered[group].eqNullSafe(runs["_group"]) & (ordered["_task"] == runs["_run"]))
            .select(*[ordered[c] for c in rows.columns], (F.col("row_id") - F.col("_first") + F.col("_before")).alias("place"), "size", "row_id"))
