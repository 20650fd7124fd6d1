"""Persons: devices and accounts that were used together, directly or through others.

Devices and accounts are the nodes of a graph, named by digests so that their order is random. A device with
a large share of all messages has one link to each of its accounts, however often it was used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators import logs
from shopflow.session import settled


def _node(kind: str, name: str) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(kind), F.col(name)).cast("binary")))


def person_groups(app_log: DataFrame) -> DataFrame:
    """Each device with the smallest device of its group and the group's number of devices and accounts."""
    valid = logs.decode(app_log, ("uid",)).where(F.col("reject_reason").isNull())
    used = settled(valid.select("mid", F.nullif("uid", F.lit("")).alias("uid")).distinct())
    groups = joined(used.where(F.col("uid").isNotNull()).select(_node("device ", "mid").alias("one"), _node("account ", "uid").alias("other")))
    devices = settled(used.select("mid").distinct().withColumn("node", _node("device ", "mid")).join(groups, "node", "left")
                      .select("mid", F.coalesce("group", "node").alias("group")))
    nodes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("_nodes"))
    persons = devices.groupBy("group").agg(F.min("mid").alias("person_id"), F.count(F.lit(1)).alias("devices")).join(nodes, "group", "left")
    # All nodes of a group that are not devices are accounts.
    accounts = F.coalesce(F.col("_nodes") - F.col("devices"), F.lit(0).cast("long"))
    return devices.join(persons, "group").select("mid", "person_id", "devices", accounts.alias("accounts"))


def joined(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for all nodes of ``links`` (``one``, ``other``); linked nodes share a group.

    In each round every node moves to its smallest neighbour and takes its links along, until none is left. As the nodes'
    order is random, each round leaves only a share of them, also in long chains.
    """
    groups = links.select(F.explode(F.array("one", "other")).alias("node")).distinct().withColumn("group", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("other", "one"))
        moves = settled(both.groupBy("one").agg(F.min("other").alias("_least")).select(F.col("one").alias("_from"), F.least("one", "_least").alias("_to")))
        groups = settled(groups.join(moves, F.col("group") == F.col("_from"), "left").select("node", F.coalesce("_to", "group").alias("group")))
        moved = links.join(moves, F.col("one") == F.col("_from")).select(F.col("_to").alias("one"), "other")
        moved = moved.join(moves, F.col("other") == F.col("_from")).select("one", F.col("_to").alias("other"))
        links = settled(moved.where("one != other").distinct())
    return groups
