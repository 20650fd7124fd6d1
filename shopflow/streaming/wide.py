"""The wide fact as a stream: headers and lines are joined as they arrive, and each line is
stored and published once with its share of the amount paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import jsontext as J
from shopflow.functions.money import cents
from shopflow.functions.timeparts import utc_date
from shopflow.operators import orders as ords
from shopflow.sources import topic
from shopflow.sources.keyed import KeyedTable, written_by
from shopflow.streaming import orders as sorders

WIDE_TOPIC = "DWS_ORDER_WIDE"
HEADER_COLUMNS = (
    "order_status", "user_id", "province_id", "benefit_reduce_amount", "original_total_amount", "feight_fee", "final_total_amount"
)
LINE_COLUMNS = ("sku_id", "order_price", "sku_num", "sku_name")


def joined(header_stream: DataFrame, line_stream: DataFrame, lateness: str) -> DataFrame:
    """Each line once, with its header, when their times are at most 100 s apart."""
    rows = sorders.join_headers_lines(header_stream, line_stream, lateness, HEADER_COLUMNS, LINE_COLUMNS)
    renamed = rows.withColumnsRenamed({"header_time": "create_time", "order_price": "sku_price"}).drop("line_time")
    return renamed.withColumn("dt", utc_date(F.col("create_time")))


class WideFact:
    """The wide table, its topic and the state of buyers under ``folder``.

    ``provinces``, ``users`` and ``skus`` are the dimensions joined to each line, and
    ``schema`` has the columns of the wide table.
    """

    def __init__(self, spark: SparkSession, folder: str, provinces: DataFrame, users: DataFrame, skus: DataFrame, schema):
        self.dimensions = provinces, users, skus
        self.topics = f"{folder}/topics"
        self.buyers = sorders.buyer_state_table(spark, f"{folder}/buyers")
        self.table = KeyedTable(spark, f"{folder}/wide", ["order_detail_id"], ["order_detail_id"], partition="dt", schema=schema)

    def read(self) -> DataFrame:
        """All lines stored so far."""
        return self.table.versions().select(*ords.WIDE_COLUMNS)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store and publish the lines of a micro-batch; a repeated batch replaces what it wrote."""
        lines = batch.persist()
        try:
            # At most as many days as orders may be late.
            days = [row.dt for row in lines.select("dt").distinct().collect()]
            if not days:
                return
            self.table.write_batch(self._completed(self._flagged(lines, batch_id), days, batch_id), batch_id)
            stored = self._versions(days).filter(written_by(self.table.spark, batch_id)).select(*ords.WIDE_COLUMNS)
            value = J.to_message(*ords.WIDE_COLUMNS)
            topic.publish(topic.messages(stored, WIDE_TOPIC, F.col("order_id"), value), self.topics, batch_id)
        finally:
            lines.unpersist()

    def _versions(self, days: list) -> DataFrame:
        return self.table.versions().filter(F.col("dt").isin(days))

    def _flagged(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """The lines with the first-order flag of their order; new buyers are kept."""
        orders = lines.select(F.col("order_id").alias("id"), "user_id", "create_time").distinct()
        flags = sorders.flag_batch_first_orders(orders, sorders.buyer_state_for(self.buyers, orders, batch_id))
        firsts = flags.filter(F.col("if_first_order") == ords.FIRST)
        self.buyers.write_batch(
            firsts.select("user_id", F.col("id").alias("first_order_id"), F.lit(batch_id).cast("long").alias("first_batch")), batch_id
        )
        return lines.join(flags.select(F.col("id").alias("order_id"), "if_first_order"), "order_id")

    def _completed(self, lines: DataFrame, days: list, batch_id: int) -> DataFrame:
        """The lines with their amounts and dimensions.

        Earlier lines of an order are looked up in the wide table, on the days of this batch only.
        """
        earlier = self._versions(days).filter(~written_by(self.table.spark, batch_id)).join(lines.select("order_id").distinct(), "order_id", "left_semi")
        sums = earlier.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("earlier_lines"),
            F.sum(cents(F.col("sku_price")) * F.col("sku_num")).alias("earlier_origin"),
            F.sum(cents(F.col("final_detail_amount"))).alias("earlier_amount"),
        )
        continued = lines.join(sums, "order_id", "left").fillna(0, ["earlier_lines", "earlier_origin", "earlier_amount"])
        provinces, users, skus = self.dimensions
        enriched = ords.add_sku(ords.add_buyer(ords.add_province(continued, provinces), users), skus)
        return ords.allocate(enriched, earlier=True).select(*ords.WIDE_COLUMNS)
