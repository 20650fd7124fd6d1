"""Streaming order processing: line dedup, the header-line join in event time,
allocation across micro-batches, first orders across micro-batches and
dimension enrichment as of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopflow.functions.money import cents, half_up_share
from shopflow.operators import dimensions as dims
from shopflow.operators import orders as ords
from shopflow.sources.keyed import KeyedTable

# Largest distance in event time between a line and its header.
JOIN_BOUND_SECONDS = 100


def distinct_lines(line_stream: DataFrame) -> DataFrame:
    """Each line id once, however far apart its copies arrive.

    The set of emitted ids is the deduplication state, kept in the
    checkpoint (a RocksDB state store holds it on disk at scale).
    """
    return line_stream.dropDuplicates(["id"])


def join_headers_lines(
    header_stream: DataFrame, line_stream: DataFrame, lateness: str, header_columns=(), line_columns=()
) -> DataFrame:
    """Lines joined to their header when their create_times are at most 100 s apart.

    Carries both ids and times, and the other columns named for headers and lines.

    Both inputs are deduplicated by id within the watermark first; the
    watermarks (``lateness`` behind each stream's latest create_time) bound
    the join state and the dedup state.
    """
    heads = (
        header_stream.withWatermark("create_time", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .select(F.col("id").alias("h_id"), F.col("create_time").alias("header_time"), *header_columns)
    )
    lines = (
        line_stream.withWatermark("create_time", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .select(F.col("id").alias("order_detail_id"), "order_id", F.col("create_time").alias("line_time"), *line_columns)
    )
    bound = F.expr(f"INTERVAL {JOIN_BOUND_SECONDS} SECONDS")
    cond = (
        (F.col("order_id") == F.col("h_id"))
        & (F.col("line_time") >= F.col("header_time") - bound)
        & (F.col("line_time") <= F.col("header_time") + bound)
    )
    joined = lines.join(heads, cond, "inner")
    return joined.select("order_detail_id", "order_id", "header_time", "line_time", *header_columns, *line_columns)


def buyer_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The first order of each buyer and the batch that brought it."""
    schema = StructType([StructField(c, LongType()) for c in ("user_id", "first_order_id", "first_batch")])
    return KeyedTable(spark, folder, ["user_id"], ["first_batch"], lowest_wins=True, schema=schema)


def flag_batch_first_orders(batch: DataFrame, state: DataFrame) -> DataFrame:
    """First-order flags of one micro-batch of orders given the buyer state of earlier batches.

    An order of a buyer already in the state is '1' only if it is the
    recorded first order (so a replayed batch keeps its flags); among the
    batch's orders of a new buyer the smallest (create_time, id) is '1'.
    """
    known = state.select(F.col("user_id").alias("_s_user"), F.col("first_order_id").alias("_s_first"))
    firsts = ords.first_orders(batch).select(F.col("user_id").alias("_b_user"), F.col("first_order_id").alias("_b_first"))
    joined = batch.join(known, batch["user_id"] == known["_s_user"], "left").join(
        firsts, batch["user_id"] == firsts["_b_user"], "left"
    )
    first = F.when(F.col("_s_user").isNotNull(), F.col("id") == F.col("_s_first")).otherwise(F.col("id") == F.col("_b_first"))
    flagged = joined.withColumn("if_first_order", F.when(first, F.lit(ords.FIRST)).otherwise(F.lit(ords.NOT_FIRST)))
    return flagged.drop("_s_user", "_s_first", "_b_user", "_b_first")


def buyer_state_for(state_table: KeyedTable, orders: DataFrame, batch_id: int) -> DataFrame:
    """Buyer state of earlier batches, for the buyers of this batch only.

    The stored versions are first restricted to the batch's buyers (a semi
    join against the batch's small buyer list), so resolving the state costs
    what the batch touches, not the whole state table.
    """
    versions = state_table.versions().filter(F.col("first_batch") < F.lit(batch_id))
    buyers = orders.select("user_id").distinct()
    return state_table.read(versions.join(buyers, "user_id", "left_semi"))


def first_order_writer(state_table: KeyedTable, output: KeyedTable):
    """foreachBatch function: flag a batch's orders, record new buyers, write the flagged orders."""

    def write(batch: DataFrame, batch_id: int) -> None:
        orders = batch.dropDuplicates(["id"]).persist()
        try:
            state = buyer_state_for(state_table, orders, batch_id)
            flagged = flag_batch_first_orders(orders, state)
            new_buyers = flagged.filter(F.col("if_first_order") == F.lit(ords.FIRST)).select(
                "user_id", F.col("id").alias("first_order_id"), F.lit(batch_id).cast("long").alias("first_batch")
            )
            state_table.write_batch(new_buyers, batch_id)
            output.write_batch(flagged.select("id", "user_id", "create_time", "if_first_order"), batch_id)
        finally:
            orders.unpersist()

    return write


def as_of_versions(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str, fact_time: str, columns) -> DataFrame:
    """For each fact (by ``id``), the version of its dimension row in effect at ``fact_time``.

    The version in effect is the non-delete version with the highest seq
    among those with op_ts <= the fact's time. An equi-join on the key, a
    time filter, and one aggregation per fact id (combined map-side).
    """
    live = versions.filter(dims.not_deleted(versions)).select(
        F.col(version_key).alias("_v_key"), F.col("op_ts").alias("_v_ts"), F.col("seq").alias("_v_seq"), *columns
    )
    joined = facts.select("id", fact_key, fact_time).join(
        live, (F.col(fact_key) == F.col("_v_key")) & (F.col("_v_ts") <= F.col(fact_time)), "inner"
    )
    picked = joined.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("_v_seq")).alias("_row"))
    return picked.select("id", *[F.col(f"_row.{c}").alias(c) for c in columns])


def enrich_as_of_arrival(orders: DataFrame, provinces: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Orders with the province and buyer attributes in effect when each order arrived."""
    base = orders.select("id", "province_id", "user_id", "arrival_time")
    prov = as_of_versions(base, provinces, "province_id", "id", "arrival_time", ["name", "area_code"])
    # Only the versions of this batch's buyers take part in the as-of join.
    buyers = base.select(F.col("user_id").alias("id")).distinct()
    batch_users = users.join(buyers, "id", "left_semi")
    user = as_of_versions(base, batch_users, "user_id", "id", "arrival_time", ["birthday", "gender"])
    user = dims.user_attributes(user, as_of)
    out = base.join(prov.withColumnRenamed("id", "_p_order"), base["id"] == F.col("_p_order"), "left").join(
        user.withColumnRenamed("id", "_u_order"), base["id"] == F.col("_u_order"), "left"
    )
    return out.select(
        "id",
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("age_group").alias("user_age_group"),
        F.col("gender_name").alias("user_gender"),
    )


def stream_shares(lines: DataFrame) -> DataFrame:
    """Each line's half-up share of its order's amount paid (stateless)."""
    return lines.select(
        "order_detail_id",
        "order_id",
        half_up_share(cents(F.col("sku_price")) * F.col("sku_num"), cents(F.col("final_total_amount")),
                      cents(F.col("original_total_amount"))).alias("amount_cents"),
    )


def order_progress(lines: DataFrame, lateness: str) -> DataFrame:
    """Per order, running sums over its distinct lines (update mode, JVM state store).

    ``lines`` carries the header's ``header_time`` and the line's
    ``arrival_time``. Copies of a line are dropped first (state bounded by
    the watermark on the header time). Tracked per order: origin and share
    sums in cents, the last positive-origin line and the first line in
    arrival order (ties by line id): the closing line of a complete order.
    """
    origin = cents(F.col("sku_price")) * F.col("sku_num")
    paid = cents(F.col("final_total_amount"))
    total = cents(F.col("original_total_amount"))
    arrival = F.struct(F.col("arrival_time"), F.col("order_detail_id"))
    distinct = lines.withWatermark("header_time", lateness).dropDuplicates(["order_detail_id", "header_time"])
    with_parts = distinct.withColumn("_origin", origin).withColumn("_share", half_up_share(origin, paid, total))
    return with_parts.groupBy("order_id", "header_time").agg(
        F.sum("_origin").alias("origin_cents"),
        F.sum("_share").alias("share_cents"),
        F.first(paid).alias("paid_cents"),
        F.first(total).alias("total_cents"),
        F.max_by(F.col("order_detail_id"), F.when(F.col("_origin") > 0, arrival)).alias("last_positive"),
        F.min_by(F.col("order_detail_id"), arrival).alias("first_line"),
    )


def closing_corrections(progress: DataFrame) -> DataFrame:
    """For orders whose lines reach the list total: the closing line and its correction.

    The correction (amount paid minus the sum of all shares) added to the
    closing line's share makes the order add up exactly; it is 0 when the
    shares already do.
    """
    complete = progress.filter(F.col("origin_cents") == F.col("total_cents"))
    closer = F.when(F.col("total_cents") == 0, F.col("first_line")).otherwise(F.col("last_positive"))
    return complete.select(
        closer.alias("order_detail_id"),
        "order_id",
        (F.col("paid_cents") - F.col("share_cents")).alias("amount_cents"),
    )
