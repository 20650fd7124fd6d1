"""Order headers and lines: first-order flag, enrichment, the line join and
the allocation of the amount paid over an order's lines.

Headers and lines arrive as messages that may be delivered twice; copies are
identical, so the distinct rows are taken per id. The plan is laid out so
that a hot buyer or a hot SKU never lands in one task: per-buyer facts come
from aggregations (combined map-side), lines and headers meet on the order id,
and the allocation window reuses the partitioning of that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.money import cents, from_cents, half_up_share
from shopflow.functions.timeparts import utc_date, utc_hour

ORDER_COLUMNS = (
    "id",
    "province_id",
    "order_status",
    "user_id",
    "final_total_amount",
    "benefit_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "expire_time",
    "create_time",
    "operate_time",
)
LINE_COLUMNS = ("id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time")

FIRST = "1"
NOT_FIRST = "0"


def distinct_copies(df: DataFrame, key: str, columns=None) -> DataFrame:
    """Drop redelivered copies (identical rows): one row per ``key``.

    ``columns`` (which must include the key) are projected first, so only the
    needed columns are read and shuffled. Copies are combined map-side before
    the shuffle (partial aggregation), so even a group of copies holding a
    large share of all rows reaches the shuffle as one row per task; the
    output is clustered by ``key`` for the joins that follow.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.dropDuplicates([key])


def distinct_orders(order_info: DataFrame, columns=None) -> DataFrame:
    """One row per order id (redelivered headers are identical copies)."""
    return distinct_copies(order_info, "id", columns)


def distinct_lines(order_detail: DataFrame, columns=None) -> DataFrame:
    """One row per line id (redelivered lines are identical copies)."""
    return distinct_copies(order_detail, "id", columns)


def order_time_parts(orders: DataFrame) -> DataFrame:
    """Add ``create_date`` and two-digit ``create_hour`` (UTC) of ``create_time``."""
    return orders.withColumn("create_date", utc_date(F.col("create_time"))).withColumn(
        "create_hour", utc_hour(F.col("create_time"))
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Each buyer's first order: smallest ``(create_time, id)`` per ``user_id``.

    An aggregation, not a window, so a buyer with a third of all orders is
    reduced map-side instead of being sorted in one task. Copies of an order
    do not change the minimum, so raw messages can be fed directly.
    """
    first = F.min(F.struct(F.col("create_time"), F.col("id"))).alias("_first")
    return orders.groupBy("user_id").agg(first).select("user_id", F.col("_first.id").alias("first_order_id"))


def user_state(orders: DataFrame) -> DataFrame:
    """Permanent buyer state: every user who ordered, with the id of the first order."""
    return first_orders(orders).select("user_id", F.lit("1").alias("if_consumed"), "first_order_id")


def flag_first_orders(orders: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``if_first_order``: '1' when the order is its buyer's first order.

    Joined on the order id, which is unique, so no buyer's orders gather in
    one task.
    """
    marks = firsts.select(F.col("first_order_id").alias("_first_id"))
    return (
        orders.join(marks, orders["id"] == marks["_first_id"], "left")
        .withColumn("if_first_order", F.when(F.col("_first_id").isNotNull(), F.lit(FIRST)).otherwise(F.lit(NOT_FIRST)))
        .drop("_first_id")
    )


def first_order_flag(order_info: DataFrame) -> DataFrame:
    """Every order with its buyer's first-order flag over the whole history."""
    orders = distinct_orders(order_info, ["id", "user_id"])
    return flag_first_orders(orders, first_orders(order_info)).select("id", "user_id", "if_first_order")


def prior_buyer_flag(order_info: DataFrame, cutoff) -> DataFrame:
    """Orders at or after ``cutoff`` flagged '0' when their buyer had ordered before it, else '1'."""
    cut = F.to_timestamp(F.lit(str(cutoff))) if not isinstance(cutoff, Column) else cutoff
    earliest = order_info.groupBy("user_id").agg(F.min("create_time").alias("_earliest"))
    recent = distinct_orders(order_info.filter(F.col("create_time") >= cut), ["id", "user_id"])
    joined = recent.join(earliest, "user_id", "left")
    flag = F.when(F.coalesce(F.col("_earliest") < cut, F.lit(False)), F.lit("0")).otherwise(F.lit("1"))
    return joined.select("id", "user_id", flag.alias("prior_buyer_flag"))


def add_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the four province columns of ``province_id``; a miss leaves nulls."""
    prov = provinces.select(
        F.col("id").alias("_p_id"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_iso_3166_2"),
    )
    return orders.join(prov, orders["province_id"] == prov["_p_id"], "left").drop("_p_id")


def add_buyer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_age_group`` and ``user_gender`` of the buyer; an unknown buyer leaves nulls."""
    buyer = users.select(
        F.col("id").alias("_u_id"), F.col("age_group").alias("user_age_group"), F.col("gender_name").alias("user_gender")
    )
    return orders.join(buyer, orders["user_id"] == buyer["_u_id"], "left").drop("_u_id")


def buyer_profile(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per buyer: first order id, age group and gender label, in one table keyed by ``user_id``.

    Both inputs are keyed by the buyer, so the join needs no extra shuffle of
    either; the orders then meet this table once.
    """
    firsts = first_orders(orders)
    attrs = users.select(
        F.col("id").alias("_u_id"), F.col("age_group").alias("user_age_group"), F.col("gender_name").alias("user_gender")
    )
    return firsts.join(attrs, firsts["user_id"] == attrs["_u_id"], "left").drop("_u_id")


def enrich_orders(order_info: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """Enriched headers: time parts, first-order flag, province and buyer attributes.

    One row per order id, with all order columns but the arrival time. The
    buyer's first order and attributes come from one per-buyer table, so each
    header meets the buyers once.
    """
    profile = buyer_profile(order_info, users).withColumnRenamed("user_id", "_b_user")
    orders = order_info.select(*ORDER_COLUMNS)
    with_buyer = orders.join(profile, orders["user_id"] == profile["_b_user"], "left")
    flagged = with_buyer.withColumn(
        "if_first_order",
        F.when(F.coalesce(F.col("id") == F.col("first_order_id"), F.lit(False)), F.lit(FIRST)).otherwise(F.lit(NOT_FIRST)),
    ).drop("_b_user", "first_order_id")
    # Copies of a header are identical and get identical attributes, so they
    # are dropped after the buyer join; the result is then hash-partitioned
    # by order id, as the join with the lines wants it.
    enriched = add_province(order_time_parts(distinct_copies(flagged, "id")), provinces)
    return enriched.select(
        *ORDER_COLUMNS,
        "create_date",
        "create_hour",
        "if_first_order",
        "province_name",
        "province_area_code",
        "province_iso_code",
        "province_iso_3166_2",
        "user_age_group",
        "user_gender",
    )


def add_sku(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Add product, brand and category ids and names of the line's current SKU.

    ``skus`` is the named SKU dimension; a fixed-size catalog that Spark
    broadcasts, so a SKU on a large share of lines causes no skew.
    """
    sku = skus.select(
        F.col("id").alias("_k_id"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"
    )
    return lines.join(sku, lines["sku_id"] == sku["_k_id"], "left").drop("_k_id")


def enrich_lines(order_detail: DataFrame, skus: DataFrame) -> DataFrame:
    """Enriched lines: one row per line id with its SKU's product, brand and category."""
    lines = distinct_lines(order_detail, LINE_COLUMNS)
    return add_sku(lines, skus).select(
        *LINE_COLUMNS, "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"
    )


def lines_by_order(order_detail: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Distinct lines (``columns``), one per line id.

    Copies are combined map-side and removed by line id; the join with the
    headers then partitions the lines by order id, and the allocation window
    reuses that partitioning.
    """
    return distinct_copies(order_detail, "id", columns)


def join_headers(lines: DataFrame, headers: DataFrame, header_columns) -> DataFrame:
    """Inner join of lines to their header on ``order_id = id``; header columns get their own names."""
    head = headers.select(F.col("id").alias("_h_id"), *header_columns)
    return lines.join(head, lines["order_id"] == head["_h_id"], "inner").drop("_h_id")


def created_between(order_info: DataFrame, first_day, last_day) -> DataFrame:
    """Headers created on UTC days ``first_day`` .. ``last_day`` (inclusive).

    A range on ``create_time`` that reaches the Parquet scan. An order's
    allocation depends only on its own header and lines, so reports of a few
    days restrict the headers first instead of allocating the whole history.
    """
    lo = F.to_timestamp(F.concat(F.lit(str(first_day)), F.lit(" 00:00:00 +0000")), "yyyy-MM-dd HH:mm:ss Z")
    hi = F.to_timestamp(F.concat(F.date_add(F.to_date(F.lit(str(last_day))), 1).cast("string"), F.lit(" 00:00:00 +0000")), "yyyy-MM-dd HH:mm:ss Z")
    return order_info.filter((F.col("create_time") >= lo) & (F.col("create_time") < hi))


def lines_of(order_detail: DataFrame, order_info: DataFrame) -> DataFrame:
    """The line messages of the given headers, kept before copies are removed.

    Reports of a few days thus remove copies among their own lines only.
    """
    return order_detail.join(order_info.select(F.col("id").alias("order_id")), "order_id", "left_semi")


JOIN_HEADER_EXTRAS = ("user_id", "province_id", "order_status")
JOIN_LINE_EXTRAS = ("sku_id", "sku_name")


def order_line_join(
    order_info: DataFrame, order_detail: DataFrame, header_extras=JOIN_HEADER_EXTRAS, line_extras=JOIN_LINE_EXTRAS
) -> DataFrame:
    """One row per line with a header, carrying the header's time and totals.

    Always present: order_detail_id, order_id, create_time and dt (the
    header's), sku_price, sku_num, original_total_amount, final_total_amount.
    ``header_extras`` and ``line_extras`` name the other columns to carry;
    reports pass only what they use, so nothing else is read or shuffled.
    """
    header_extras, line_extras = list(header_extras), list(line_extras)
    headers = distinct_orders(
        order_info, ["id", *header_extras, "create_time", "original_total_amount", "final_total_amount"]
    ).withColumnRenamed("create_time", "_h_time")
    lines = lines_by_order(order_detail, ["id", "order_id", *line_extras, "order_price", "sku_num"])
    joined = join_headers(lines, headers, [*header_extras, "_h_time", "original_total_amount", "final_total_amount"])
    by_name = {
        "order_detail_id": F.col("id").alias("order_detail_id"),
        "order_id": F.col("order_id"),
        "create_time": F.col("_h_time").alias("create_time"),
        "dt": utc_date(F.col("_h_time")).alias("dt"),
        "sku_price": F.col("order_price").alias("sku_price"),
        "sku_num": F.col("sku_num"),
        "original_total_amount": F.col("original_total_amount"),
        "final_total_amount": F.col("final_total_amount"),
    }
    order = ["order_detail_id", "order_id", "user_id", "province_id", "order_status", "create_time", "dt", "sku_id",
             "sku_price", "sku_num", "sku_name", "original_total_amount", "final_total_amount"]
    present = set(by_name) | set(header_extras) | set(line_extras)
    return joined.select(*[by_name.get(c, F.col(c)) for c in order if c in present])


# Closing rules for the allocation: the closing line is found by comparing the
# running list value with the list total, or (legacy) with the amount paid.
CLOSE_ON_LIST_TOTAL = "list_total"
CLOSE_ON_PAID_TOTAL = "paid_total"


def allocate(
    rows: DataFrame, closing_rule: str = CLOSE_ON_LIST_TOTAL, line_id: str = "order_detail_id", earlier: bool = False
) -> DataFrame:
    """Split each order's amount paid over its lines, to the cent.

    ``rows`` has one row per line with ``order_id``, ``line_id``,
    ``sku_price``, ``sku_num``, ``original_total_amount`` and
    ``final_total_amount``. Lines are taken in line-id order. Each line's
    share is origin * paid / list total rounded half up to cents (0 for a zero
    list total), where origin = sku_price * sku_num. The closing line is the
    first whose running origin reaches the target (the list total, or the
    amount paid under the legacy rule) and whose origin is positive or which
    is the first line; it takes the amount paid minus the earlier lines. All
    other lines take their share, so a complete order adds up exactly.

    Adds ``final_detail_amount``. The window is partitioned by order id, which
    the line-header join already hash-partitions on.

    With ``earlier``, lines of the same orders were allocated before: ``rows`` then also
    has their number, origin and amount in cents as ``earlier_lines``, ``earlier_origin``
    and ``earlier_amount``, and the allocation goes on from there.
    """
    if closing_rule not in (CLOSE_ON_LIST_TOTAL, CLOSE_ON_PAID_TOTAL):
        raise ValueError(f"unknown closing rule: {closing_rule}")
    origin = cents(F.col("sku_price")) * F.col("sku_num")
    paid = cents(F.col("final_total_amount"))
    total = cents(F.col("original_total_amount"))
    target = total if closing_rule == CLOSE_ON_LIST_TOTAL else paid
    ordered = Window.partitionBy("order_id").orderBy(line_id)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    lines, value, amount = [F.col(f"earlier_{c}") if earlier else none for c in ("lines", "origin", "amount")]
    step1 = (
        rows.withColumn("_origin", origin)
        .withColumn("_share", half_up_share(F.col("_origin"), paid, total))
        .withColumn("_pos", F.row_number().over(ordered) + lines)
        .withColumn("_run_origin", F.sum("_origin").over(upto) + value)
        .withColumn("_shares_before", F.coalesce(F.sum("_share").over(before), none) + amount)
    )
    hit = (F.col("_run_origin") == target) & ((F.col("_origin") > 0) | (F.col("_pos") == 1))
    step2 = step1.withColumn("_hit", hit.cast("int")).withColumn("_hits", F.sum("_hit").over(upto))
    closing = (F.col("_hit") == 1) & (F.col("_hits") == 1)
    amount = F.when(closing, paid - F.col("_shares_before")).otherwise(F.col("_share"))
    return step2.withColumn("final_detail_amount", from_cents(amount)).drop(
        "_origin", "_share", "_pos", "_run_origin", "_shares_before", "_hit", "_hits"
    )


def allocated_lines(order_info: DataFrame, order_detail: DataFrame, closing_rule: str = CLOSE_ON_LIST_TOTAL) -> DataFrame:
    """Lines with a header and their allocated amount: order_detail_id, order_id, final_detail_amount."""
    joined = order_line_join(order_info, order_detail, header_extras=(), line_extras=())
    return allocate(joined, closing_rule).select("order_detail_id", "order_id", "final_detail_amount")


WIDE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "sku_price",
    "sku_num",
    "sku_name",
    "benefit_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "final_total_amount",
    "final_detail_amount",
    "if_first_order",
    "province_name",
    "province_area_code",
    "user_age_group",
    "user_gender",
    "dt",
    "spu_id",
    "tm_id",
    "category3_id",
    "spu_name",
    "tm_name",
    "category3_name",
)


def order_wide(enriched_orders: DataFrame, order_detail: DataFrame, skus: DataFrame) -> DataFrame:
    """The line-level wide fact: each line with its enriched header and allocated amount.

    ``enriched_orders`` is the output of :func:`enrich_orders` (one row per
    order id); ``order_detail`` the raw line messages; ``skus`` the named SKU
    dimension.
    """
    return wide_from_enriched(enriched_orders, add_sku(lines_by_order(order_detail), skus))


def wide_from_enriched(enriched_orders: DataFrame, enriched_lines: DataFrame) -> DataFrame:
    """The wide fact from enriched headers and enriched lines (one row per line id).

    Lines meet headers on the order id; the allocation window is partitioned
    by the same key, so the join's partitioning serves both.
    """
    lines = enriched_lines
    header_columns = [
        "order_status",
        F.col("create_time").alias("_h_time"),
        "user_id",
        "benefit_reduce_amount",
        "original_total_amount",
        "feight_fee",
        "final_total_amount",
        "if_first_order",
        "province_name",
        "province_area_code",
        "user_age_group",
        "user_gender",
        F.col("create_date").alias("_h_date"),
    ]
    head = enriched_orders.select(F.col("id").alias("_h_id"), *header_columns)
    joined = lines.join(head, lines["order_id"] == head["_h_id"], "inner").drop("_h_id")
    renamed = joined.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        "order_status",
        F.col("_h_time").alias("create_time"),
        "user_id",
        "sku_id",
        F.col("order_price").alias("sku_price"),
        "sku_num",
        "sku_name",
        "benefit_reduce_amount",
        "original_total_amount",
        "feight_fee",
        "final_total_amount",
        "if_first_order",
        "province_name",
        "province_area_code",
        "user_age_group",
        "user_gender",
        F.col("_h_date").alias("dt"),
        "spu_id",
        "tm_id",
        "category3_id",
        "spu_name",
        "tm_name",
        "category3_name",
    )
    return allocate(renamed).select(*WIDE_COLUMNS)


def line_reconciliation(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Per header: received line count, their list value and whether they account for the list total."""
    lines = distinct_lines(order_detail, ["id", "order_id", "order_price", "sku_num"])
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("order_price") * F.col("sku_num")).alias("_origin")
    )
    headers = distinct_orders(order_info, ["id", "original_total_amount"])
    joined = headers.join(per_order, headers["id"] == per_order["order_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    origin = F.coalesce(F.col("_origin"), F.lit(0)).cast("decimal(38,2)")
    status = (
        F.when(n == 0, F.lit("no_lines"))
        .when(origin == F.col("original_total_amount"), F.lit("complete"))
        .when(origin < F.col("original_total_amount"), F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return joined.select("id", n.alias("line_count"), origin.alias("origin_sum"), "original_total_amount", status.alias("status"))
