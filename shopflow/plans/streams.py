"""Streaming query entry points: ``query(spark, folder) -> DataFrame``.

Each reads stored tables of ``folder`` as streams, in place, runs the streaming query to
the end of its input with a checkpoint under the session's checkpoint folder, and returns
the sink read back. Runs that are stopped and restarted on the way replay their input in
segments, as all of it is stored already.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import jsontext as J
from shopflow.functions.money import from_cents
from shopflow.operators import dimensions as dims
from shopflow.operators import logs, orders as ords, reports
from shopflow.plans import defaults, jobs
from shopflow.plans.warehouse import Warehouse
from shopflow.session import fresh_folder, prepare, settled
from shopflow.sources import replay, topic
from shopflow.sources.commit import CommittedSeries
from shopflow.sources.keyed import KeyedTable
from shopflow.sources.tables import Tables, read_stored, read_table, stream_files, stream_table
from shopflow.streaming import brands, dau, orders as sorders, wide
from shopflow.streaming.runner import run_available

# Micro-batches a replay is cut into.
REPLAY_SEGMENTS = 4


def _arriving(spark: SparkSession, folder: str, name: str, order: str, copy: str, phases: int) -> Iterator[DataFrame]:
    """A stored table as a stream for each phase of a run.

    A single phase reads the table in place. For more, the next part of it is added to ``copy`` before each.
    """
    if phases == 1:
        yield stream_table(spark, folder, name)
        return
    table = read_table(spark, folder, name)
    bounds, files = replay.segment_bounds(table, order, max(REPLAY_SEGMENTS, phases)), replay.segment_files(table, REPLAY_SEGMENTS)
    for phase in range(phases):
        part = bounds[len(bounds) * phase // phases : len(bounds) * (phase + 1) // phases]
        replay.write_segments(table, copy, order, part, files)
        yield replay.read_stream(spark, copy, table.schema, files)


def _dau_run(spark: SparkSession, folder: str, phases: int) -> DataFrame:
    prepare(spark)
    out = fresh_folder(spark, "dau-stream")
    table = dau.dau_stream_table(spark, f"{out}/dau")
    dropped = 0
    for stream in _arriving(spark, folder, "app_log", "msg_offset", f"{out}/source", phases):
        writer = dau.first_starts(stream).writeStream.outputMode("update").foreachBatch(dau.write_to(table))
        dropped += run_available(writer, f"{out}/checkpoint")["dropped_by_watermark"]
    spark.createDataFrame([(dropped,)], "dropped_by_watermark long").write.mode("overwrite").parquet(f"{out}/late")
    return table.read().select(*logs.DAU_COLUMNS)


def dau_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming DAU: the first start log to arrive per (UTC day, device), two days of grace."""
    return _dau_run(spark, folder, phases=1)


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming DAU stopped and restarted from its checkpoint twice; the final table."""
    return _dau_run(spark, folder, phases=3)


def stream_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line once, from the line topic replayed in arrival order."""
    prepare(spark)
    out = fresh_folder(spark, "line-dedup")
    stream = stream_table(spark, folder, "order_detail")
    writer = sorders.distinct_lines(stream).writeStream.format("parquet").option("path", f"{out}/lines").outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/lines").select(*stream.columns)


def stream_order_join(spark: SparkSession, folder: str, late: str = defaults.STREAM_LATENESS) -> DataFrame:
    """Header and line streams joined within 100 s in event time."""
    prepare(spark)
    out = fresh_folder(spark, "order-join")
    heads = stream_table(spark, folder, "order_info")
    lines = stream_table(spark, folder, "order_detail")
    joined = sorders.join_headers_lines(heads, lines, late)
    writer = joined.writeStream.format("parquet").option("path", f"{out}/joined").outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/joined").select("order_detail_id", "order_id", "header_time", "line_time")


def _header_totals(spark: SparkSession, r: Tables, out: str) -> DataFrame:
    # The header totals are a lookup table of the stream: written once, then
    # read by every micro-batch's stream-static join.
    ords.distinct_orders(r.order_info, ["id", "create_time", "final_total_amount", "original_total_amount"]).select(
        F.col("id").alias("_h_id"), F.col("create_time").alias("header_time"), "final_total_amount", "original_total_amount"
    ).write.parquet(f"{out}/headers")
    return spark.read.parquet(f"{out}/headers")


def stream_allocate(spark: SparkSession, folder: str, late: str = defaults.STREAM_LATENESS) -> DataFrame:
    """Allocation of the amount paid with lines arriving over several micro-batches.

    Every line's share is emitted as it arrives (stateless); a per-order
    aggregation in the state store tracks the order's sums and, once the
    lines reach the list total, emits one correction for the closing line
    (the last positive-origin line to arrive). Both go to a keyed table of
    (line, part) rows, and the read-back adds each line's parts.
    """
    prepare(spark)
    out = fresh_folder(spark, "allocate-stream")
    r = Tables(spark, folder)
    headers = _header_totals(spark, r, out)
    stream = stream_table(spark, folder, "order_detail")
    lines = stream.join(headers, stream["order_id"] == headers["_h_id"], "inner").select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        F.col("order_price").alias("sku_price"),
        "sku_num",
        "final_total_amount",
        "original_total_amount",
        "header_time",
        "arrival_time",
    )
    shares = KeyedTable(spark, f"{out}/shares", ["order_detail_id"], ["order_detail_id"], lowest_wins=True)
    corrections = KeyedTable(spark, f"{out}/corrections", ["order_id"], ["batch_order"], lowest_wins=True)

    def write_shares(batch: DataFrame, batch_id: int) -> None:
        shares.write_batch(sorders.stream_shares(batch), batch_id)

    def write_corrections(batch: DataFrame, batch_id: int) -> None:
        fixes = sorders.closing_corrections(batch).withColumn("batch_order", F.lit(batch_id).cast("long"))
        corrections.write_batch(fixes, batch_id)

    run_available(lines.writeStream.foreachBatch(write_shares), f"{out}/checkpoint_shares")
    progress = sorders.order_progress(lines, late)
    run_available(progress.writeStream.outputMode("update").foreachBatch(write_corrections), f"{out}/checkpoint_orders")
    parts = shares.read().select("order_detail_id", "order_id", "amount_cents")
    parts = parts.unionByName(corrections.read().select("order_detail_id", "order_id", "amount_cents"))
    summed = parts.groupBy("order_detail_id", "order_id").agg(F.sum("amount_cents").alias("amount_cents"))
    return summed.select("order_detail_id", "order_id", from_cents(F.col("amount_cents")).alias("final_detail_amount"))


def stream_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """First-order flags across micro-batches of the header topic, with buyer state."""
    prepare(spark)
    out = fresh_folder(spark, "first-order-stream")
    stream = stream_table(spark, folder, "order_info")
    state = sorders.buyer_state_table(spark, f"{out}/user_state")
    flagged = KeyedTable(spark, f"{out}/orders", ["id"], ["id"], lowest_wins=True)
    writer = stream.writeStream.foreachBatch(sorders.first_order_writer(state, flagged))
    run_available(writer, f"{out}/checkpoint")
    return flagged.read().select("id", "user_id", "if_first_order")


def stream_dim_enrich(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """Arriving orders enriched with the province and buyer versions in effect at arrival."""
    prepare(spark)
    out = fresh_folder(spark, "dim-enrich-stream")
    stream = stream_table(spark, folder, "order_info")
    table = KeyedTable(spark, f"{out}/orders", ["id"], ["id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = sorders.enrich_as_of_arrival(
            batch.dropDuplicates(["id"]), Tables(spark, folder).base_province, Tables(spark, folder).user_info, as_of
        )
        table.write_batch(enriched, batch_id)

    run_available(stream.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return table.read().select("id", "province_name", "province_area_code", "user_age_group", "user_gender")


def _brand_changes(spark: SparkSession, folder: str, out: str, last: bool) -> DataFrame:
    """Bring the wide fact under ``out`` up to date; returns the log of its changes as a stream."""
    log = jobs.log_wide_changes(spark, folder, out, defaults.AS_OF, last)
    return stream_files(spark, log.batches_folder, log.schema)


def stream_brand_window(
    spark: SparkSession, folder: str, late: str = defaults.STREAM_LATENESS, out: str = None, last: bool = True
) -> DataFrame:
    """Brand revenue per 5-second window, emitted once, when the watermark has passed the window.

    A run with the ``out`` of an earlier one goes on from there. Orders created more than ``late`` before the
    latest one of earlier runs may be left out. With ``last``, no more orders will come and all windows are emitted.
    """
    prepare(spark)
    out = out or fresh_folder(spark, "brand-windows")
    windows = brands.closed_windows(_brand_changes(spark, folder, out, last), late)
    writer = windows.writeStream.format("parquet").option("path", f"{out}/windows").outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return read_stored(spark, f"{out}/windows", windows.schema)


def exactly_once_sink(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Brand revenue per window, committed batch by batch with the input position, read back.

    A run with the ``out`` of an earlier one, finished or stopped, goes on from there.
    """
    prepare(spark)
    out = out or fresh_folder(spark, "brand-stream")
    stream = _brand_changes(spark, folder, out, last=False)
    series = CommittedSeries(spark, f"{out}/series", reports.brand_stat(stream).schema)
    run_available(stream.writeStream.foreachBatch(brands.commit_to(series)), f"{out}/checkpoint")
    return brands.summed(series)


def _wide_run(spark: SparkSession, folder: str, as_of, late: str, phases: int = 1) -> wide.WideFact:
    prepare(spark)
    out = fresh_folder(spark, "wide-stream")
    wh = Warehouse(spark, folder, as_of)
    fact = wide.WideFact(spark, out, settled(wh.provinces()), settled(wh.users()), settled(wh.skus()), wh.wide().schema)
    headers = _arriving(spark, folder, "order_info", "arrival_time", f"{out}/headers", phases)
    lines = _arriving(spark, folder, "order_detail", "arrival_time", f"{out}/lines", phases)
    for streams in zip(headers, lines):
        run_available(wide.joined(*streams, late).writeStream.foreachBatch(fact.write), f"{out}/checkpoint")
    return fact


def stream_order_wide(
    spark: SparkSession, folder: str, as_of=defaults.AS_OF, late: str = defaults.STREAM_LATENESS, phases: int = 1
) -> DataFrame:
    """The wide fact built from the header and line streams, with ``phases`` - 1 restarts on the way."""
    return _wide_run(spark, folder, as_of, late, phases).read()


def stream_fan_out(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """Each micro-batch sent to several sinks, computed once (persisted) per batch:
    enriched orders to buyer state, the per-day order index and the order
    topic; joined lines to the wide topic and the wide table. Returns the row
    count read back from each sink.
    """
    prepare(spark)
    out = fresh_folder(spark, "fan-out")
    r = Tables(spark, folder)
    state = sorders.buyer_state_table(spark, f"{out}/user_state")
    day_index = KeyedTable(spark, f"{out}/orders", ["create_date", "id"], ["id"], partition="create_date")
    provinces = dims.bounded(dims.dim_province(r.base_province), r.base_province)
    users = dims.dim_user(r.user_info, as_of)

    def orders_out(batch: DataFrame, batch_id: int) -> None:
        orders, enriched = batch.dropDuplicates(["id"]).drop("arrival_time").persist(), None
        try:
            known = sorders.buyer_state_for(state, orders, batch_id)
            flagged = sorders.flag_batch_first_orders(orders, known)
            enriched = ords.add_buyer(ords.add_province(ords.order_time_parts(flagged), provinces), users).persist()
            state.write_batch(
                enriched.filter(F.col("if_first_order") == F.lit(ords.FIRST)).select(
                    "user_id", F.col("id").alias("first_order_id"), F.lit(batch_id).cast("long").alias("first_batch")
                ),
                batch_id,
            )
            day_index.write_batch(enriched, batch_id)
            topic.publish(
                topic.messages(enriched, "DWD_ORDER_INFO", F.col("id"), J.to_message(*enriched.columns)),
                f"{out}/topics",
                batch_id,
            )
        finally:
            if enriched is not None:
                enriched.unpersist()
            orders.unpersist()

    orders = stream_table(spark, folder, "order_info")
    run_available(orders.writeStream.foreachBatch(orders_out), f"{out}/checkpoint_orders")
    fact = _wide_run(spark, folder, as_of, defaults.STREAM_LATENESS)
    counts = [
        ("user_state", state.read().count()),
        ("order_day_index", day_index.read().count()),
        ("order_topic", topic.read_topic(spark, f"{out}/topics").distinct().count()),
        ("wide_topic", topic.read_topic(spark, fact.topics).distinct().count()),
        ("wide_table", fact.read().count()),
    ]
    return spark.createDataFrame(counts, "sink string, rows long")
