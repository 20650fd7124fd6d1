"""Warehouse jobs: each reads its inputs, writes its tables, topics and
archives under an output folder, and returns its main table read back.

Jobs are incremental where their input has a position (log offsets, change
sequence numbers): a run takes only input after the last recorded position
and records the new one after its writes, so a stopped job resumes where it
left off. Every write replaces its own batch folder, so re-running a batch
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions import jsontext as J
from shopflow.functions.timeparts import epoch_ms_date, epoch_ms_hour, utc_date
from shopflow.operators import changes, dimensions as dims, logs, orders as ords, reports
from shopflow.plans import defaults
from shopflow.session import fresh_folder, prepare, settled
from shopflow.sources import archive, jdbc, topic
from shopflow.sources.commit import CommittedSeries, Progress
from shopflow.sources.keyed import KeyedTable
from shopflow.sources.tables import Tables, read_stored, stream_table
from shopflow.streaming import brands
from shopflow.streaming.log_intake import CollectedLogs
from shopflow.streaming.runner import run_available

# Topics the jobs publish to.
TOPIC_ORDER_INFO = "DWD_ORDER_INFO"
TOPIC_ORDER_DETAIL = "DWD_ORDER_DETAIL"
TOPIC_ORDER_WIDE = "DWS_ORDER_WIDE"


def _provinces(r: Tables) -> DataFrame:
    return dims.bounded(dims.dim_province(r.base_province), r.base_province)


def _skus(r: Tables) -> DataFrame:
    return dims.bounded(dims.dim_sku(r.sku_info, r.spu_info, r.base_trademark, r.base_category3), r.sku_info)


def _out(spark: SparkSession, out: str, name: str) -> str:
    return out.rstrip("/") if out else fresh_folder(spark, name)


def _after(df: DataFrame, column: str, position) -> DataFrame:
    return df if position is None else df.filter(F.col(column) > F.lit(position))


def _max(df: DataFrame, column: str):
    return df.agg(F.max(column).alias("m")).collect()[0]["m"]


# ---- logs ----------------------------------------------------------------------


def log_collect_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Route each new log message to the start or event topic, quarantine unreadable
    ones, and archive every raw line by day of arrival.

    The stored log is read as a stream, with its position in ``checkpoint/``: a run takes the files added since the
    last one. Returns msg_offset, route and archive_dt of every message taken in so far.
    """
    prepare(spark)
    return collect_logs(spark, folder, _out(spark, out, "log-collect")).select("msg_offset", "route", "archive_dt")


def collect_logs(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Take in what is new in the log; returns all messages under ``out`` with their routes."""
    stream = stream_table(spark, folder, "app_log")
    collected = CollectedLogs(spark, out, logs.routed(stream).schema)
    run_available(stream.writeStream.foreachBatch(collected.write), f"{out}/checkpoint")
    return collected.messages.versions()


def decoded_log_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Typed fields of every distinct log message; unreadable ones are stored apart, with their raw value."""
    prepare(spark)
    decoded = logs.decode(Tables(spark, folder).app_log).withColumn("reject", F.col("reject_reason").isNotNull())
    columns = ["msg_offset", *logs.COMMON_FIELDS, "ts", "has_start", "reject_reason"]
    rows = decoded.select(*columns, F.when(F.col("reject"), F.col("value")).alias("value"), "reject").distinct()
    return _rejects_apart(rows, "msg_offset", _out(spark, out, "decoded-log")).select(*columns)


def decoded_orders_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Order-header inserts of the change feed as typed headers; rows without a usable id are stored apart, as they came."""
    prepare(spark)
    decoded = changes.decode_order_inserts(Tables(spark, folder).binlog)
    rows = decoded.withColumn("data", F.when(F.col("reject"), F.col("data")))
    stored = _rejects_apart(rows, "seq", _out(spark, out, "decoded-orders"))
    return stored.where(~F.col("reject")).select(*changes.ORDER_HEADER_COLUMNS)


def _rejects_apart(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """Store decoded rows in one pass, with a folder of their own for those marked ``reject``, and read them back."""
    table = KeyedTable(rows.sparkSession, folder, [key], [key], partition="reject", schema=rows.schema)
    table.write_batch(rows, 0)
    return table.versions()


def log_archive(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Archive every distinct raw line by UTC day of arrival and read the archive back."""
    prepare(spark)
    out = _out(spark, out, "log-archive")
    msgs = logs.distinct_messages(Tables(spark, folder).app_log).select(
        "value", utc_date(F.col("arrival_time")).alias("archive_dt")
    )
    archive.archive_lines(msgs, out)
    return archive.read_archive(spark, out)


def dau_job(spark: SparkSession, folder: str, out: str = None, messages: DataFrame = None) -> DataFrame:
    """Daily active devices: each device's first start log per UTC day, in a
    day-partitioned table keyed by (dt, mid).

    New messages are decoded once into ``decoded/``; rejects go to
    ``rejects/`` with their raw value; each run adds its per-(dt, mid)
    minima as one batch of the keyed table, whose reader keeps the smallest
    (ts, msg_offset). Replaying messages cannot change a minimum.

    ``messages`` replaces the raw log as input, for example the start-routed
    messages the log collector already stored, so that only those are decoded.
    """
    prepare(spark)
    out = _out(spark, out, "dau")
    progress = Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    source = Tables(spark, folder).app_log if messages is None else messages
    fresh = _after(source, "msg_offset", last)
    decoded = logs.decode(fresh).withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    decoded = decoded.withColumn("run_id", F.lit(run))
    decoded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_id"
    ).parquet(f"{out}/decoded")
    batch = read_stored(spark, f"{out}/decoded", decoded.schema).filter(F.col("run_id") == run)
    KeyedTable(spark, f"{out}/rejects", ["msg_offset"], ["msg_offset"]).write_batch(logs.rejects(batch), run)
    starts = batch.filter(F.col("reject_reason").isNull() & F.col("has_start")).select(
        "msg_offset",
        *logs.COMMON_FIELDS,
        epoch_ms_date(F.col("ts")).alias("dt"),
        epoch_ms_hour(F.col("ts")).alias("hr"),
        F.lit(logs.DAU_MINUTE).alias("mi"),
        "ts",
    )
    table = dau_table(spark, out)
    table.write_batch(logs.pick_per_device_day(starts, ("ts", "msg_offset"), keep_offset=True), run)
    top = _max(batch, "msg_offset")
    progress.record(run, top if top is not None else last)
    return table.read().select(*logs.DAU_COLUMNS)


def dau_table(spark: SparkSession, out: str) -> KeyedTable:
    """The DAU table: keyed by (dt, mid), partitioned by dt, the smallest (ts, msg_offset) wins."""
    return KeyedTable(spark, f"{out}/dau", ["dt", "mid"], ["ts", "msg_offset"], partition="dt", lowest_wins=True)


def daily_keyed_sink(spark: SparkSession, folder: str, out: str = None, batches: int = 4) -> DataFrame:
    """Write start-log rows in offset order to a per-day collection keyed by device,
    where a later write overwrites, and read all collections back.

    The start logs are written in ``batches`` offset ranges, one batch each;
    the reader keeps, per (dt, mid), the row with the largest offset.
    """
    prepare(spark)
    out = _out(spark, out, "daily-keyed")
    # Start logs are decoded once into a staging table that every batch reads.
    staging = f"{out}/staging/starts-{uuid.uuid4().hex[:12]}"
    found = logs.start_logs(Tables(spark, folder).app_log)
    found.write.parquet(staging)
    starts = read_stored(spark, staging, found.schema)
    table = KeyedTable(spark, f"{out}/collections", ["dt", "mid"], ["msg_offset"], partition="dt")
    bounds = starts.agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")).collect()[0]
    if bounds["lo"] is not None:
        lo, hi = bounds["lo"], bounds["hi"]
        step = max(1, (hi - lo + batches) // batches)
        for i in range(batches):
            part = starts.filter((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step))
            table.write_batch(part, i)
        return table.read().select(*logs.DAU_COLUMNS)
    return starts.select(*logs.DAU_COLUMNS)


# ---- change feeds --------------------------------------------------------------


def maxwell_route_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Publish the kept single-row changes after the last position to their ODS topics."""
    prepare(spark)
    out = _out(spark, out, "maxwell-route")
    progress = Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    routed = changes.maxwell_route(_after(Tables(spark, folder).binlog, "seq", last))
    messages = routed.select("topic", F.lit(None).cast("string").alias("key"), "value", "seq")
    topic.publish(messages, f"{out}/topics", run)
    published = read_stored(spark, f"{out}/topics", KeyedTable.with_batch(messages.schema))
    batch = published.filter(F.col("batch_id") == run)
    top = _max(batch, "seq")
    progress.record(run, top if top is not None else last)
    return published.select("seq", "topic", "value").distinct()


def canal_route_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Publish every row of the new batch envelopes to its ODS topic."""
    prepare(spark)
    out = _out(spark, out, "canal-route")
    progress = Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    routed = changes.canal_route(_after(Tables(spark, folder).canal_batch, "batch_id", last))
    messages = routed.select("topic", F.lit(None).cast("string").alias("key"), "value", F.col("batch_id").alias("envelope_id"), "pos")
    topic.publish(messages, f"{out}/topics", run)
    published = read_stored(spark, f"{out}/topics", KeyedTable.with_batch(messages.schema))
    batch = published.filter(F.col("batch_id") == run)
    top = _max(batch, "envelope_id")
    progress.record(run, top if top is not None else last)
    back = published.select("envelope_id", "pos", "topic", "value").distinct()
    return back.select(F.col("envelope_id").alias("batch_id"), F.col("pos").cast("int").alias("pos"), "topic", "value")


# ---- dimensions ----------------------------------------------------------------


def _dimension_job(spark, folder, out, table_name, key, columns, name):
    prepare(spark)
    out = _out(spark, out, name)
    progress = Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    versions = _after(getattr(Tables(spark, folder), table_name), "seq", last)
    live = versions.filter(dims.not_deleted(versions)).select(key, *[c for c in columns if c != key], "seq")
    table = KeyedTable(spark, f"{out}/table", [key], ["seq"])
    table.write_batch(live, run)
    top = _max(versions, "seq")
    progress.record(run, top if top is not None else last)
    return table


def dim_province_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Upsert new province versions by id and read the current provinces back."""
    t = _dimension_job(spark, folder, out, "base_province", "id", dims.PROVINCE_COLUMNS, "dim-province")
    return t.read().select(*dims.PROVINCE_COLUMNS)


def dim_category_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Upsert new level-3 category versions by id and read the current rows back."""
    t = _dimension_job(spark, folder, out, "base_category3", "id", dims.CATEGORY_COLUMNS, "dim-category")
    return t.read().select(*dims.CATEGORY_COLUMNS)


def dim_trademark_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Upsert new brand versions by brand id and read the current rows back."""
    t = _dimension_job(spark, folder, out, "base_trademark", "tm_id", dims.TRADEMARK_COLUMNS, "dim-trademark")
    return t.read().select(*dims.TRADEMARK_COLUMNS)


def dim_spu_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Upsert new product versions by id and read the current rows back."""
    t = _dimension_job(spark, folder, out, "spu_info", "id", dims.SPU_COLUMNS, "dim-spu")
    return t.read().select(*dims.SPU_COLUMNS)


def dim_user_job(spark: SparkSession, folder: str, out: str = None, as_of=defaults.AS_OF) -> DataFrame:
    """Upsert new user versions by id; read back with age group and gender label at ``as_of``."""
    t = _dimension_job(spark, folder, out, "user_info", "id", dims.USER_COLUMNS, "dim-user")
    return dims.user_attributes(t.read().select(*dims.USER_COLUMNS), as_of)


def dim_sku_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Upsert new SKU versions by id; read back with the current category, product and brand names."""
    t = _dimension_job(spark, folder, out, "sku_info", "id", dims.SKU_COLUMNS, "dim-sku")
    r = Tables(spark, folder)
    named = dims.sku_names(
        t.read().select(*dims.SKU_COLUMNS), dims.dim_category(r.base_category3), dims.dim_trademark(r.base_trademark), dims.dim_spu(r.spu_info)
    )
    return named.select(*dims.SKU_COLUMNS, "category3_name", "spu_name", "tm_name")


def upsert_sink(spark: SparkSession, folder: str, out: str = None, batches: int = 3) -> DataFrame:
    """Write the non-delete user versions in seq order, in several batches, as
    inserts-or-replaces by id; write the last batch twice; compact; read back.
    """
    prepare(spark)
    out = _out(spark, out, "upsert")
    versions = Tables(spark, folder).user_info
    live = versions.filter(dims.not_deleted(versions)).select("id", "user_level", "birthday", "gender", "seq")
    table = KeyedTable(spark, f"{out}/users", ["id"], ["seq"])
    bounds = live.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return live
    lo, hi = bounds["lo"], bounds["hi"]
    step = max(1, (hi - lo + batches) // batches)
    for i in range(batches):
        table.write_batch(live.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)), i)
    table.write_batch(live.filter(F.col("seq") >= lo + (batches - 1) * step), batches - 1)
    compacted = table.compact(f"{out}/users-compacted")
    return compacted.read().select("id", "user_level", "birthday", "gender", "seq")


# ---- orders --------------------------------------------------------------------


def order_info_job(spark: SparkSession, folder: str, out: str = None, as_of=defaults.AS_OF) -> DataFrame:
    """Enrich order headers; keep buyer state; write a per-day table keyed by
    (create_date, id); publish enriched headers keyed by order id.

    A run adds its input to what earlier runs stored. Buyer state holds each
    buyer's first order, so replayed orders keep their flags. Where an earlier order
    of a buyer arrives later, the order that was thought the first is written again.
    """
    prepare(spark)
    out = _out(spark, out, "order-info")
    r = Tables(spark, folder)
    run = Progress(spark, f"{out}/_progress").next_run()
    enriched = ords.enrich_orders(r.order_info, _provinces(r), dims.dim_user(r.user_info, as_of))
    state, daily = _buyer_state(spark, out), _order_table(spark, out, enriched.schema)
    is_first = F.col("if_first_order") == F.lit(ords.FIRST)
    fresh = settled(enriched)
    firsts = fresh.where(is_first).select("user_id", F.col("id").alias("first_order_id"), F.col("create_time").alias("first_order_time"))
    # A stopped attempt of this run may have stored its buyers already; only those of earlier runs count.
    known = state.read(state.versions().where(F.col("batch_id") < run)).select(F.col("user_id").alias("_buyer"), F.struct("first_order_time", "first_order_id").alias("_known"))
    met = settled(firsts.join(known, firsts["user_id"] == known["_buyer"]).select(
        "first_order_id", "_known", (F.col("_known") < F.struct("first_order_time", "first_order_id")).alias("_older")))
    # Orders of this run that aren't their buyer's first after all, and stored ones that no longer are.
    later = met.where("_older").select(F.col("first_order_id").alias("id"))
    replaced = met.where(~F.col("_older") & (F.col("_known.first_order_id") != F.col("first_order_id"))).select(F.col("_known.first_order_id").alias("id"))
    stored = daily.read(daily.versions().where(F.col("batch_id") < run))
    demoted = fresh.join(later, "id", "left_semi").unionByName(stored.select(*fresh.columns).join(replaced, "id", "left_semi"))
    rows = settled(fresh.join(later, "id", "left_anti").unionByName(demoted.withColumn("if_first_order", F.lit(ords.NOT_FIRST))))
    state.write_batch(firsts.withColumn("if_consumed", F.lit("1")), run)
    daily.write_batch(rows, run)
    topic.publish(topic.messages(rows, TOPIC_ORDER_INFO, F.col("id"), J.to_message(*rows.columns)), f"{out}/topics", run)
    Progress(spark, f"{out}/_progress").record(run, None)
    return daily.read().select(*enriched.columns)


def _buyer_state(spark: SparkSession, out: str) -> KeyedTable:
    schema = StructType.fromDDL("user_id long, first_order_id long, first_order_time timestamp, if_consumed string")
    return KeyedTable(spark, f"{out}/user_state", ["user_id"], ["first_order_time", "first_order_id"], lowest_wins=True, schema=schema)


def _order_table(spark: SparkSession, out: str, schema: StructType) -> KeyedTable:
    return KeyedTable(spark, f"{out}/orders", ["create_date", "id"], ["id"], partition="create_date", schema=schema)


def order_detail_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Enrich order lines with their SKU's product, brand and category; add
    them to a table keyed by line id; publish them keyed by order id.
    """
    prepare(spark)
    out = _out(spark, out, "order-detail")
    r = Tables(spark, folder)
    progress = Progress(spark, f"{out}/_progress")
    run = progress.next_run()
    enriched = settled(ords.enrich_lines(r.order_detail, _skus(r)))
    table = KeyedTable(spark, f"{out}/lines", ["id"], ["id"])
    table.write_batch(enriched, run)
    topic.publish(topic.messages(enriched, TOPIC_ORDER_DETAIL, F.col("order_id"), J.to_message(*enriched.columns)), f"{out}/topics", run)
    progress.record(run, None)
    return table.read().select(*enriched.columns)


def order_wide_job(
    spark: SparkSession,
    folder: str,
    out: str = None,
    as_of=defaults.AS_OF,
    jdbc_url: str = None,
    jdbc_table: str = "order_wide",
    enriched_orders: DataFrame = None,
    enriched_lines: DataFrame = None,
) -> DataFrame:
    """Bring the line-level wide fact up to date; publish what changed to the wide
    topic; append it to a database table when ``jdbc_url`` is given.

    Headers and lines are stored as they come. Only orders with a new header or line
    are allocated again. When the stored enriched headers and lines are given (as
    the daily run does), they are used instead of storing them once more.
    """
    prepare(spark)
    out = _out(spark, out, "order-wide")
    table, run, _, after = _updated_wide(spark, folder, out, as_of, enriched_orders, enriched_lines)
    if jdbc_url:
        jdbc.append_rows(after, jdbc_url, jdbc_table)
    Progress(spark, f"{out}/_progress").record(run, None)
    return table.read().select(*ords.WIDE_COLUMNS)


def wide_table(spark: SparkSession, out: str, schema: StructType = None) -> KeyedTable:
    """The wide fact under a job's folder: keyed by line, partitioned by day; the latest run counts."""
    return KeyedTable(spark, f"{out}/order_wide", ["dt", "order_detail_id"], ["run"], partition="dt", schema=schema)


def _updated_wide(spark: SparkSession, folder: str, out: str, as_of, orders: DataFrame = None, lines: DataFrame = None):
    """The wide table, the number of this run, and the rows of the orders it touched before and after it.

    The caller records the run once everything that follows from these rows is written. Until then the next
    attempt has the same number, replaces what this one wrote and starts from the same rows before it.
    """
    run, r = Progress(spark, f"{out}/_progress").next_run(), Tables(spark, folder)
    if orders is None or lines is None:
        orders, lines = order_info_job(spark, folder, f"{out}/headers", as_of), order_detail_job(spark, folder, f"{out}/details")
    touched = settled(r.order_info.select(F.col("id").alias("order_id")).union(r.order_detail.select("order_id")).distinct())
    # A new first order of a buyer changes the flag of the order that was thought the first.
    wide = ords.wide_from_enriched(
        orders.join(touched, orders["id"] == touched["order_id"], "left_semi"), lines.join(touched, "order_id", "left_semi"))
    after = settled(wide)
    table = wide_table(spark, out, after.withColumn("run", F.lit(run).cast("long")).schema)
    earlier = table.read(table.versions().where(F.col("batch_id") < run))
    before = settled(earlier.select(*after.columns).join(touched, "order_id", "left_semi"))
    flags = earlier.join(orders.select(F.col("id").alias("order_id"), F.col("if_first_order").alias("_flag")), "order_id").where("if_first_order != _flag")
    reflagged = flags.join(touched, "order_id", "left_anti").withColumn("if_first_order", F.col("_flag")).select(*after.columns)
    rows = settled(after.unionByName(reflagged))
    table.write_batch(rows.withColumn("run", F.lit(run).cast("long")), run)
    topic.publish(topic.messages(rows.select(*ords.WIDE_COLUMNS), TOPIC_ORDER_WIDE, F.lit(None), J.to_message(*ords.WIDE_COLUMNS)), f"{out}/topics", run)
    return table, run, before, after


def topic_sink(spark: SparkSession, folder: str, out: str = None, as_of=defaults.AS_OF) -> DataFrame:
    """Publish each enriched order header once to the order topic, keyed by order id, and read
    the messages back. Publishing the same batch again replaces it.
    """
    prepare(spark)
    out = _out(spark, out, "topic-sink")
    r = Tables(spark, folder)
    orders = ords.enrich_orders(r.order_info, _provinces(r), dims.dim_user(r.user_info, as_of))
    topic.publish(topic.messages(orders, TOPIC_ORDER_INFO, F.col("id"), J.to_message(*orders.columns)), f"{out}/topics", 0)
    return topic.read_topic(spark, f"{out}/topics", TOPIC_ORDER_INFO)


def brand_stat_job(spark: SparkSession, folder: str, out: str = None, as_of=defaults.AS_OF) -> DataFrame:
    """Brand revenue per 5-second window of the wide fact, committed run by run.

    A run commits what its orders add to each window, less what they had added
    before. The series read back sums the committed amounts per (stat_time,
    tm_id, tm_name).
    """
    prepare(spark)
    out = _out(spark, out, "brand-stat")
    _, run, before, after = _updated_wide(spark, folder, f"{out}/wide", as_of)
    series = CommittedSeries(spark, f"{out}/series")
    _commit_change(series, before, after, run)
    Progress(spark, f"{out}/wide/_progress").record(run, None)
    return brands.summed(series)


def log_wide_changes(spark: SparkSession, folder: str, out: str, as_of, last: bool = False) -> KeyedTable:
    """Bring the wide fact up to date and add to the log under ``out`` what changed in it; ``last`` ends the log."""
    _, run, before, after = _updated_wide(spark, folder, f"{out}/wide", as_of)
    rows = brands.changes(before, after)
    log = KeyedTable(spark, f"{out}/changes", ["order_detail_id"], ["run"])
    log.write_batch((brands.with_end(rows) if last else rows).withColumn("run", F.lit(run).cast("long")), run)
    Progress(spark, f"{out}/wide/_progress").record(run, None)
    return log


def _commit_change(series: CommittedSeries, before: DataFrame, after: DataFrame, run: int) -> None:
    taken = reports.brand_stat(before).withColumn("amount", (-F.col("amount")).cast(reports.SUM_TYPE))
    series.commit(reports.brand_stat(after).unionByName(taken), run, run)


# ---- the daily run ---------------------------------------------------------------


def warehouse_daily_run(spark: SparkSession, folder: str, out: str = None, day=defaults.REPORT_DAY, as_of=defaults.AS_OF) -> DataFrame:
    """Bring every warehouse table up to date for ``day`` in one run.

    Logs (routing, archive, DAU), change routing, the six dimensions, enriched
    orders and lines, the wide fact, the brand series, and the day's reports
    are written under ``out``. Each step is incremental where its input has a
    position, so running again for the next day only adds the new input.
    Returns one row per written table with its row count read back.
    """
    prepare(spark)
    out = _out(spark, out, "daily-run")
    counts = []

    def keep(name, df):
        counts.append((name, df.count()))

    collected = collect_logs(spark, folder, f"{out}/logs")
    keep("log_routes", collected)
    # DAU needs only start logs: decode the start-routed messages the collector stored.
    started = collected.filter(F.col("route") == F.lit(logs.ROUTE_START))
    starts = started.select("msg_offset", "msg_partition", "arrival_time", "value")
    keep("dau", dau_job(spark, folder, f"{out}/dau", messages=starts))
    keep("ods_changes", maxwell_route_job(spark, folder, f"{out}/changes"))
    keep("ods_batch_changes", canal_route_job(spark, folder, f"{out}/batch_changes"))
    keep("dim_province", dim_province_job(spark, folder, f"{out}/dim_province"))
    keep("dim_category", dim_category_job(spark, folder, f"{out}/dim_category"))
    keep("dim_trademark", dim_trademark_job(spark, folder, f"{out}/dim_trademark"))
    keep("dim_spu", dim_spu_job(spark, folder, f"{out}/dim_spu"))
    keep("dim_user", dim_user_job(spark, folder, f"{out}/dim_user", as_of))
    keep("dim_sku", dim_sku_job(spark, folder, f"{out}/dim_sku"))
    orders = order_info_job(spark, folder, f"{out}/orders", as_of)
    keep("orders", orders)
    lines = order_detail_job(spark, folder, f"{out}/lines")
    keep("lines", lines)
    table, run, before, after = _updated_wide(spark, folder, f"{out}/wide", as_of, orders, lines)
    wide = table.read().select(*ords.WIDE_COLUMNS)
    keep("order_wide", wide)
    series = CommittedSeries(spark, f"{out}/brand_series")
    _commit_change(series, before, after, run)
    Progress(spark, f"{out}/wide/_progress").record(run, None)
    keep("brand_series", brands.summed(series))
    dau_rows = dau_table(spark, f"{out}/dau").read()
    day_reports = {
        "gmv_by_hour": reports.gmv_by_hour(wide, day),
        "dau_by_hour": dau_rows.filter(F.col("dt") == F.to_date(F.lit(str(day)))).groupBy("hr").count(),
        "kpi_summary": reports.kpi_summary(
            dau_rows.filter(F.col("dt") == F.to_date(F.lit(str(day)))).agg(F.count(F.lit(1)).alias("dau")),
            reports.gmv_total(wide, day),
        ),
    }
    for name, df in day_reports.items():
        df.write.mode("overwrite").parquet(f"{out}/reports/{name}/dt={day}")
        keep(name, spark.read.parquet(f"{out}/reports/{name}/dt={day}"))
    return spark.createDataFrame(counts, "table string, rows long")
