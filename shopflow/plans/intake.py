"""Jobs that take in what arrived since their last run and add it to stored tables.

A run reads from its last recorded position and records the new one after all its writes. Each
write replaces what a stopped attempt of the same run left behind, so the next run completes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions import jsontext as J
from shopflow.functions.labels import age_group, age_years, gender_label
from shopflow.functions.timeparts import epoch_ms_date, utc_date
from shopflow.operators import behaviour, changes, dimensions as dims, logs, orders as ords
from shopflow.session import fresh_path, prepare, settled
from shopflow.sources import topic
from shopflow.sources.commit import Progress
from shopflow.sources.keyed import KeyedTable
from shopflow.sources.tables import Tables
from shopflow.sources.together import TablesTogether

TOPIC_ORDER_INTAKE = "DWD_ORDER_INTAKE"

#: Each dimension's key.
DIMENSION_KEYS = {table: next(iter(fields)) for table, fields in changes.DIMENSION_FIELDS.items()}
CHANGED = ("source string, id bigint, seq bigint, name string, area_code string, iso_code string, iso_3166_2 string, category2_id bigint, user_level string, "
           "birthday date, gender string, spu_id bigint, price decimal(16,2), tm_id bigint, category3_id bigint, create_time timestamp")

EVENTS = "msg_offset long, kind string, pos int, mid string, ts long, page_id string, item string, error_code long"


def event_tables(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Split new app messages into tables of starts, page views, displayed items and errors; return all stored rows.

    Each table is laid out by UTC day. Unreadable messages go to ``rejects``. All five count from one commit on.
    """
    prepare(spark)
    tables = TablesTogether(spark, out or fresh_path(spark, "event-tables"))
    log = Tables(spark, folder).app_log
    fresh = settled(behaviour.decoded_events(log if tables.position is None else log.where(F.col("msg_offset") > tables.position)))
    tables.write("rejects", logs.rejects(fresh))
    events = fresh.where(F.col("reject_reason").isNull()).select("msg_offset", "mid", "ts", epoch_ms_date(F.col("ts")).alias("dt"), F.inline("events"))
    for kind, columns in behaviour.EVENT_KINDS.items():
        tables.write(kind, events.where(F.col("kind") == kind).select("msg_offset", "pos", "mid", "ts", "dt", *columns), ("dt",))
    top = fresh.agg(F.max("msg_offset")).first()[0]
    if top is not None:
        tables.commit(top)
    schema = StructType.fromDDL(EVENTS)

    def stored(kind: str, columns: tuple) -> DataFrame:
        kept = StructType([c for c in schema if c.name in ("msg_offset", "pos", "mid", "ts", *columns)])
        rows = tables.read(kind, ["msg_offset", "pos"], kept)
        return rows.select(*[(F.lit(kind) if c.name == "kind" else F.col(c.name) if c.name in kept.names else F.lit(None).cast(c.dataType)).alias(c.name) for c in schema])

    return reduce(DataFrame.unionByName, [stored(kind, columns) for kind, columns in behaviour.EVENT_KINDS.items()])


def change_dimensions_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Bring the six dimension tables up to date from the change feed and read them back as one table.

    A change replaces the whole stored row of its id, so a missing field becomes null. Changes
    without a usable id go to the table ``rejects``.
    """
    prepare(spark)
    out = out.rstrip("/") if out else fresh_path(spark, "change-dimensions")
    progress = Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    feed = Tables(spark, folder).binlog
    fresh = settled(changes.decode_dimension_changes(feed if last is None else feed.where(F.col("seq") > last)))
    usable = F.coalesce(*[F.col(f"{table}.{key}") for table, key in DIMENSION_KEYS.items()]).isNotNull()
    KeyedTable(spark, f"{out}/rejects", ["seq"], "seq").write_batch(fresh.where(~usable).select("seq", "source", "data"), run)
    stored = {}
    for table, key in DIMENSION_KEYS.items():
        rows = fresh.where(F.col("source") == table).select("seq", f"{table}.*").where(F.col(key).isNotNull())
        stored[table] = KeyedTable(spark, f"{out}/{table}", [key], "seq")
        stored[table].write_batch(rows, run)
    top = fresh.agg(F.max("seq")).first()[0]
    progress.record(run, last if top is None else top)
    return reduce(DataFrame.unionByName, [_in_common(table, kept.read()) for table, kept in stored.items()])


def _in_common(source: str, rows: DataFrame) -> DataFrame:
    """A dimension's rows with the columns that all six share; fields that it lacks are null."""
    fields = changes.DIMENSION_FIELDS[source]
    names = {"source": F.lit(source), "id": F.col(DIMENSION_KEYS[source]), "seq": F.col("seq"),
             "name": next((F.col(f) for f in fields if f in ("name", "tm_name", "spu_name", "sku_name")), F.lit(None))}
    others = {f for f in fields if f != DIMENSION_KEYS[source]}
    return rows.select(*[names.get(c.name, F.col(c.name) if c.name in others else F.lit(None)).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(CHANGED)])


def dimension_history_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Keep every version of the six dimensions with its period of validity; return all periods.

    New versions may end earlier ones, so the history of each id that has any is written again.
    """
    prepare(spark)
    out = out.rstrip("/") if out else fresh_path(spark, "dimension-history")
    found = []
    for table, key in DIMENSION_KEYS.items():
        progress = Progress(spark, f"{out}/{table}/_progress")
        last, run = progress.last(), progress.next_run()
        log = getattr(Tables(spark, folder), table)
        versions = KeyedTable(spark, f"{out}/{table}/versions", ["seq"], "seq", schema=log.schema)
        fresh = settled(log if last is None else log.where(F.col("seq") > last))
        versions.write_batch(fresh, run)
        dated = dims.periods(versions.read().join(fresh.select(key).distinct(), key, "left_semi"), key).withColumn("run", F.lit(run).cast("long"))
        # A period that new versions leave without any time is overwritten by the latest history of its id.
        history = KeyedTable(spark, f"{out}/{table}/history", [key], "run")
        history.write_batch(dated.groupBy(key, "run").agg(F.collect_list(F.struct(*[c for c in dated.columns if c not in (key, "run")])).alias("periods")), run)
        top = fresh.agg(F.max("seq")).first()[0]
        progress.record(run, last if top is None else top)
        found.append(history.read().select(F.lit(table).alias("source"), F.col(key).alias("id"), F.explode("periods").alias("p"))
                     .select("source", "id", "p.seq", "p.valid_from", "p.valid_to"))
    return reduce(DataFrame.unionByName, found)


def order_intake_job(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """Add the orders that arrived since the last run, day by day of arrival, and read all stored orders back.

    A buyer's first order is the earliest one of the first day on which any of theirs arrived. Province and
    buyer attributes are those in effect when the day of arrival ends. The latest day is taken in again each
    time, as more orders may have arrived on it; that changes nothing if none have.
    """
    prepare(spark)
    out = out.rstrip("/") if out else fresh_path(spark, "order-intake")
    r, progress = Tables(spark, folder), Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    since = F.date_from_unix_date(F.lit(last))
    arrived = r.order_info.groupBy("id", "user_id", "province_id", "create_time").agg(F.min("arrival_time").alias("arrival_time"))
    orders = arrived.withColumn("intake_date", utc_date(F.col("arrival_time"))).drop("arrival_time")
    orders = settled(orders if last is None else orders.where(F.col("intake_date") >= since))

    buyers = KeyedTable(spark, f"{out}/buyers", ["user_id"], ["intake_date", "create_time", "id"], lowest_wins=True,
                        schema=StructType.fromDDL("user_id long, intake_date date, create_time timestamp, id long"))
    firsts = orders.groupBy("user_id").agg(F.min(F.struct("intake_date", "create_time", "id")).alias("first")).select("user_id", "first.*")
    if last is not None:
        firsts = firsts.join(buyers.read().where(F.col("intake_date") < since), "user_id", "left_anti")
    firsts = settled(firsts)
    first = firsts.select(F.col("id").alias("_first"))
    flagged = orders.join(first, orders["id"] == first["_first"], "left").withColumn(
        "if_first_order", F.when(F.col("_first").isNotNull(), F.lit(ords.FIRST)).otherwise(F.lit(ords.NOT_FIRST)))

    ends = F.to_timestamp(F.date_add("intake_date", 1))
    provinces = dims.periods(r.base_province, "id").select(F.col("id").alias("_province"), F.col("name").alias("province_name"), "valid_from", "valid_to")
    placed = flagged.join(provinces, (F.col("province_id") == F.col("_province")) & dims.in_effect(provinces, ends), "left").drop("valid_from", "valid_to")
    users = dims.periods(r.user_info, "id").select(F.col("id").alias("_user"), "birthday", "gender", "valid_from", "valid_to")
    known_user = F.col("_user").isNotNull()
    rows = settled(placed.join(users, (F.col("user_id") == F.col("_user")) & dims.in_effect(users, ends), "left").select(
        "id", "user_id", "create_time", "intake_date", "if_first_order", "province_name",
        age_group(age_years(F.col("birthday"), F.col("intake_date"))).alias("user_age_group"),
        F.when(known_user, gender_label(F.col("gender"))).alias("user_gender")))

    table = KeyedTable(spark, f"{out}/orders", ["id"], "id", partition="intake_date", schema=rows.schema)
    table.write_batch(rows, run)
    topic.publish(topic.messages(rows, TOPIC_ORDER_INTAKE, F.col("id"), J.to_message(*rows.columns)), f"{out}/topics", run)
    buyers.write_batch(firsts.select("user_id", "intake_date", "create_time", "id"), run)
    top = rows.agg(F.max(F.unix_date("intake_date"))).first()[0]
    progress.record(run, last if top is None else top)
    return table.read().select(*rows.columns)
