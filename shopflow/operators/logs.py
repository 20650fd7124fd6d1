"""App log messages: decoding, routing, time parts and daily active devices.

A message is a JSON object with ``common`` (device fields as strings), ``ts``
(epoch milliseconds, sometimes quoted) and either ``start`` (an app start)
or ``page`` (another event). Messages can be redelivered with the same
``msg_offset``; copies are identical.

The log is parsed once into VARIANT, and everything else is column
arithmetic, so decoding stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsontext as J
from shopflow.functions.timeparts import LAST_MS, epoch_ms_date, epoch_ms_hour, utc_date

# Reject reasons of a log message, checked in this order.
NOT_JSON = "not_json"
NO_MID = "no_mid"
BAD_TS = "bad_ts"

# Routes of a message.
ROUTE_START = "start"
ROUTE_EVENT = "event"
ROUTE_REJECT = "reject"

COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc")
DAU_COLUMNS = ("mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts")

# Minute part of a DAU row: always '00' (rows are kept per hour).
DAU_MINUTE = "00"


def _log_time(parsed: Column) -> Column:
    """The log's time in epoch milliseconds; null when it is unreadable or beyond the calendar."""
    ts = J.whole_number(J.field(parsed, "$.ts"))
    return F.when(ts.between(-LAST_MS, LAST_MS), ts)


def decode(app_log: DataFrame, attributes=COMMON_FIELDS[1:], more=None) -> DataFrame:
    """Decode each message by the log's declared layout.

    Adds ``mid`` and the named ``attributes`` of the device (``uid, ar, ch, vc``
    by default; text, null when absent), ``ts`` (epoch ms),
    ``has_start`` and ``reject_reason`` ('not_json', 'no_mid', 'bad_ts' or
    null). Rejected messages have null fields. Redelivered copies are kept;
    see :func:`distinct_messages`. ``more`` maps the names of further columns to
    functions that take them from the parsed message.

    The message is parsed once, in a projection below an ``inline`` that
    unpacks the decoded fields: filters on those fields then stay above the
    parse instead of being pushed below it and parsing the message again.
    """
    parsed = app_log.select(*app_log.columns, J.parse(F.col("value")).alias("_v"))
    pv = F.col("_v")
    fields = [J.is_object_text(F.col("value"), pv).alias("_is_obj")]
    fields.append(J.string_field(J.field(pv, "$.common.mid")).alias("_mid"))
    fields.append(_log_time(pv).alias("_ts"))
    fields += [J.text_at(pv, f"$.common.{name}").alias(f"_{name}") for name in attributes]
    fields.append(J.is_present(J.field(pv, "$.start")).alias("_start"))
    more = more or {}
    fields += [take(pv).alias(f"_{name}") for name, take in more.items()]
    unpacked = parsed.select(*app_log.columns, F.inline(F.array(F.struct(*fields))))
    reason = (
        F.when(~F.col("_is_obj"), F.lit(NOT_JSON))
        .when(F.col("_mid").isNull(), F.lit(NO_MID))
        .when(F.col("_ts").isNull(), F.lit(BAD_TS))
    )
    ok = reason.isNull()
    return unpacked.select(
        *app_log.columns,
        *[F.when(ok, F.col(f"_{name}")).alias(name) for name in ("mid", *attributes)],
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_start")).alias("has_start"),
        *[F.when(ok, F.col(f"_{name}")).alias(name) for name in more],
        reason.alias("reject_reason"),
    )


def distinct_messages(app_log: DataFrame) -> DataFrame:
    """One row per ``msg_offset``; redelivered copies are identical and combined map-side first."""
    return app_log.dropDuplicates(["msg_offset"])


def decode_messages(app_log: DataFrame) -> DataFrame:
    """Decoded messages, one per offset: msg_offset, mid, uid, ar, ch, vc, ts, has_start, reject_reason.

    Copies of a message decode to identical rows, so they are removed after
    decoding: the shuffle carries the few decoded fields, not the raw text,
    and copies within a task are combined before it.
    """
    return decode(app_log).select("msg_offset", *COMMON_FIELDS, "ts", "has_start", "reject_reason").distinct()


def rejects(decoded: DataFrame) -> DataFrame:
    """Unreadable messages with their raw value and reason, for the rejects table."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "msg_partition", "arrival_time", "value", "reject_reason"
    )


def quarantined(routed_log: DataFrame) -> DataFrame:
    """The routed messages that aren't JSON objects, as they arrived."""
    return routed_log.where(F.col("route") == F.lit(ROUTE_REJECT)).select("msg_offset", "msg_partition", "arrival_time", "value")


def route(app_log: DataFrame) -> DataFrame:
    """Route of each message: 'start' when a top-level ``start`` is present and
    not null ({} and '' count), 'event' for other JSON objects, 'reject' for the rest.
    """
    pv = J.parse(F.col("value"))
    is_obj = J.is_object_text(F.col("value"), pv)
    return (
        F.when(~is_obj, F.lit(ROUTE_REJECT))
        .when(J.is_present(J.field(pv, "$.start")), F.lit(ROUTE_START))
        .otherwise(F.lit(ROUTE_EVENT))
    )


def routes(app_log: DataFrame) -> DataFrame:
    """msg_offset, route and UTC arrival day of every distinct message (deduplicated after routing)."""
    return app_log.select(
        "msg_offset", route(app_log).alias("route"), utc_date(F.col("arrival_time")).alias("archive_dt")
    ).distinct()


def routed(app_log: DataFrame) -> DataFrame:
    """Each distinct message with its route and the UTC day of arrival (``archive_dt``)."""
    return distinct_messages(app_log).select(
        "msg_offset",
        "msg_partition",
        "arrival_time",
        "value",
        route(app_log).alias("route"),
        utc_date(F.col("arrival_time")).alias("archive_dt"),
    )


def time_parts(app_log: DataFrame) -> DataFrame:
    """msg_offset, ts, and UTC ``dt`` and two-digit ``hr`` of each message with a readable ts."""
    parsed = app_log.select("msg_offset", "value", J.parse(F.col("value")).alias("_v"))
    pv = F.col("_v")
    ts = F.when(J.is_object_text(F.col("value"), pv), _log_time(pv))
    msgs = parsed.select("msg_offset", F.inline(F.array(F.struct(ts.alias("ts")))))
    readable = msgs.filter(F.col("ts").isNotNull()).distinct()
    return readable.select("msg_offset", "ts", epoch_ms_date(F.col("ts")).alias("dt"), epoch_ms_hour(F.col("ts")).alias("hr"))


def start_logs(app_log: DataFrame, attributes=COMMON_FIELDS[1:]) -> DataFrame:
    """Valid start logs as DAU-shaped rows plus ``msg_offset``.

    Counts of devices pass no ``attributes``, so none is taken from the log.
    Copies of a message are not removed here: every consumer picks a
    minimum or maximum by offset, which copies cannot change.
    """
    decoded = decode(app_log, attributes).filter(F.col("reject_reason").isNull() & F.col("has_start"))
    return decoded.select(
        "msg_offset",
        "mid",
        *attributes,
        epoch_ms_date(F.col("ts")).alias("dt"),
        epoch_ms_hour(F.col("ts")).alias("hr"),
        F.lit(DAU_MINUTE).alias("mi"),
        "ts",
    )


def pick_per_device_day(starts: DataFrame, order_cols, use_max: bool = False, keep_offset: bool = False) -> DataFrame:
    """One start log per (dt, mid): the smallest (or largest) by ``order_cols``.

    A single aggregation keyed on (dt, mid), combined map-side, so a device
    sending a large share of all logs costs one row per task before the shuffle.
    """
    values = ["uid", "ar", "ch", "vc", "hr", "mi", "ts", "msg_offset"]
    key = F.struct(*[F.col(c) for c in order_cols])
    row = F.struct(*[F.col(c) for c in values])
    pick = (F.max_by if use_max else F.min_by)(row, key).alias("_row")
    picked = starts.groupBy("dt", "mid").agg(pick)
    out = [F.col("mid"), *[F.col(f"_row.{c}").alias(c) for c in ("uid", "ar", "ch", "vc")], F.col("dt")]
    out += [F.col(f"_row.{c}").alias(c) for c in ("hr", "mi", "ts")]
    if keep_offset:
        out.append(F.col("_row.msg_offset").alias("msg_offset"))
    return picked.select(*out)


def daily_active(app_log: DataFrame) -> DataFrame:
    """One row per (dt, mid): the device's earliest start log of the UTC day (ties by offset)."""
    return pick_per_device_day(start_logs(app_log), ("ts", "msg_offset"), use_max=False)


def latest_start_per_day(app_log: DataFrame) -> DataFrame:
    """One row per (dt, mid): the start log with the largest offset (a keyed daily overwrite)."""
    return pick_per_device_day(start_logs(app_log), ("msg_offset",), use_max=True)


def new_devices(app_log: DataFrame) -> DataFrame:
    """Per UTC day, the number of devices whose first start log falls on it."""
    first_day = start_logs(app_log, ()).groupBy("mid").agg(F.min("dt").alias("dt"))
    return first_day.groupBy("dt").agg(F.count(F.lit(1)).alias("new_devices"))


def dau_total(app_log: DataFrame, day) -> DataFrame:
    """One row: ``day`` and its number of distinct active devices (0 when none)."""
    d = F.to_date(F.lit(str(day)))
    starts = start_logs(app_log, ()).filter(F.col("dt") == d)
    return starts.agg(F.count_distinct("mid").alias("dau")).select(d.alias("dt"), "dau")


def dau_by_hour(app_log: DataFrame, day) -> DataFrame:
    """Active devices of ``day`` by the hour of each device's first start log."""
    d = F.to_date(F.lit(str(day)))
    starts = start_logs(app_log, ()).filter(F.col("dt") == d)
    firsts = starts.groupBy("mid").agg(F.min(F.struct("ts", "msg_offset", "hr")).alias("_first")).select("_first.hr")
    return firsts.groupBy("hr").agg(F.count(F.lit(1)).alias("dau"))


# Sketch size for approximate device counts: 2^12 buckets, about 1.6% error.
SKETCH_LG_K = 12


def daily_device_sketches(app_log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC day, a mergeable HyperLogLog sketch of the active device ids.

    Sketches of days (or of partial inputs) can be stored and unioned later
    with ``hll_union_agg`` without re-reading the logs.
    """
    return start_logs(app_log, ()).groupBy("dt").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def dau_approx(app_log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct active devices per UTC day from the day sketches."""
    return daily_device_sketches(app_log, lg_k).select("dt", F.hll_sketch_estimate("sketch").cast("double").alias("dau_est"))
