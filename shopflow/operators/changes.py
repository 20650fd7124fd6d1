"""Database change envelopes: filtering, routing and decoding.

Two envelope formats arrive. A single-row envelope (``binlog``) carries one
changed row as JSON text in ``data``; a batch envelope (``canal_batch``)
carries an array of row objects. Routed rows go to the topic ``ODS_<TABLE>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsontext as J
from shopflow.functions.timeparts import parse_utc_time

# Tables whose changes the warehouse listens to; order headers only as inserts.
LISTENED_TABLES = (
    "order_info",
    "order_detail",
    "base_province",
    "user_info",
    "base_category3",
    "base_trademark",
    "spu_info",
    "sku_info",
)
INSERT_ONLY_TABLE = "order_info"

# Reasons for dropping a single-row change, checked in this order.
REASON_EMPTY = "empty"
REASON_DELETE = "delete"
REASON_NOT_INSERT = "not_insert"
REASON_UNLISTED = "unlisted"

TOPIC_PREFIX = "ODS_"


def route_name(table, prefix: str = TOPIC_PREFIX):
    """Topic of a source table: the prefix followed by the upper-cased table name."""
    return F.concat(F.lit(prefix), F.upper(table))


def _non_empty_object(data) -> "F.Column":
    parsed = J.parse(data)
    keys = F.try_variant_get(parsed, "$", "map<string,variant>")
    return J.is_object_text(data, parsed) & F.coalesce(F.size(keys) > 0, F.lit(False))


def drop_reason(envelopes: DataFrame):
    """Why a single-row change is dropped, or null when it is kept."""
    typ = F.col("type")
    is_delete = F.coalesce(typ == F.lit("delete"), F.lit(False))
    is_insert = F.coalesce(typ == F.lit("insert"), F.lit(False))
    return (
        F.when(~_non_empty_object(F.col("data")), F.lit(REASON_EMPTY))
        .when(is_delete, F.lit(REASON_DELETE))
        .when((F.col("table") == F.lit(INSERT_ONLY_TABLE)) & ~is_insert, F.lit(REASON_NOT_INSERT))
        .when(~F.col("table").isin(*LISTENED_TABLES), F.lit(REASON_UNLISTED))
    )


def distinct_changes(binlog: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered envelopes are identical and combined map-side first."""
    return binlog.dropDuplicates(["seq"])


def maxwell_filter(binlog: DataFrame) -> DataFrame:
    """seq, kept and the drop reason of every distinct single-row change.

    Copies decide alike, so they are removed after the decision and only the
    small decision rows are shuffled.
    """
    reason = drop_reason(binlog)
    return binlog.select("seq", reason.isNull().alias("kept"), reason.alias("reason")).distinct()


def maxwell_route(binlog: DataFrame) -> DataFrame:
    """Kept single-row changes as messages: seq, topic ``ODS_<TABLE>``, value = the row object.

    The filter runs before copies are removed, so dropped changes never
    reach the shuffle.
    """
    kept = binlog.filter(drop_reason(binlog).isNull())
    return kept.select("seq", route_name(F.col("table")).alias("topic"), F.col("data").alias("value")).distinct()


def canal_route(canal_batch: DataFrame) -> DataFrame:
    """One message per element of each batch envelope, with no filter on table or type."""
    exploded = canal_batch.select(
        "batch_id", "table", "type", F.posexplode(F.col("data")).alias("pos", "value")
    )
    return exploded.select(
        "batch_id", F.col("pos").cast("int").alias("pos"), route_name(F.col("table")).alias("topic"), "value"
    )


ORDER_HEADER_FIELDS_WHOLE = ("id", "province_id", "user_id")
ORDER_HEADER_FIELDS_MONEY = ("final_total_amount", "benefit_reduce_amount", "original_total_amount", "feight_fee")
ORDER_HEADER_FIELDS_TIME = ("expire_time", "create_time", "operate_time")


def decode_order_inserts(binlog: DataFrame) -> DataFrame:
    """Order-header inserts decoded into typed columns, tolerating quoted numbers.

    Whole numbers accept a JSON integer or a digit string; amounts a number or
    numeric string, rounded half up to cents; times 'yyyy-MM-dd HH:mm:ss' in
    UTC. A value that does not convert is null. Adds ``reject`` (true when the
    id is unusable) so the caller can quarantine those rows.
    """
    inserts = binlog.filter(
        (F.col("table") == F.lit(INSERT_ONLY_TABLE))
        & F.coalesce(F.col("type") == F.lit("insert"), F.lit(False))
        & _non_empty_object(F.col("data"))
    )
    pv = J.parse(F.col("data"))
    cols = [F.col("seq")]
    cols += [J.whole_number(J.field(pv, f"$.{name}")).alias(name) for name in ORDER_HEADER_FIELDS_WHOLE]
    cols.append(J.value_text(J.field(pv, "$.order_status")).alias("order_status"))
    cols += [J.decimal_amount(J.field(pv, f"$.{name}")).alias(name) for name in ORDER_HEADER_FIELDS_MONEY]
    cols += [parse_utc_time(J.value_text(J.field(pv, f"$.{name}"))).alias(name) for name in ORDER_HEADER_FIELDS_TIME]
    decoded = inserts.select(*cols, "data").distinct()
    return decoded.withColumn("reject", F.col("id").isNull())


ORDER_HEADER_COLUMNS = (
    "seq",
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


def decoded_order_headers(binlog: DataFrame) -> DataFrame:
    """Decoded order-header inserts with a usable id."""
    return decode_order_inserts(binlog).filter(~F.col("reject")).select(*ORDER_HEADER_COLUMNS).distinct()


ORDER_LINE_COLUMNS = ("seq", "id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time")


def decode_order_lines(binlog: DataFrame) -> DataFrame:
    """Kept changes of order lines as typed columns, with ``data`` and ``reject`` (no usable id).

    Values convert as those of order headers do; several changes of one line stay several rows.
    """
    kept = binlog.filter((F.col("table") == F.lit("order_detail")) & drop_reason(binlog).isNull())
    pv = J.parse(F.col("data"))
    by_name = {name: J.whole_number(J.field(pv, f"$.{name}")) for name in ("id", "order_id", "sku_id", "sku_num")}
    by_name["order_price"] = J.decimal_amount(J.field(pv, "$.order_price"))
    by_name["sku_name"] = J.value_text(J.field(pv, "$.sku_name"))
    by_name["create_time"] = parse_utc_time(J.value_text(J.field(pv, "$.create_time")))
    decoded = kept.select("seq", *[by_name[name].alias(name) for name in ORDER_LINE_COLUMNS[1:]], "data").distinct()
    return decoded.withColumn("reject", F.col("id").isNull())


#: How each dimension's changes are read: its key, then its other fields, by kind of value.
DIMENSION_FIELDS = {
    "base_province": {"id": "whole", "name": "text", "area_code": "text", "iso_code": "text", "iso_3166_2": "text"},
    "base_category3": {"id": "whole", "name": "text", "category2_id": "whole"},
    "base_trademark": {"tm_id": "whole", "tm_name": "text"},
    "spu_info": {"id": "whole", "spu_name": "text"},
    "sku_info": {"id": "whole", "spu_id": "whole", "price": "money", "sku_name": "text", "tm_id": "whole", "category3_id": "whole", "create_time": "time"},
    "user_info": {"id": "whole", "user_level": "text", "birthday": "date", "gender": "text"},
}
_READERS = {
    "whole": J.whole_number,
    "text": J.value_text,
    "money": J.decimal_amount,
    "time": lambda value: parse_utc_time(J.value_text(value)),
    "date": lambda value: F.when(J.value_text(value).rlike(r"^\d{4}-\d{2}-\d{2}$"), J.value_text(value).try_cast("date")),
}


def decode_dimension_changes(binlog: DataFrame) -> DataFrame:
    """Kept changes of the six dimensions: ``seq``, ``source`` (table), ``data`` and a typed struct for each table.

    Only the struct of a change's own table is filled. Values convert as those of order headers do. Each message is
    parsed once, and copies are removed after that.
    """
    kept = binlog.where(F.col("table").isin(*DIMENSION_FIELDS) & drop_reason(binlog).isNull())
    parsed = kept.select("seq", F.col("table").alias("source"), "data", J.parse(F.col("data")).alias("_row"))
    read = lambda field, kind: _READERS[kind](J.field(F.col("_row"), f"$.{field}")).alias(field)
    rows = [F.when(F.col("source") == table, F.struct(*[read(*f) for f in fields.items()])).alias(table) for table, fields in DIMENSION_FIELDS.items()]
    return parsed.select("seq", "source", "data", *rows).dropDuplicates(["seq"])
