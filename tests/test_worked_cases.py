"""Worked cases on small rows built here, covering branches the stored tables rarely reach."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.functions.labels import AGE_21_TO_30, AGE_OVER_30, AGE_UNDER_20, GENDER_FEMALE, GENDER_MALE
from shopflow.operators import changes, dimensions as dims, logs, orders as ords, reports

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)

# (line origins, list total, amount paid, expected amounts, expected under the legacy closing rule)
ALLOCATION_CASES = [
    ([10, 10, 10], 30, 30, ["10.00", "10.00", "10.00"], ["10.00", "10.00", "10.00"]),
    ([10, 10, 10], 30, 25, ["8.33", "8.33", "8.34"], ["8.33", "8.33", "8.33"]),
    ([10, 10, 10], 30, 20, ["6.67", "6.67", "6.66"], ["6.67", "13.33", "6.67"]),
    ([10, 10, 10], 30, 35, ["11.67", "11.67", "11.66"], ["11.67", "11.67", "11.67"]),
    ([10, 10, 10, 0], 30, 25, ["8.33", "8.33", "8.34", "0.00"], ["8.33", "8.33", "8.33", "0.00"]),
    ([10, 10], 30, 25, ["8.33", "8.33"], ["8.33", "8.33"]),
    ([10], 10, 8, ["8.00"], ["8.00"]),
    ([0, 0], 0, 5, ["5.00", "0.00"], ["0.00", "0.00"]),
]


def _orders_and_lines(spark):
    heads, lines = [], []
    for n, (origins, total, paid, _, _) in enumerate(ALLOCATION_CASES):
        oid = 100 + n
        row = (oid, 1, "1001", n, Decimal(paid), Decimal(total), T0, T0)
        heads.append(row)
        heads.append(row)  # a redelivered copy
        for i, origin in enumerate(origins):
            lines.append((oid * 10 + i, oid, 7, Decimal(origin), 1, "sku", T0, T0))
    head_df = spark.createDataFrame(
        heads,
        "id long, province_id long, order_status string, user_id long, final_total_amount decimal(16,2), "
        "original_total_amount decimal(16,2), create_time timestamp, arrival_time timestamp",
    )
    line_df = spark.createDataFrame(
        lines,
        "id long, order_id long, sku_id long, order_price decimal(16,2), sku_num long, sku_name string, "
        "create_time timestamp, arrival_time timestamp",
    )
    return head_df, line_df


@pytest.mark.parametrize("rule,column", [(ords.CLOSE_ON_LIST_TOTAL, 3), (ords.CLOSE_ON_PAID_TOTAL, 4)])
def test_allocation_cases(spark, rule, column):
    heads, lines = _orders_and_lines(spark)
    got = {r["order_detail_id"]: str(r["final_detail_amount"]) for r in ords.allocated_lines(heads, lines, rule).collect()}
    for n, case in enumerate(ALLOCATION_CASES):
        oid = 100 + n
        assert [got[oid * 10 + i] for i in range(len(case[0]))] == case[column], (case, rule)


def test_allocation_is_exact_half_up(spark):
    # 1.005 must round up to 1.01: origin 1.005 is reached as 201 * 0.5 / 100 of a 1.00 total
    heads = spark.createDataFrame(
        [(1, 1, "1001", 1, Decimal("2.01"), Decimal("4.00"), T0, T0)],
        "id long, province_id long, order_status string, user_id long, final_total_amount decimal(16,2), "
        "original_total_amount decimal(16,2), create_time timestamp, arrival_time timestamp",
    )
    lines = spark.createDataFrame(
        [(1, 1, 7, Decimal("2.00"), 1, "a", T0, T0), (2, 1, 7, Decimal("1.00"), 1, "b", T0, T0)],
        "id long, order_id long, sku_id long, order_price decimal(16,2), sku_num long, sku_name string, "
        "create_time timestamp, arrival_time timestamp",
    )
    got = sorted((r[0], str(r[2])) for r in ords.allocated_lines(heads, lines).collect())
    # shares: 2.00*2.01/4 = 1.005 -> 1.01 ; 1.00*2.01/4 = 0.5025 -> 0.50 ; no line closes (list value 3.00 < 4.00)
    assert got == [(1, "1.01"), (2, "0.50")]


def test_first_order_ties_take_the_lower_id(spark):
    rows = [
        (11, 1, dt.datetime(2024, 1, 1, 10, 0, 5)),
        (12, 1, dt.datetime(2024, 1, 1, 10, 0, 1)),
        (21, 2, dt.datetime(2024, 1, 1, 10, 0, 2)),
        (22, 2, dt.datetime(2024, 1, 1, 10, 0, 2)),
        (22, 2, dt.datetime(2024, 1, 1, 10, 0, 2)),
    ]
    df = spark.createDataFrame(rows, "id long, user_id long, create_time timestamp")
    flags = {r["id"]: r["if_first_order"] for r in ords.first_order_flag(df).collect()}
    assert flags == {11: "0", 12: "1", 21: "1", 22: "0"}
    state = {r["user_id"]: r["first_order_id"] for r in ords.user_state(df).collect()}
    assert state == {1: 12, 2: 21}


def test_user_attributes_as_of(spark):
    rows = [
        (1, "1", dt.date(2000, 6, 7), "M"),
        (2, "1", dt.date(2000, 6, 6), "F"),
        (3, "1", dt.date(1989, 6, 10), None),
        (4, "1", dt.date(1989, 6, 9), "m"),
        (5, "1", None, " M"),
        (6, "1", dt.date(2021, 1, 1), "U"),
    ]
    users = spark.createDataFrame(rows, "id long, user_level string, birthday date, gender string")
    got = {r["id"]: (r["age_group"], r["gender_name"]) for r in dims.user_attributes(users, "2020-06-01").collect()}
    assert got == {
        1: (AGE_UNDER_20, GENDER_MALE),
        2: (AGE_21_TO_30, GENDER_FEMALE),
        3: (AGE_21_TO_30, GENDER_FEMALE),
        4: (AGE_OVER_30, GENDER_FEMALE),
        5: (None, GENDER_FEMALE),
        6: (AGE_UNDER_20, GENDER_FEMALE),
    }


def _log(spark, values):
    rows = [(i + 1, 0, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, arrival_time timestamp, value string")


def test_log_routing_and_daily_active(spark):
    def msg(mid, ts, start="{}"):
        body = {"common": {"mid": mid, "uid": "1", "ar": "3", "ch": "web", "vc": "v1"}, "ts": ts}
        text = json.dumps(body)
        return text[:-1] + f', "start": {start}}}' if start is not None else text

    day1 = 1704070800000  # 2024-01-01 01:00 UTC
    values = [
        msg("a", day1),
        msg("a", day1 + 22 * 3600_000),
        msg("a", day1 + 23 * 3600_000 + 600_000),
        msg("b", day1 + 22 * 3600_000 + 59 * 60_000, '""'),
        msg("c", day1 + 32 * 3600_000, None),
        msg("d", day1, "null"),
        # the next three lines are made up for the test: a truncated line, a health check line, a quoted time
        '{"common":{"mid":"e"},"start":{},"ts":17040',
        "GET /healthz 200",
        '{"common":{"mid":" a"},"start":{},"ts":"1704070800000"}',
        '{"common":{"mid":5},"start":{},"ts":1704070800000}',
    ]
    log = _log(spark, values)
    routes = [r["route"] for r in logs.routed(log).orderBy("msg_offset").collect()]
    assert routes == ["start", "start", "start", "start", "event", "event", "reject", "reject", "start", "start"]
    reasons = [r["reject_reason"] for r in logs.decode_messages(log).orderBy("msg_offset").collect()]
    assert reasons == [None] * 6 + ["not_json", "not_json", None, "no_mid"]
    dau = {(r["dt"], r["mid"]): r["hr"] for r in logs.daily_active(log).collect()}
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert dau == {(d1, "a"): "01", (d1, "b"): "23", (d1, " a"): "01", (d2, "a"): "00"}
    hours = {r["hr"]: r["dau"] for r in logs.dau_by_hour(log, "2024-01-01").collect()}
    assert hours == {"01": 2, "23": 1}
    assert logs.dau_total(log, "2024-01-03").collect()[0]["dau"] == 0


def test_change_routing_cases(spark):
    rows = [
        (1, "order_info", "insert", '{"id":1}'),
        (2, "order_info", "update", '{"id":1}'),
        (3, "order_info", None, '{"id":1}'),
        (4, "order_detail", "update", '{"id":2}'),
        (5, "user_info", None, '{"id":3}'),
        (6, "sku_info", "delete", '{"id":4}'),
        (7, "sku_info", "insert", "{}"),
        (8, "sku_info", "insert", None),
        (9, "cart_info", "insert", '{"id":5}'),
        (9, "cart_info", "insert", '{"id":5}'),
    ]
    binlog = spark.createDataFrame(rows, "seq long, table string, type string, data string")
    got = {r["seq"]: r["reason"] for r in changes.maxwell_filter(binlog).collect()}
    assert got == {1: None, 2: "not_insert", 3: "not_insert", 4: None, 5: None, 6: "delete", 7: "empty", 8: "empty", 9: "unlisted"}
    topics = {r["seq"]: r["topic"] for r in changes.maxwell_route(binlog).collect()}
    assert topics == {1: "ODS_ORDER_INFO", 4: "ODS_ORDER_DETAIL", 5: "ODS_USER_INFO"}
    canal = spark.createDataFrame(
        [(1, "cart_info", "DELETE", ['{"id":1}', '{"id":1}']), (2, "x", "INSERT", []), (3, "x", "INSERT", None)],
        "batch_id long, table string, type string, data array<string>",
    )
    assert [(r["pos"], r["topic"]) for r in changes.canal_route(canal).orderBy("pos").collect()] == [
        (0, "ODS_CART_INFO"),
        (1, "ODS_CART_INFO"),
    ]


def test_quoted_numbers_decode(spark):
    rows = [
        (1, "order_info", "insert", '{"id":"123","user_id":7,"final_total_amount":"10.005","create_time":"2025-11-09 17:35:53"}'),
        (2, "order_info", "insert", '{"id":"12a","user_id":7}'),
        (3, "order_info", "insert", '{"id":4.5}'),
    ]
    binlog = spark.createDataFrame(rows, "seq long, table string, type string, data string")
    got = changes.decoded_order_headers(binlog).collect()
    assert len(got) == 1 and got[0]["id"] == 123 and str(got[0]["final_total_amount"]) == "10.01"
    assert got[0]["create_time"] == dt.datetime(2025, 11, 9, 17, 35, 53)


def test_brand_names_and_range_bounds(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 0)
    wide = spark.createDataFrame(
        [(t, 1, "A:B", Decimal("1.00")), (t, 2, "A:B", Decimal("2.00")), (t + dt.timedelta(seconds=7), 1, "A:B", Decimal("3.00"))],
        "create_time timestamp, tm_id long, tm_name string, final_detail_amount decimal(16,2)",
    )
    series = reports.brand_stat(wide)
    starts = sorted((r["stat_time"], r["tm_id"]) for r in series.collect())
    assert starts == [(t, 1), (t, 2), (t + dt.timedelta(seconds=5), 1)]
    ranked = reports.brand_ranking(series, "2024-01-01_00:00:00", "2024-01-01_00:00:05").collect()
    assert [(r["rank"], r["tm_id"], r["tm_name"], str(r["amount"])) for r in ranked] == [(1, 2, "A:B", "2.00"), (2, 1, "A:B", "1.00")]
    with pytest.raises(ValueError):
        reports.brand_range(series, "", "2024-01-02")


def test_empty_day_reports(spark):
    wide = spark.createDataFrame([], "dt date, create_time timestamp, final_detail_amount decimal(16,2)")
    dau_day = spark.createDataFrame([(dt.date(2024, 1, 1), 0)], "dt date, dau long")
    kpi = {r["id"]: r["value"] for r in reports.kpi_summary(dau_day, reports.gmv_total(wide, "2024-01-01")).collect()}
    assert kpi == {"dau": Decimal("0.00"), "new_mid": Decimal("233.00"), "order_amount": Decimal("0.00")}
    series = reports.hourly_day_over_day(None, wide, "order_amount", "2024-01-01")
    dense = reports.hourly_dense(spark, series).collect()
    assert len(dense) == 48 and all(r["value"] == 0 for r in dense)
    with pytest.raises(ValueError):
        reports.hourly_day_over_day(None, wide, "gmv", "2024-01-01")
    empty = reports.hourly_maps(spark.createDataFrame([], "hr string, dau long"), spark.createDataFrame([], "hr string, gmv decimal(26,2)"), "2024-01-01")
    assert [r["hours"] for r in empty.collect()] == [{}, {}]


def test_bounded_broadcast_checks_the_version_count(spark, capsys):
    facts = spark.range(100).withColumnRenamed("id", "k")
    versions = spark.range(10)
    dim = spark.range(3).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts.join(dims.bounded(dim, versions, max_rows=10), "k").explain()
        facts.join(dims.bounded(dim, versions, max_rows=9), "k").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    within, beyond = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond


def test_only_a_lone_json_object_is_read(spark):
    """Made-up log lines: trailing text, two objects in one line, a repeated key, a time beyond the calendar."""
    from shopflow.operators import logs

    good = '{"common":{"mid":"m"},"ts":1762300800000,"start":{}}'
    lines = [good, good + " junk", good + good, good + "] junk", '{"common":{"mid":"m"},"ts":1,"ts":1762300800000}',
             '{"common":{"mid":"m"},"ts":"9223372036854775807","start":{}}']
    df = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "msg_offset long, value string")
    reasons = {r["msg_offset"]: r["reject_reason"] for r in logs.decode(df).collect()}
    assert reasons == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: None, 5: "bad_ts"}
    assert {r["msg_offset"] for r in logs.time_parts(df).collect()} == {0, 4}
