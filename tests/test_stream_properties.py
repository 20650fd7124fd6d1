"""Stream queries whose exact output depends on batching, checked against brute-force
computations of what must and may appear."""

import os

import pytest
from collections import defaultdict
from decimal import Decimal

from shopflow.plans import queries, streams
from shopflow.sources import replay
from shopflow.sources.tables import BATCH_FILES, RAW_TABLES
from tests.compare import duck

START_LOGS = """
WITH m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
d AS (
  SELECT msg_offset, CASE WHEN json_type(v, '$.common.mid') = 'VARCHAR' THEN json_extract_string(v, '$.common.mid') END AS mid,
    CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p WHERE json_type(v) = 'OBJECT' AND coalesce(json_type(v, '$.start') <> 'NULL', false))
SELECT msg_offset, mid, ts, DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS dt
FROM d WHERE mid IS NOT NULL AND ts IS NOT NULL ORDER BY msg_offset
"""


def _check_dau_stream(rows, folder):
    logs = duck(folder).execute(START_LOGS).fetchall()
    by_key = defaultdict(list)
    late = set()
    top = None
    for offset, mid, ts, day in logs:
        if top is not None and (top - day).days > 2:
            late.add(offset)
        by_key[(day, mid)].append((offset, ts))
        top = day if top is None or day > top else top
    got = {(r["dt"], r["mid"]): r for r in rows}
    assert len(got) == len(rows)
    for key, entries in by_key.items():
        on_time = [e for e in entries if e[0] not in late]
        if on_time:
            assert key in got, key
            first_kept = min(entries)
            # the row is the smallest-offset kept log; a late one with a smaller offset may have been dropped
            assert (got[key]["ts"]) in {ts for _, ts in entries}
            if first_kept[0] not in late:
                assert got[key]["ts"] == first_kept[1]
    assert set(got) <= set(by_key)
    assert all(r["mi"] == "00" for r in rows)


def test_dau_stream_rules(spark, odd):
    _check_dau_stream(streams.dau_dedup_stream(spark, odd).collect(), odd)


def test_dau_stream_resume_rules(spark, odd):
    _check_dau_stream(streams.stream_resume(spark, odd).collect(), odd)


@pytest.fixture
def in_parts(spark, odd, tmp_path):
    """The odd tables with orders and lines in files by time of arrival, one file for each micro-batch."""
    for name in RAW_TABLES:
        table, target = spark.read.parquet(f"{odd}/{name}.parquet"), str(tmp_path / f"{name}.parquet")
        if name in ("order_info", "order_detail"):
            replay.write_segments(table, target, "arrival_time", replay.segment_bounds(table, "arrival_time", 4), 1)
        else:
            table.write.parquet(target)
    spark.conf.set(BATCH_FILES, "1")
    yield str(tmp_path)
    spark.conf.unset(BATCH_FILES)


def test_stream_allocation_adds_up(spark, odd, in_parts):
    got = {r["order_detail_id"]: r for r in streams.stream_allocate(spark, in_parts).collect()}
    con = duck(odd)
    lines = con.execute(
        "SELECT l.id, l.order_id, l.order_price, l.sku_num, h.final_total_amount, h.original_total_amount "
        "FROM (SELECT DISTINCT id, order_id, order_price, sku_num FROM order_detail) l "
        "JOIN (SELECT DISTINCT id, final_total_amount, original_total_amount FROM order_info) h ON l.order_id = h.id"
    ).fetchall()
    assert set(got) == {r[0] for r in lines}
    per_order = defaultdict(list)
    for lid, oid, price, num, paid, total in lines:
        per_order[oid].append((lid, price * num, paid, total))
    for oid, items in per_order.items():
        paid, total = items[0][2], items[0][3]
        origin = sum(i[1] for i in items)
        off_share = 0
        for lid, o, _, _ in items:
            share = Decimal(0) if total == 0 else ((o * paid / total).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
            if got[lid]["final_detail_amount"] != share:
                off_share += 1
        assert off_share <= 1, oid
        if origin == total:
            assert sum(got[lid]["final_detail_amount"] for lid, *_ in items) == paid, oid


def test_stream_first_order_one_per_buyer(spark, in_parts):
    rows = streams.stream_first_order(spark, in_parts).collect()
    firsts = defaultdict(int)
    for r in rows:
        firsts[r["user_id"]] += r["if_first_order"] == "1"
    assert set(firsts.values()) == {1}
    assert len(rows) == len({r["id"] for r in rows})


def test_dau_sketch_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {r["dt"]: 0 for r in []}
    for row in duck(folder).execute(
        "SELECT dt, count(DISTINCT mid) FROM (" + START_LOGS.replace("ORDER BY msg_offset", "") + ") GROUP BY dt"
    ).fetchall():
        exact[row[0]] = row[1]
    est = {r["dt"]: r["dau_est"] for r in queries.dau_approx(spark, folder).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_hourly_map_matches_hourly_rows(spark, odd):
    maps = {r["series"]: r["hours"] for r in queries.hourly_map(spark, odd).collect()}
    dau = {r["hr"]: r["dau"] for r in queries.dau_by_hour(spark, odd).collect()}
    gmv = {r["hr"]: r["gmv"] for r in queries.gmv_by_hour(spark, odd).collect()}
    assert {k: int(v) for k, v in maps["dau"].items()} == dau
    assert maps["order_amount"] == gmv


def test_fan_out_reaches_every_sink(spark, odd, in_parts):
    counts = {r["sink"]: r["rows"] for r in streams.stream_fan_out(spark, in_parts).collect()}
    con = duck(odd)
    orders = con.execute("SELECT count(DISTINCT id), count(DISTINCT user_id) FROM order_info").fetchone()
    wide = con.execute(
        """SELECT count(DISTINCT l.id) FROM order_detail l JOIN order_info h ON h.id = l.order_id
        WHERE abs(date_diff('microsecond', h.create_time, l.create_time)) <= 100000000"""
    ).fetchone()[0]
    assert counts == {
        "user_state": orders[1],
        "order_day_index": orders[0],
        "order_topic": orders[0],
        "wide_topic": wide,
        "wide_table": wide,
    }


def test_segments_have_a_file_for_every_core(spark):
    table = spark.range(4 * 4 * replay.FILE_ROWS, numPartitions=1)
    assert replay.segment_files(table, 4) == spark.sparkContext.defaultParallelism == 4
    assert replay.segment_files(table.limit(100), 4) == 1


def test_resume_equals_one_run(spark, odd):
    once = sorted(tuple(r) for r in streams.dau_dedup_stream(spark, odd).collect())
    resumed = sorted(tuple(r) for r in streams.stream_resume(spark, odd).collect())
    assert once == resumed


@pytest.mark.parametrize("phases", [1, 2])
def test_streamed_wide_fact(spark, odd, phases):
    rows = [r.asDict() for r in streams.stream_order_wide(spark, odd, phases=phases).collect()]
    got = {r["order_detail_id"]: r for r in rows}
    assert len(got) == len(rows) > 0
    near = duck(odd).execute("""SELECT DISTINCT l.id FROM order_detail l JOIN order_info h ON h.id = l.order_id
        WHERE abs(date_diff('microsecond', h.create_time, l.create_time)) <= 100000000""").fetchall()
    assert set(got) == {i for i, in near}
    table = {r["order_detail_id"]: r.asDict() for r in queries.order_wide(spark, odd).collect()}
    by_arrival = ("final_detail_amount", "if_first_order")
    by_order, firsts, orders = defaultdict(list), defaultdict(set), defaultdict(set)
    for line, row in got.items():
        assert {k: v for k, v in row.items() if k not in by_arrival} == {k: v for k, v in table[line].items() if k not in by_arrival}
        by_order[row["order_id"]].append(row)
        orders[row["user_id"]].add(row["order_id"])
        if row["if_first_order"] == "1":
            firsts[row["user_id"]].add(row["order_id"])
    assert all(len(firsts[user]) == 1 for user in orders if user is not None)
    for lines in by_order.values():
        assert len({r["if_first_order"] for r in lines}) == 1
        if sum(r["sku_price"] * r["sku_num"] for r in lines) == lines[0]["original_total_amount"]:
            assert sum(r["final_detail_amount"] for r in lines) == lines[0]["final_total_amount"]
