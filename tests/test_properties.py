"""Property tests: generated orders against a brute-force allocation, hourly sums,
and replays of keyed-table batches."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import logs, orders as ords, reports
from shopflow.plans import queries
from shopflow.sources.keyed import KeyedTable
from shopflow.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)
CENT = Decimal("0.01")

line = st.tuples(st.integers(0, 50_000).map(lambda c: Decimal(c) / 100), st.integers(1, 4), st.booleans())
order = st.tuples(st.lists(line, min_size=1, max_size=6), st.integers(-3_000, 3_000))


def brute_force(lines, paid, total, target):
    """The allocation rule, line by line in id order."""
    out, run_origin, amounts_before, closed = [], Decimal(0), Decimal(0), False
    for pos, (price, num) in enumerate(lines, start=1):
        origin = price * num
        run_origin += origin
        share = Decimal(0) if total == 0 else (origin * paid / total).quantize(CENT, rounding=ROUND_HALF_UP)
        if not closed and run_origin == target and (origin > 0 or pos == 1):
            amount, closed = paid - amounts_before, True
        else:
            amount = share
        amounts_before += amount
        out.append(amount)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=8))
def test_allocation_matches_brute_force(spark, generated):
    heads, rows, expected = [], [], {}
    for n, (items, delta) in enumerate(generated):
        oid = n + 1
        total = sum(p * q for p, q, _ in items)
        paid = max(Decimal(0), total + Decimal(delta) / 100)
        heads.append((oid, 1, "1001", oid, paid, total, T0, T0))
        received = [(p, q) for p, q, kept in items if kept]
        for i, (p, q, kept) in enumerate(items):
            if kept:
                rows.append((oid * 100 + i, oid, 1, p, q, "s", T0, T0))
        ids = [oid * 100 + i for i, (_, _, kept) in enumerate(items) if kept]
        for rule, target in ((ords.CLOSE_ON_LIST_TOTAL, total), (ords.CLOSE_ON_PAID_TOTAL, paid)):
            for lid, amount in zip(ids, brute_force(received, paid, total, target)):
                expected[(rule, lid)] = amount
    head_df = spark.createDataFrame(
        heads,
        "id long, province_id long, order_status string, user_id long, final_total_amount decimal(16,2), "
        "original_total_amount decimal(16,2), create_time timestamp, arrival_time timestamp",
    )
    line_df = spark.createDataFrame(
        rows or [(0, -1, 1, Decimal(0), 1, "s", T0, T0)],
        "id long, order_id long, sku_id long, order_price decimal(16,2), sku_num long, sku_name string, "
        "create_time timestamp, arrival_time timestamp",
    )
    for rule in (ords.CLOSE_ON_LIST_TOTAL, ords.CLOSE_ON_PAID_TOTAL):
        got = {r[0]: r[2] for r in ords.allocated_lines(head_df, line_df, rule).collect()}
        want = {lid: amount for (r, lid), amount in expected.items() if r == rule}
        assert got == want, rule
    complete = {oid for oid, (items, _) in enumerate(generated, start=1) if all(kept for _, _, kept in items)}
    paid_of = {h[0]: h[4] for h in heads}
    sums = {}
    for r in ords.allocated_lines(head_df, line_df).collect():
        sums[r[1]] = sums.get(r[1], Decimal(0)) + r[2]
    for oid in complete:
        assert sums[oid] == paid_of[oid]


def test_hourly_devices_add_up_to_the_day(spark, tiny):
    log = Tables(spark, tiny).app_log
    days = [r["dt"] for r in logs.daily_active(log).select("dt").distinct().collect()]
    for day in days[:3]:
        total = logs.dau_total(log, day).collect()[0]["dau"]
        assert sum(r["dau"] for r in logs.dau_by_hour(log, day).collect()) == total


def test_keyed_table_replays_change_nothing(spark, tmp_path):
    versions = spark.createDataFrame(
        [(1, 10, "a"), (1, 12, "b"), (2, 11, "c"), (3, 13, None), (2, 14, "d")], "id long, seq long, name string"
    )
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], ["seq"])
    table.write_batch(versions.filter("seq < 12"), 0)
    table.write_batch(versions.filter("seq >= 12"), 1)
    first = sorted(tuple(r) for r in table.read().collect())
    table.write_batch(versions.filter("seq < 12"), 0)
    table.write_batch(versions.filter("seq >= 12"), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == first == [(1, 12, "b"), (2, 14, "d"), (3, 13, None)]
    compacted = table.compact(str(tmp_path / "compacted"))
    assert sorted(tuple(r) for r in compacted.read().collect()) == first


@pytest.mark.parametrize("bounds", [("2025-11-08 10:00:00", "2025-11-09 00:00:00"), ("2025-11-08_10:00:02", "2025-11-08_22:00:03"), ("2025-11-09 00:00:00", "2025-11-08 00:00:00")])
def test_brand_range_equals_a_cut_of_the_whole_series(spark, tiny, bounds):
    whole = reports.brand_ranking(queries.brand_stat(spark, tiny), *bounds).collect()
    assert sorted(queries.brand_ranking(spark, tiny, *bounds).collect()) == sorted(whole)
