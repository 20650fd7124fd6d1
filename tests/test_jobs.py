"""Jobs write their tables and read them back equal to the table-form statements;
a second run resumes after the recorded position and changes nothing."""

import json

import pytest

from shopflow.operators.logs import DAU_COLUMNS
from shopflow.plans import expected_sql, jobs
from shopflow.sources import topic
from shopflow.sources.commit import CommittedSeries, Progress
from shopflow.sources.keyed import KeyedTable
from shopflow.sources.tables import RAW_TABLES
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

JOBS = [
    ("log_collect_job", "log_routes"),
    ("decoded_log_job", "decode_app_log"),
    ("decoded_orders_job", "decode_order_changes"),
    ("dau_job", "daily_active_devices"),
    ("daily_keyed_sink", "latest_start_per_device_day"),
    ("maxwell_route_job", "maxwell_route"),
    ("canal_route_job", "canal_route"),
    ("dim_province_job", "dim_province"),
    ("dim_category_job", "dim_category"),
    ("dim_trademark_job", "dim_trademark"),
    ("dim_spu_job", "dim_spu"),
    ("dim_user_job", "dim_user"),
    ("dim_sku_job", "dim_sku"),
    ("order_info_job", "enriched_orders"),
    ("order_detail_job", "enriched_lines"),
    ("order_wide_job", "order_wide"),
    ("brand_stat_job", "brand_stat"),
]


def test_unreadable_rows_are_kept_as_they_came(spark, odd, tmp_path):
    jobs.decoded_log_job(spark, odd, str(tmp_path / "log"))
    kept = spark.read.parquet(str(tmp_path / "log" / "batches")).where("reject = 'true'").select("msg_offset", "value")
    expected = "SELECT DISTINCT msg_offset, value FROM app_log JOIN (" + expected_sql.statement("decode_app_log").strip().rstrip(";") + ") USING (msg_offset) WHERE reject_reason IS NOT NULL"
    assert kept.count() > 0
    assert_same(rows_of_spark(kept), rows_of_duck(duck(odd), expected), "rejected messages")
    # A change made up for the test: its order has no id.
    row = spark.createDataFrame([(-1, "order_info", "insert", '{"id": "none", "order_status": "1001"}')], "seq long, table string, type string, data string")
    row.write.parquet(str(tmp_path / "in" / "binlog.parquet"))
    assert jobs.decoded_orders_job(spark, str(tmp_path / "in"), str(tmp_path / "orders")).count() == 0
    refused = spark.read.parquet(str(tmp_path / "orders" / "batches")).where("reject = 'true'")
    assert [tuple(r) for r in refused.select("seq", "data").collect()] == [(-1, '{"id": "none", "order_status": "1001"}')]


def test_topic_sink_publishes_enriched_headers(spark, odd, tmp_path):
    back = jobs.topic_sink(spark, odd, str(tmp_path / "topic")).collect()
    found = duck(odd).execute(expected_sql.statement("enriched_orders"))
    columns = [d[0] for d in found.description]
    orders = {r[columns.index("id")]: dict(zip(columns, r)) for r in found.fetchall()}
    assert len(back) == len(orders) == len({r["key"] for r in back})
    for row in back:
        assert row["topic"] == jobs.TOPIC_ORDER_INFO
        parsed, source = json.loads(row["value"]), orders[int(row["key"])]
        assert set(parsed) == {c for c, v in source.items() if v is not None}
        for name in ("id", "create_hour", "if_first_order", "province_name", "user_age_group", "user_gender"):
            assert parsed.get(name) == source[name]
        assert f'"final_total_amount":{source["final_total_amount"]:.2f}' in row["value"]
        assert parsed["create_time"] == source["create_time"].strftime("%Y-%m-%d %H:%M:%S")
        assert parsed["create_date"] == str(source["create_date"])


def test_log_archive_keeps_every_distinct_line(spark, odd, tmp_path):
    back = rows_of_spark(jobs.log_archive(spark, odd, str(tmp_path / "archive")))
    expected = rows_of_duck(
        duck(odd),
        "SELECT CAST(timezone('UTC', arrival_time) AS DATE), value FROM (SELECT DISTINCT msg_offset, arrival_time, value FROM app_log)",
    )
    assert_same(back, expected, "log_archive")


def test_upsert_sink_keeps_last_version(spark, odd, tmp_path):
    back = rows_of_spark(jobs.upsert_sink(spark, odd, str(tmp_path / "upsert")))
    expected = rows_of_duck(
        duck(odd),
        "SELECT id, user_level, birthday, gender, seq FROM user_info WHERE op <> 'delete' "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1",
    )
    assert_same(back, expected, "upsert_sink")


def test_daily_run_builds_the_wide_fact_from_stored_tables(spark, odd, tmp_path):
    out = str(tmp_path / "daily")
    counts = {r["table"]: r["rows"] for r in jobs.warehouse_daily_run(spark, odd, out).collect()}
    wide = jobs.wide_table(spark, f"{out}/wide").read()
    from shopflow.operators.orders import WIDE_COLUMNS

    assert_same(
        rows_of_spark(wide.select(*WIDE_COLUMNS)), rows_of_duck(duck(odd), expected_sql.statement("order_wide")), "daily wide"
    )
    assert counts["order_wide"] == wide.count()
    assert counts["kpi_summary"] == 3
    dau = jobs.dau_table(spark, f"{out}/dau").read().select(*DAU_COLUMNS)
    assert_same(rows_of_spark(dau), rows_of_duck(duck(odd), expected_sql.statement("daily_active_devices")), "daily dau")


def test_unreadable_state_raises(spark, odd, tmp_path):
    """A damaged state folder is an error, not an empty state."""
    out = tmp_path / "orders"
    jobs.order_info_job(spark, odd, str(out))
    for file in (out / "user_state").rglob("*.parquet"):
        file.write_bytes(b"damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.order_info_job(spark, odd, str(out)).collect()


def test_jobs_accept_empty_tables(spark, odd, tmp_path):
    """Typed, empty results for tables without rows."""
    for name in RAW_TABLES:
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    for job, _ in JOBS:
        assert getattr(jobs, job)(spark, str(tmp_path / "none"), str(tmp_path / job)).count() == 0, job


def halves(spark, folder, target):
    """Two folders of tables: one with the later half of the orders only, then one with all of them."""
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.where("create_time >= '2025-11-09'" if name == "order_info" else "true").write.parquet(f"{target}/{name}.parquet")
    return target, folder


WRITES = [(KeyedTable, "write_batch"), (CommittedSeries, "commit"), (Progress, "record"), (topic, "publish")]
