"""Physical plans: what reaches the scans, what is broadcast, what is shuffled, and
that the table forms run no Python."""

import contextlib
import io
import re

import pytest

from shopflow.plans import jobs, queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture()
def large_facts(spark):
    """Plan as if the facts were large: no size-estimate broadcasts, no runtime re-planning."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


TABLE_QUERIES = [
    "decode_app_log", "log_time_parts", "log_routes", "daily_active_devices", "new_devices", "dau_total", "dau_by_hour",
    "dau_approx", "maxwell_filter", "maxwell_route", "canal_route", "decode_order_changes", "dim_user", "dim_sku",
    "first_order_flag", "prior_buyer_flag", "order_wide", "allocate_amount", "brand_ranking", "gmv_by_hour",
    "hourly_dense", "kpi_summary", "sale_page", "sale_demographics", "province_sales", "order_line_reconciliation",
]


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_table_forms_run_no_python(spark, tiny, name):
    plan = plan_of(getattr(queries, name)(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_allocation_shuffles_each_input_once_per_key(spark, tiny, large_facts):
    plan = plan_of(queries.allocate_amount(spark, tiny))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # lines: by id (copies combined map-side), then by order id; headers: by id, reused by the join
    assert len(exchanges) == 3, exchanges
    assert "SortMergeJoin" in plan and plan.count("Window [") == 2


def test_catalog_dimensions_are_broadcast_behind_their_bound(spark, tiny, large_facts):
    plan = plan_of(queries.order_wide(spark, tiny))
    assert plan.count("BroadcastHashJoin") >= 5  # SKU, its three names, province
    # the growing buyer side and the line-header join are shuffle joins
    assert plan.count("SortMergeJoin") >= 2


def test_day_reports_filter_orders_at_the_scan(spark, tiny):
    plan = plan_of(queries.gmv_total(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_info" in line]
    assert scan and "create_time" in scan[0] and ">=" in scan[0]


def scan_of(plan: str, table: str) -> str:
    return next(line for line in plan.splitlines() if "FileScan parquet" in line and table in line)


@pytest.mark.parametrize("name", ["gmv_total", "hourly_dense", "sale_search", "brand_ranking", "brand_revenue_range"])
def test_reports_keep_their_own_lines_before_copies_are_removed(spark, tiny, large_facts, name):
    plan = plan_of(getattr(queries, name)(spark, tiny)).splitlines()
    semi = next(i for i, line in enumerate(plan) if "LeftSemi" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    # The nearest node above that combines rows is the removal of copies by line id.
    above = [line for line in plan[:semi] if depth(line) < depth(plan[semi]) and re.search(r"Aggregate\(keys?=\[id#", line)]
    assert above, "copies are removed below the restriction"


def test_the_brand_range_reaches_the_scan(spark, tiny):
    scan = scan_of(plan_of(queries.brand_ranking(spark, tiny)), "order_info")
    assert "create_time,2025-11-01" in scan
    assert "LessThan(create_t" in scan  # Spark shortens long lists of filters


@pytest.mark.parametrize("name", ["dau_total", "dau_by_hour", "new_devices", "dau_approx"])
def test_device_counts_decode_only_what_they_use(spark, tiny, name):
    plan = plan_of(getattr(queries, name)(spark, tiny))
    assert "common.mid" in plan and not any(f"common.{field}" in plan for field in ("uid", "ar", "ch", "vc"))


def test_demographics_search_the_lines_once(spark, tiny):
    assert "Subquery" not in plan_of(queries.sale_demographics(spark, tiny))


def test_scans_read_only_used_columns(spark, tiny):
    plan = plan_of(queries.allocate_amount(spark, tiny))
    detail = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_detail" in line][0]
    assert "sku_name" not in detail and "arrival_time" not in detail


def test_stored_wide_fact_is_pruned_by_day(spark, odd, tmp_path):
    out = str(tmp_path / "wide")
    jobs.order_wide_job(spark, odd, out)
    from shopflow.operators import reports

    wide = spark.read.parquet(f"{out}/order_wide")
    plan = plan_of(reports.gmv_total(wide, "2025-11-10"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(dt" in scan and "2025-11-10" in scan
