"""Jobs that store daily summaries from which dashboards are answered, and the ledger of daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timeparts import utc_date
from shopflow.operators import device_days, dimensions as dims, ledger, logs, reports
from shopflow.plans import defaults
from shopflow.plans.warehouse import Warehouse
from shopflow.session import fresh_path, prepare, settled
from shopflow.sources.commit import Progress
from shopflow.sources.tables import Tables, read_stored
from shopflow.sources.together import TablesTogether

LEDGER_ORDERS = "order_id long, dt date, original_total_amount decimal(16,2), final_total_amount decimal(16,2), arrived date"
LEDGER_LINES = "order_detail_id long, order_id long, sku_price decimal(16,2), sku_num long, arrived date, final_detail_amount decimal(16,2)"
LEDGER = "intake_dt date, dt date, new_lines long, amount_change decimal(26,2)"


def period_devices(spark: SparkSession, folder: str, start=defaults.PERIOD_START, end=defaults.PERIOD_END, out: str = None) -> DataFrame:
    """Approximate active, new and returning devices from day ``start`` to day ``end``, both included.

    New log messages are summarised per day first. The answer comes from the stored summaries alone;
    :func:`stored_period_devices` gives it for further periods without looking for new messages.
    """
    prepare(spark)
    out = out.rstrip("/") if out else fresh_path(spark, "device-days")
    progress = Progress(spark, f"{out}/_progress")
    last, run = progress.last(), progress.next_run()
    log = Tables(spark, folder).app_log
    fresh = log if last is None else log.where(F.col("msg_offset") > last)
    days = device_days.summaries(logs.start_logs(fresh, ())).withColumn("run_id", F.lit(run))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "dt").parquet(f"{out}/days")
    top = fresh.agg(F.max("msg_offset")).first()[0]
    progress.record(run, last if top is None else top)
    return stored_period_devices(spark, out, start, end)


def stored_period_devices(spark: SparkSession, out: str, start, end) -> DataFrame:
    """The devices of a period from the summaries under ``out``."""
    return device_days.period(read_stored(spark, f"{out}/days", "device long, below int, run_id long, dt date"), start, end)


def sale_detail_daily(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """What each buyer bought of each SKU per day, with buyer and SKU attributes, stored by day and read back.

    Running again replaces the days that have lines.
    """
    wh = Warehouse(spark, folder)
    out = out.rstrip("/") if out else fresh_path(spark, "sale-detail")
    skus = dims.current_sku(wh.raw.sku_info)
    lines = wh.allocated(header_extras=("user_id",), line_extras=("sku_id",))
    rows = reports.sale_detail_daily(lines, wh.users(), skus, dims.dim_category(wh.raw.base_category3))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(out)
    return read_stored(spark, out, rows.schema).select(*rows.columns)


def sales_ledger(spark: SparkSession, folder: str, out: str = None) -> DataFrame:
    """What each day's arrivals add to the revenue of every order day, corrections by late orders and lines included.

    A run takes in what arrived since the last committed day, that day included, as more may have come on it.
    Orders, lines with their present amounts and the ledger count from one commit on.
    """
    prepare(spark)
    r, tables = Tables(spark, folder), TablesTogether(spark, out or fresh_path(spark, "sales-ledger"))
    since = F.date_from_unix_date(F.lit(tables.position))

    def arrived(rows: DataFrame, name: str, key: str, schema: str) -> tuple[DataFrame, DataFrame]:
        """What came since the last run, and what was stored before it."""
        dated = rows.withColumn("arrived", utc_date(F.col("arrival_time"))).drop("arrival_time")
        stored = tables.read(name, [key], schema).select(*dated.columns)
        return (dated, stored) if tables.position is None else (dated.where(F.col("arrived") >= since), stored.where(F.col("arrived") < since))

    new_headers, headers = arrived(r.order_info.select(
        F.col("id").alias("order_id"), utc_date(F.col("create_time")).alias("dt"), "original_total_amount", "final_total_amount", "arrival_time"),
        "orders", "order_id", LEDGER_ORDERS)
    new_lines, lines = arrived(r.order_detail.select(
        F.col("id").alias("order_detail_id"), "order_id", F.col("order_price").alias("sku_price"), "sku_num", "arrival_time"),
        "lines", "order_detail_id", LEDGER_LINES)
    touched = settled(new_headers.select("order_id").union(new_lines.select("order_id")).distinct())

    def of_touched(new: DataFrame, stored: DataFrame) -> DataFrame:
        """All rows of the orders that got any, by their first arrival."""
        rows = new.unionByName(stored.join(touched, "order_id", "left_semi"))
        return settled(rows.groupBy(*[c for c in rows.columns if c != "arrived"]).agg(F.min("arrived").alias("arrived")))

    headers, lines = of_touched(new_headers, headers), of_touched(new_lines, lines)
    allocated = settled(ledger.allocated_by_day(headers, lines))
    amounts = allocated.groupBy("order_detail_id").agg(F.max_by("final_detail_amount", "intake_dt").alias("final_detail_amount"))
    changed = ledger.changes(allocated)
    tables.write("orders", headers)
    tables.write("lines", lines.join(amounts, "order_detail_id", "left"))
    tables.write("ledger", changed if tables.position is None else changed.where(F.col("intake_dt") >= since))
    last = headers.select("arrived").union(lines.select("arrived")).agg(F.max(F.unix_date("arrived"))).first()[0]
    if last is not None:
        tables.commit(last)
    return tables.read("ledger", ["intake_dt", "dt"], LEDGER)
