"""Query entry points over a folder of raw tables: ``query(spark, folder) -> DataFrame``.

Each function reads the raw tables of ``folder`` (``<folder>/<table>.parquet``),
builds its result as one Spark plan, and returns it without running it.
Parameterised reports take their parameters as keyword arguments, with the
defaults of :mod:`shopflow.plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changes, dimensions as dims, logs, orders as ords, persons, reports
from shopflow.plans import defaults
from shopflow.plans.warehouse import Warehouse


def _wh(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> Warehouse:
    return Warehouse(spark, folder, as_of)


def _day_before(day) -> str:
    import datetime as dt

    return (dt.date.fromisoformat(str(day)) - dt.timedelta(days=1)).isoformat()


# ---- app log -------------------------------------------------------------------


def decode_app_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every distinct log message, with a reject reason for unreadable ones."""
    return logs.decode_messages(_wh(spark, folder).raw.app_log)


def log_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC day and two-digit hour of every distinct message with a readable time."""
    return logs.time_parts(_wh(spark, folder).raw.app_log)


def log_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route (start, event or reject) and arrival day of every distinct message."""
    return logs.routes(_wh(spark, folder).raw.app_log)


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The DAU table: each device's first start log per UTC day."""
    return _wh(spark, folder).dau()


def new_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices seen for the first time, counted per UTC day."""
    return logs.new_devices(_wh(spark, folder).raw.app_log)


def dau_total(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """Distinct active devices of one day (0 when none)."""
    return logs.dau_total(_wh(spark, folder).raw.app_log, day)


def dau_by_hour(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """Active devices of one day by the hour of their first start."""
    return logs.dau_by_hour(_wh(spark, folder).raw.app_log, day)


def dau_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of active devices per day."""
    return logs.dau_approx(_wh(spark, folder).raw.app_log)


def latest_start_per_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """The start log with the largest offset per (day, device), as a keyed daily collection holds it."""
    return logs.latest_start_per_day(_wh(spark, folder).raw.app_log)


def topic_from_offsets(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Stored log messages from per-partition starting offsets (left-out partitions start at the latest)."""
    from shopflow.sources.topic import from_offsets

    return from_offsets(_wh(spark, folder).raw.app_log, defaults.TOPIC_START_OFFSETS if start is None else start)


# ---- change feeds ----------------------------------------------------------------


def maxwell_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-or-drop decision, with its reason, for every distinct single-row change."""
    return changes.maxwell_filter(_wh(spark, folder).raw.binlog)


def maxwell_route(spark: SparkSession, folder: str) -> DataFrame:
    """Kept single-row changes routed to their ODS topic."""
    return changes.maxwell_route(_wh(spark, folder).raw.binlog)


def canal_route(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every batch envelope routed to its ODS topic."""
    return changes.canal_route(_wh(spark, folder).raw.canal_batch)


def decode_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order-header inserts from the change feed as typed headers (rows without an id left out)."""
    return changes.decoded_order_headers(_wh(spark, folder).raw.binlog)


# ---- dimensions ------------------------------------------------------------------


def dim_province(spark: SparkSession, folder: str) -> DataFrame:
    """Current province rows."""
    return _wh(spark, folder).provinces()


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Current level-3 category rows."""
    return dims.dim_category(_wh(spark, folder).raw.base_category3)


def dim_trademark(spark: SparkSession, folder: str) -> DataFrame:
    """Current brand rows."""
    return dims.dim_trademark(_wh(spark, folder).raw.base_trademark)


def dim_spu(spark: SparkSession, folder: str) -> DataFrame:
    """Current product rows."""
    return dims.dim_spu(_wh(spark, folder).raw.spu_info)


def dim_user(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """Current user rows with age group and gender label."""
    return _wh(spark, folder, as_of).users()


def dim_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Current SKU rows with category, product and brand names."""
    return _wh(spark, folder).skus()


def sku_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Category, product and brand names of every current SKU."""
    r = _wh(spark, folder).raw
    return dims.sku_snowflake(r.sku_info, r.spu_info, r.base_trademark, r.base_category3)


def current_skus_by_id(spark: SparkSession, folder: str, keys=defaults.SKU_KEYS) -> DataFrame:
    """Current SKU rows for a list of ids."""
    return dims.current_sku_for_keys(_wh(spark, folder).raw.sku_info, keys)


def user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer state: every user who ordered, with the first order's id."""
    return ords.user_state(_wh(spark, folder).raw.order_info)


# ---- orders ----------------------------------------------------------------------


def order_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Creation day and hour of every order."""
    orders = ords.distinct_orders(_wh(spark, folder).raw.order_info, ["id", "create_time"])
    return ords.order_time_parts(orders).select("id", "create_date", "create_hour")


def first_order_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its buyer's first-order flag."""
    return ords.first_order_flag(_wh(spark, folder).raw.order_info)


def prior_buyer_flag(spark: SparkSession, folder: str, cutoff=defaults.PRIOR_BUYER_CUTOFF) -> DataFrame:
    """Orders from the cutoff on, flagged by whether their buyer ordered before it."""
    return ords.prior_buyer_flag(_wh(spark, folder).raw.order_info, cutoff)


def order_province(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its current province attributes."""
    wh = _wh(spark, folder)
    orders = ords.distinct_orders(wh.raw.order_info, ["id", "province_id"])
    return ords.add_province(orders, wh.provinces())


def order_user(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """Each order with its buyer's age group and gender label."""
    wh = _wh(spark, folder, as_of)
    orders = ords.distinct_orders(wh.raw.order_info, ["id", "user_id"])
    return ords.add_buyer(orders, wh.users())


def detail_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its SKU's product, brand and category ids and names."""
    wh = _wh(spark, folder)
    lines = ords.distinct_lines(wh.raw.order_detail, ["id", "sku_id"])
    return ords.add_sku(lines, wh.skus())


def order_line_join(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with their header's time and totals."""
    r = _wh(spark, folder).raw
    return ords.order_line_join(r.order_info, r.order_detail)


def allocate_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Amount paid allocated over each order's lines, to the cent."""
    r = _wh(spark, folder).raw
    return ords.allocated_lines(r.order_info, r.order_detail)


def allocate_amount_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The same allocation under the legacy closing test (running list value vs. amount paid)."""
    r = _wh(spark, folder).raw
    return ords.allocated_lines(r.order_info, r.order_detail, ords.CLOSE_ON_PAID_TOTAL)


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Headers whose received lines do or do not account for the list total."""
    r = _wh(spark, folder).raw
    return ords.line_reconciliation(r.order_info, r.order_detail)


def enriched_orders(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """Order headers with time parts, first-order flag, province and buyer attributes."""
    return _wh(spark, folder, as_of).enriched_orders()


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with product, brand and category."""
    return _wh(spark, folder).enriched_lines()


def order_wide(spark: SparkSession, folder: str, as_of=defaults.AS_OF) -> DataFrame:
    """The line-level wide fact with allocated amounts."""
    return _wh(spark, folder, as_of).wide()


# ---- reports ---------------------------------------------------------------------


def brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated revenue per brand id and name."""
    return reports.brand_revenue(_wh(spark, folder).brand_lines())


def brand_stat(spark: SparkSession, folder: str) -> DataFrame:
    """Brand revenue per 5-second window of order time."""
    return _wh(spark, folder).brand_series()


def brand_revenue_range(spark: SparkSession, folder: str, start=defaults.RANGE_START, end=defaults.RANGE_END) -> DataFrame:
    """Brand name and revenue over a half-open range of the 5-second series."""
    return reports.brand_revenue_range(_wh(spark, folder).brand_series((start, end)), start, end)


def brand_ranking(spark: SparkSession, folder: str, start=defaults.RANGE_START, end=defaults.RANGE_END) -> DataFrame:
    """Brands ranked by revenue over a half-open range."""
    return reports.brand_ranking(_wh(spark, folder).brand_series((start, end)), start, end)


def brand_ranking_all_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Brands ranked by allocated revenue over all orders, from raw lines, headers and SKUs."""
    return reports.rank_brands(reports.brand_revenue(_wh(spark, folder).brand_lines()))


def gmv_total(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """Gross merchandise value of one day from allocated line amounts."""
    return reports.gmv_total(_wh(spark, folder).allocated(days=(day, day), header_extras=(), line_extras=()), day)


def gmv_by_hour(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """One day's gross merchandise value by hour of order creation."""
    return reports.gmv_by_hour(_wh(spark, folder).allocated(days=(day, day), header_extras=(), line_extras=()), day)


def gmv_paid_per_line(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """The legacy day figure: each order's amount paid once per line."""
    lines = _wh(spark, folder).allocated(days=(day, day), header_extras=(), line_extras=())
    return reports.gmv_paid_per_line(lines, day)


def hourly_day_over_day(
    spark: SparkSession, folder: str, measure=defaults.HOURLY_MEASURE, day=defaults.REPORT_DAY
) -> DataFrame:
    """Hourly values of a measure for a day and the day before."""
    wh = _wh(spark, folder)
    dau = wh.dau() if measure == reports.MEASURE_DAU else None
    wide = None
    if measure == reports.MEASURE_ORDER_AMOUNT:
        wide = wh.allocated(days=(_day_before(day), day), header_extras=(), line_extras=())
    return reports.hourly_day_over_day(dau, wide, measure, day)


def hourly_dense(spark: SparkSession, folder: str, measure=defaults.HOURLY_MEASURE, day=defaults.REPORT_DAY) -> DataFrame:
    """The day-over-day series filled to 24 hours of both days."""
    return reports.hourly_dense(spark, hourly_day_over_day(spark, folder, measure, day))


def hourly_map(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """One day's hourly DAU and GMV folded into hour -> value maps."""
    wh = _wh(spark, folder)
    gmv = reports.gmv_by_hour(wh.allocated(days=(day, day), header_extras=(), line_extras=()), day)
    return reports.hourly_maps(logs.dau_by_hour(wh.raw.app_log, day), gmv, day)


def kpi_summary(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """Active devices, new devices and order amount of one day."""
    wh = _wh(spark, folder)
    gmv = reports.gmv_total(wh.allocated(days=(day, day), header_extras=(), line_extras=()), day)
    return reports.kpi_summary(logs.dau_total(wh.raw.app_log, day), gmv)


def sale_search(
    spark: SparkSession, folder: str, day=defaults.REPORT_DAY, keyword=defaults.SEARCH_KEYWORD, as_of=defaults.AS_OF
) -> DataFrame:
    """A day's sold lines matching every keyword token."""
    return reports.sale_search(_wh(spark, folder, as_of).buyer_lines(days=(day, day)), day, keyword)


def sale_page(
    spark: SparkSession,
    folder: str,
    day=defaults.REPORT_DAY,
    keyword=defaults.SEARCH_KEYWORD,
    as_of=defaults.AS_OF,
    start=defaults.PAGE_START,
    size=defaults.PAGE_SIZE,
) -> DataFrame:
    """One page of the sales search, with the total number of matches."""
    return reports.sale_page(sale_search(spark, folder, day, keyword, as_of), start, size)


def sale_demographics(
    spark: SparkSession, folder: str, day=defaults.REPORT_DAY, keyword=defaults.SEARCH_KEYWORD, as_of=defaults.AS_OF
) -> DataFrame:
    """Count and share of the sales search's lines by gender and by age group."""
    return reports.sale_demographics(sale_search(spark, folder, day, keyword, as_of))


def province_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and allocated amount per province."""
    return reports.province_sales(_wh(spark, folder).province_lines())


def province_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Units and allocated amount per order day and province."""
    return reports.province_sales_by_day(_wh(spark, folder).province_lines())


def brand_share_by_category(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """A day's revenue of each brand within each category, with its share."""
    wh = _wh(spark, folder)
    lines = wh.allocated(days=(day, day), header_extras=(), line_extras=("sku_id",))
    return reports.brand_share_by_category(ords.add_sku(lines, wh.skus()), day)


def first_orders_by_hour(spark: SparkSession, folder: str, day=defaults.REPORT_DAY) -> DataFrame:
    """A day's first orders by hour of creation."""
    return reports.first_orders_by_hour(_wh(spark, folder).raw.order_info, day)


def brand_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each brand and the share of them who ordered it again."""
    wh = _wh(spark, folder)
    return reports.brand_repurchase(wh.raw.order_info, wh.raw.order_detail, wh.brand_skus())


# ---- behaviour of devices ----------------------------------------------------------


def person_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each device with its person: the devices and accounts that were used together."""
    return persons.person_groups(_wh(spark, folder).raw.app_log)


def decode_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line changes as typed lines (rows without an id left out)."""
    lines = changes.decode_order_lines(_wh(spark, folder).raw.binlog)
    return lines.filter(~F.col("reject")).select(*changes.ORDER_LINE_COLUMNS)
