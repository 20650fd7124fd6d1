"""Dashboard and service reports over the wide fact and the DAU table.

Brand revenue, GMV by day and hour, the day-over-day hourly series, the KPI
summary, the sales search and its page and demographics, and the province
map. Every figure is an aggregation over whole tables; only results of a
bounded size (at most one row per brand, hour or label) are ever sorted or
ranked as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.labels import age_years
from shopflow.functions.timeparts import report_bound, utc_date, utc_hour, window_start

SUM_TYPE = "decimal(26,2)"

# Brand revenue is kept as a series of 5-second windows of order time.
BRAND_WINDOW_SECONDS = 5

# Measures of the hourly day-over-day chart.
MEASURE_DAU = "dau"
MEASURE_ORDER_AMOUNT = "order_amount"
MEASURES = (MEASURE_DAU, MEASURE_ORDER_AMOUNT)

# Headline figures: id and display name (daily active devices, new devices,
# order amount). New devices is a fixed figure carried over from the legacy
# service.
KPI_DAU = ("dau", "新增日活")
KPI_NEW_MID = ("new_mid", "新增设备")
KPI_ORDER_AMOUNT = ("order_amount", "新增交易额")
LEGACY_NEW_DEVICES = 233

# Day labels of the day-over-day series.
TODAY = "today"
YESTERDAY = "yesterday"


def _sum(col: str) -> Column:
    return F.sum(F.col(col)).cast(SUM_TYPE)


def brand_revenue(wide: DataFrame) -> DataFrame:
    """Allocated revenue per (tm_id, tm_name); a null id or name is its own group."""
    return wide.groupBy("tm_id", "tm_name").agg(_sum("final_detail_amount").alias("amount"))


def brand_stat(wide: DataFrame, seconds: int = BRAND_WINDOW_SECONDS) -> DataFrame:
    """Brand revenue per epoch-aligned window of ``create_time``: stat_time, tm_id, tm_name, amount."""
    stamped = wide.withColumn("stat_time", window_start(F.col("create_time"), seconds))
    return stamped.groupBy("stat_time", "tm_id", "tm_name").agg(_sum("final_detail_amount").alias("amount"))


def created_for_range(order_info: DataFrame, start: str, end: str, seconds: int = BRAND_WINDOW_SECONDS) -> DataFrame:
    """Headers whose window of the brand series can start in start <= stat_time < end.

    A window starts at most ``seconds`` before the orders in it, so the range on
    ``create_time`` that reaches the scan ends that much later.
    """
    lo, hi = report_bound(start), report_bound(end)
    later = F.timestamp_micros(F.unix_micros(hi) + seconds * 1_000_000)
    return order_info.filter((F.col("create_time") >= lo) & (F.col("create_time") < later))


def brand_range(series: DataFrame, start: str, end: str) -> DataFrame:
    """Brand sums of the series rows with start <= stat_time < end, per (tm_id, tm_name)."""
    lo, hi = report_bound(start), report_bound(end)
    kept = series.filter((F.col("stat_time") >= lo) & (F.col("stat_time") < hi))
    return kept.groupBy("tm_id", "tm_name").agg(_sum("amount").alias("amount"))


def brand_revenue_range(series: DataFrame, start: str, end: str) -> DataFrame:
    """Brand name and summed amount over the half-open range (two ids with one name stay apart)."""
    return brand_range(series, start, end).select("tm_name", "amount")


def rank_brands(sums: DataFrame) -> DataFrame:
    """Rank brand sums by amount (descending), then tm_id (nulls last); ranks 1..n without gaps.

    The input has at most one row per brand of the catalog, so ranking it in
    one window is bounded by the catalog, not by the data.
    """
    order = Window.orderBy(F.col("amount").desc(), F.col("tm_id").asc_nulls_last(), F.col("tm_name").asc_nulls_last())
    return sums.select(F.row_number().over(order).cast("int").alias("rank"), "tm_id", "tm_name", "amount")


def brand_ranking(series: DataFrame, start: str, end: str) -> DataFrame:
    """Brands ranked by revenue over the half-open range, with no limit."""
    return rank_brands(brand_range(series, start, end))


def _day(day) -> Column:
    return F.to_date(F.lit(str(day)))


def lines_of_day(wide: DataFrame, day) -> DataFrame:
    """Wide rows whose header was created on UTC ``day`` (a pruned ``dt`` filter on a stored table)."""
    return wide.filter(F.col("dt") == _day(day))


def gmv_total(wide: DataFrame, day) -> DataFrame:
    """One row: ``day`` and the sum of allocated line amounts of its orders (0.00 when none)."""
    total = F.coalesce(F.round(F.sum("final_detail_amount"), 2), F.lit(0)).cast(SUM_TYPE)
    return lines_of_day(wide, day).agg(total.alias("gmv")).select(_day(day).alias("dt"), "gmv")


def gmv_by_hour(wide: DataFrame, day) -> DataFrame:
    """One day's allocated amounts by the two-digit UTC hour of order creation."""
    rows = lines_of_day(wide, day).withColumn("hr", utc_hour(F.col("create_time")))
    return rows.groupBy("hr").agg(_sum("final_detail_amount").alias("gmv"))


def gmv_paid_per_line(wide: DataFrame, day) -> DataFrame:
    """Legacy day figure: each order's amount paid summed once per line (0.00 when none)."""
    total = F.coalesce(F.sum("final_total_amount"), F.lit(0)).cast(SUM_TYPE)
    return lines_of_day(wide, day).agg(total.alias("gmv")).select(_day(day).alias("dt"), "gmv")


def _check_measure(measure: str) -> None:
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")


def hourly_day_over_day(dau: DataFrame, wide: DataFrame, measure: str, day) -> DataFrame:
    """Hourly values of ``measure`` for ``day`` ('today') and the day before ('yesterday').

    ``dau`` is the DAU table (one row per dt, mid with its first hour), ``wide``
    the wide fact. Both days come from one scan with a two-day filter.
    """
    _check_measure(measure)
    d = _day(day)
    label = F.when(F.col("dt") == d, F.lit(TODAY)).otherwise(F.lit(YESTERDAY))
    if measure == MEASURE_DAU:
        rows = dau.filter(F.col("dt").isin(d, F.date_sub(d, 1)))
        out = rows.groupBy(label.alias("day"), "hr").agg(F.count(F.lit(1)).cast(SUM_TYPE).alias("value"))
    else:
        rows = wide.filter(F.col("dt").isin(d, F.date_sub(d, 1))).withColumn("hr", utc_hour(F.col("create_time")))
        out = rows.groupBy(label.alias("day"), "hr").agg(_sum("final_detail_amount").alias("value"))
    return out


def hour_grid(spark: SparkSession) -> DataFrame:
    """The 48 (day, hr) cells of the two-day chart."""
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    days = F.array(F.lit(TODAY), F.lit(YESTERDAY))
    return spark.range(1).select(F.explode(days).alias("day")).select("day", F.explode(hours).alias("hr"))


def hourly_dense(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Fill a day-over-day series to all 24 hours of both days, with 0 where it has no value."""
    grid = hour_grid(spark)
    joined = grid.join(series, ["day", "hr"], "left")
    return joined.select("day", "hr", F.coalesce(F.col("value"), F.lit(0)).cast(SUM_TYPE).alias("value"))


def hour_map(hourly: DataFrame, value: str) -> Column:
    """Aggregate expression folding (hr, value) rows into one hr -> value map (empty when none)."""
    return F.map_from_entries(F.coalesce(F.collect_list(F.struct(F.col("hr"), F.col(value).cast(SUM_TYPE))), F.array()))


def hourly_maps(dau_hours: DataFrame, gmv_hours: DataFrame, day) -> DataFrame:
    """Two rows, 'dau' and 'order_amount', each with the map of one day's hourly values."""
    d = _day(day)
    dau_row = dau_hours.agg(hour_map(dau_hours, "dau").alias("hours")).select(
        F.lit(MEASURE_DAU).alias("series"), d.alias("dt"), "hours"
    )
    gmv_row = gmv_hours.agg(hour_map(gmv_hours, "gmv").alias("hours")).select(
        F.lit(MEASURE_ORDER_AMOUNT).alias("series"), d.alias("dt"), "hours"
    )
    return dau_row.unionByName(gmv_row)


def kpi_summary(dau_day: DataFrame, gmv_day: DataFrame, new_devices_value: Column = None) -> DataFrame:
    """The three headline rows (id, name, value) from one-row DAU and GMV results."""
    new_value = F.lit(LEGACY_NEW_DEVICES) if new_devices_value is None else new_devices_value
    dau = dau_day.select(F.lit(KPI_DAU[0]).alias("id"), F.lit(KPI_DAU[1]).alias("name"),
                         F.coalesce(F.col("dau"), F.lit(0)).cast(SUM_TYPE).alias("value"))
    new = dau_day.select(F.lit(KPI_NEW_MID[0]).alias("id"), F.lit(KPI_NEW_MID[1]).alias("name"),
                         new_value.cast(SUM_TYPE).alias("value"))
    gmv = gmv_day.select(F.lit(KPI_ORDER_AMOUNT[0]).alias("id"), F.lit(KPI_ORDER_AMOUNT[1]).alias("name"),
                         F.coalesce(F.round(F.col("gmv"), 2), F.lit(0)).cast(SUM_TYPE).alias("value"))
    return dau.unionByName(new).unionByName(gmv)


def keyword_match(name: Column, keyword: str) -> Column:
    """Every white-space token of ``keyword`` is a substring of the lower-cased name."""
    tokens = [t.lower() for t in (keyword or "").split()]
    lowered = F.lower(name)
    cond = F.lit(True)
    for token in tokens:
        cond = cond & F.coalesce(F.contains(lowered, F.lit(token)), F.lit(False))
    return cond


SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "create_time",
    "sku_id",
    "sku_name",
    "sku_num",
    "final_detail_amount",
    "user_gender",
    "user_age_group",
)


def sale_search(wide: DataFrame, day, keyword: str) -> DataFrame:
    """A day's sold lines whose SKU name holds every keyword token (case-insensitive)."""
    return lines_of_day(wide, day).filter(keyword_match(F.col("sku_name"), keyword)).select(*SALE_COLUMNS)


def sale_page(matches: DataFrame, start: int, size: int) -> DataFrame:
    """Rows ``start`` .. ``start + size - 1`` of the matches in line-id order, with the match total.

    Planned as a top-k of ``start + size`` rows; the total is a scalar
    subquery over the same matches.
    """
    if start < 0 or size <= 0:
        raise ValueError("start must be >= 0 and size > 0")
    total = matches.select(F.count(F.lit(1))).scalar()
    page = matches.orderBy("order_detail_id").offset(start).limit(size) if start else matches.orderBy("order_detail_id").limit(size)
    return page.select(*SALE_COLUMNS, total.alias("total"))


def sale_demographics(matches: DataFrame) -> DataFrame:
    """Count and share of the matches by buyer gender and by age group.

    One grouping-sets aggregation; every match counts once in each dimension,
    so the share divides by the sum over a dimension's few labels.
    """
    total = F.sum("lines").over(Window.partitionBy("_gid"))
    grouped = matches.groupingSets(
        [["user_gender"], ["user_age_group"]], "user_gender", "user_age_group"
    ).agg(F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("_gid"))
    dimension = F.when(F.col("_gid") == 1, F.lit("gender")).otherwise(F.lit("age_group"))
    label = F.when(F.col("_gid") == 1, F.col("user_gender")).otherwise(F.col("user_age_group"))
    return grouped.select(
        dimension.alias("dimension"), label.alias("label"), "lines", (F.col("lines") / total).cast("double").alias("share")
    )


def province_sales(wide_lines: DataFrame) -> DataFrame:
    """Units and allocated amount per province name (null name is its own group)."""
    return wide_lines.groupBy("province_name").agg(
        F.sum("sku_num").cast("long").alias("units"), _sum("final_detail_amount").alias("amount")
    )


def province_sales_by_day(wide_lines: DataFrame) -> DataFrame:
    """Units and allocated amount per order day and province name."""
    return wide_lines.groupBy("dt", "province_name").agg(
        F.sum("sku_num").cast("long").alias("units"), _sum("final_detail_amount").alias("amount")
    )


def brand_share_by_category(lines: DataFrame, day) -> DataFrame:
    """Revenue of each brand within each category, and its share of the category's revenue.

    The window runs over sums, of which there are no more than the catalog has pairs.
    """
    sums = lines.groupBy("category3_id", "category3_name", "tm_id", "tm_name").agg(_sum("final_detail_amount").alias("amount"))
    category = F.sum("amount").over(Window.partitionBy("category3_id")).cast("double")
    share = F.when(category != 0, F.col("amount").cast("double") / category)
    return sums.select(_day(day).alias("dt"), "category3_id", "category3_name", "tm_id", "tm_name", "amount", share.alias("share"))


def first_orders_by_hour(order_info: DataFrame, day) -> DataFrame:
    """First orders created on ``day`` by the hour of creation.

    Buyers who ordered before ``day`` count on the day of their first order only.
    """
    first = order_info.groupBy("user_id").agg(F.min(F.struct("create_time", "id")).alias("_first"))
    times = first.select(F.col("_first.create_time").alias("create_time")).filter(utc_date(F.col("create_time")) == _day(day))
    counts = times.groupBy(utc_hour(F.col("create_time")).alias("hr")).agg(F.count(F.lit(1)).alias("first_orders"))
    return counts.select(_day(day).alias("dt"), "hr", "first_orders")


def brand_repurchase(order_info: DataFrame, order_detail: DataFrame, brands: DataFrame) -> DataFrame:
    """Buyers per brand, and how many of them have the brand in two orders or more.

    ``brands`` gives ``tm_id`` and ``tm_name`` of each SKU ``id``. Several lines of a brand in
    one order, and copies of lines, are one order of the brand.
    """
    sku = brands.withColumnRenamed("id", "_k_id")
    lines = order_detail.join(sku, order_detail["sku_id"] == sku["_k_id"], "left")
    branded = lines.select("order_id", "tm_id", "tm_name").distinct()
    headers = order_info.select(F.col("id").alias("order_id"), "user_id").distinct()
    buyers = branded.join(headers, "order_id").groupBy("tm_id", "tm_name", "user_id").agg(F.count(F.lit(1)).alias("_orders"))
    counted = buyers.groupBy("tm_id", "tm_name").agg(
        F.count("user_id").alias("buyers"),
        F.count(F.when(F.col("_orders") > 1, F.col("user_id"))).alias("repeat_buyers"),
    )
    rate = F.when(F.col("buyers") > 0, F.col("repeat_buyers").cast("double") / F.col("buyers"))
    return counted.select("tm_id", "tm_name", "buyers", "repeat_buyers", rate.alias("repeat_rate"))


def sale_detail_daily(lines: DataFrame, users: DataFrame, skus: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, orders and amount per day, buyer and SKU, with the current attributes of both.

    Ages are taken on the day of the order. Unknown buyers, SKUs and categories leave nulls.
    """
    per_order = lines.groupBy("dt", "user_id", "sku_id", "order_id").agg(
        F.sum("sku_num").alias("sku_num"), _sum("final_detail_amount").alias("order_amount"))
    sold = per_order.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").alias("sku_num"), F.count(F.lit(1)).alias("order_count"), _sum("order_amount").alias("order_amount"))
    buyers = users.select(F.col("id").alias("user_id"), F.col("gender_name").alias("user_gender"), "birthday", "user_level")
    names = categories.select(F.col("id").alias("sku_category3_id"), F.col("name").alias("sku_category3_name"))
    items = skus.select(F.col("id").alias("sku_id"), "sku_name", "spu_id", F.col("tm_id").alias("sku_tm_id"),
                        F.col("category3_id").alias("sku_category3_id")).join(names, "sku_category3_id", "left")
    return sold.join(buyers, "user_id", "left").join(items, "sku_id", "left").select(
        "dt", "user_id", "sku_id", "user_gender", age_years(F.col("birthday"), F.col("dt")).alias("user_age"), "user_level", "sku_name",
        "spu_id", "sku_tm_id", "sku_category3_id", "sku_category3_name", "sku_num", "order_count", "order_amount")
