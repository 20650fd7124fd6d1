"""The warehouse's derived tables, built lazily from one folder of raw tables.

Each property returns a DataFrame plan; nothing runs until an action. A
caller that needs the same table in several actions should write it (see
``plans.jobs``) rather than recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import dimensions as dims
from shopflow.operators import logs
from shopflow.operators import orders as ords
from shopflow.operators import reports
from shopflow.plans import defaults
from shopflow.session import prepare
from shopflow.sources.tables import Tables


class Warehouse:
    """Derived tables over the raw tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, as_of=defaults.AS_OF):
        self.spark = prepare(spark)
        self.raw = Tables(spark, folder)
        self.as_of = as_of

    # dimensions
    def provinces(self) -> DataFrame:
        """Current provinces, broadcast when the version log is within the size bound."""
        return dims.bounded(dims.dim_province(self.raw.base_province), self.raw.base_province)

    def users(self) -> DataFrame:
        return dims.dim_user(self.raw.user_info, self.as_of)

    def skus(self) -> DataFrame:
        """Current SKUs with names, broadcast when the SKU version log is within the size bound."""
        r = self.raw
        return dims.bounded(dims.dim_sku(r.sku_info, r.spu_info, r.base_trademark, r.base_category3), r.sku_info)

    def brand_skus(self) -> DataFrame:
        """SKU id -> brand id and name only (current SKU and brand)."""
        r = self.raw
        sku = dims.current_sku(r.sku_info).select("id", "tm_id")
        brand = dims.dim_trademark(r.base_trademark).withColumnRenamed("tm_id", "_t_id")
        named = sku.join(dims.bounded(brand, r.base_trademark), sku["tm_id"] == brand["_t_id"], "left")
        return dims.bounded(named.select("id", "tm_id", "tm_name"), r.sku_info)

    # facts
    def enriched_orders(self) -> DataFrame:
        return ords.enrich_orders(self.raw.order_info, self.provinces(), self.users())

    def enriched_lines(self) -> DataFrame:
        return ords.enrich_lines(self.raw.order_detail, self.skus())

    def wide(self) -> DataFrame:
        return ords.order_wide(self.enriched_orders(), self.raw.order_detail, self.skus())

    def allocated(
        self,
        closing_rule: str = ords.CLOSE_ON_LIST_TOTAL,
        days=None,
        window_range=None,
        header_extras=ords.JOIN_HEADER_EXTRAS,
        line_extras=ords.JOIN_LINE_EXTRAS,
    ) -> DataFrame:
        """Lines with a header, the header's time and totals, and the allocated amount.

        ``days`` = (first, last) restricts the orders to those created on
        those UTC days before anything is joined or allocated, and
        ``window_range`` = (start, end) to those of the brand series' windows
        in that range; the extras name the other header and line columns to carry.
        """
        headers, lines = self.raw.order_info, self.raw.order_detail
        if days is not None:
            headers = ords.created_between(headers, days[0], days[1])
        if window_range is not None:
            headers = reports.created_for_range(headers, *window_range)
        if days is not None or window_range is not None:
            lines = ords.lines_of(lines, headers)
        joined = ords.order_line_join(headers, lines, header_extras, line_extras)
        return ords.allocate(joined, closing_rule)

    def brand_lines(self, window_range=None) -> DataFrame:
        """Allocated lines with the brand of their current SKU."""
        lines = self.allocated(window_range=window_range, header_extras=(), line_extras=("sku_id",))
        brands = self.brand_skus().withColumnRenamed("id", "_k_id")
        return lines.join(brands, lines["sku_id"] == brands["_k_id"], "left").drop("_k_id")

    def buyer_lines(self, days=None) -> DataFrame:
        """Allocated lines with the buyer's gender label and age group."""
        lines = self.allocated(days=days, header_extras=("user_id",), line_extras=("sku_id", "sku_name"))
        return ords.add_buyer(lines, self.users())

    def province_lines(self) -> DataFrame:
        """Allocated lines with the province name of their header."""
        lines = self.allocated(header_extras=("province_id",), line_extras=())
        return ords.add_province(lines, self.provinces())

    def brand_series(self, window_range=None) -> DataFrame:
        """Brand revenue per window, complete for the windows that start in the range (all by default)."""
        return reports.brand_stat(self.brand_lines(window_range))

    def dau(self) -> DataFrame:
        return logs.daily_active(self.raw.app_log)
