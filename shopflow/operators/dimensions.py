"""Dimension tables kept from version logs (type 1: the current row per key).

A version log row carries ``seq`` (its position in the change feed), ``op``
and the row after the change. The current row of a key is its non-delete
version with the highest ``seq``: a delete is ignored, so a deleted key keeps
its last other version. This equals applying the versions in ``seq`` order as
inserts-or-replaces, and replaying a version changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.labels import age_group, age_years, gender_label

DELETE = "delete"

PROVINCE_COLUMNS = ("id", "name", "area_code", "iso_code", "iso_3166_2")
CATEGORY_COLUMNS = ("id", "name", "category2_id")
TRADEMARK_COLUMNS = ("tm_id", "tm_name")
SPU_COLUMNS = ("id", "spu_name")
SKU_COLUMNS = ("id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time")
USER_COLUMNS = ("id", "user_level", "birthday", "gender")


# A dimension is broadcast to the fact side only when its version log has at
# most this many rows (an upper bound of its current rows); larger ones are
# joined by shuffle, with adaptive skew splitting.
BROADCAST_MAX_ROWS = 500_000


def bounded(dimension: DataFrame, versions: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dimension`` marked for broadcast when ``versions`` holds at most ``max_rows`` rows.

    Counting the version log reads no columns; its row count bounds the
    number of current rows, so the broadcast size is checked, not assumed.
    Beyond the bound the dimension is returned as is and Spark plans a
    shuffle join.
    """
    return F.broadcast(dimension) if versions.count() <= max_rows else dimension


def not_deleted(versions: DataFrame) -> Column:
    """Versions that count: any op but an exact 'delete' (a null op counts)."""
    return ~F.coalesce(F.col("op") == F.lit(DELETE), F.lit(False))


def current_rows(versions: DataFrame, key: str, columns, order: str = "seq") -> DataFrame:
    """The highest-``order`` non-delete version of each ``key``, with ``columns``.

    One aggregation keyed on ``key``: versions are combined map-side before
    the shuffle, so a key with many versions costs one row per task.
    """
    values = [c for c in columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)) if values else None
    live = versions.filter(not_deleted(versions))
    if latest is None:
        return live.select(key).distinct()
    return live.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in values])


def dim_province(base_province: DataFrame) -> DataFrame:
    """Current name, area code and ISO codes per province id."""
    return current_rows(base_province, "id", PROVINCE_COLUMNS)


def dim_category(base_category3: DataFrame) -> DataFrame:
    """Current name and parent per level-3 category id."""
    return current_rows(base_category3, "id", CATEGORY_COLUMNS)


def dim_trademark(base_trademark: DataFrame) -> DataFrame:
    """Current name per brand id (a null name stays null)."""
    return current_rows(base_trademark, "tm_id", TRADEMARK_COLUMNS)


def dim_spu(spu_info: DataFrame) -> DataFrame:
    """Current name per product id."""
    return current_rows(spu_info, "id", SPU_COLUMNS)


def user_attributes(users: DataFrame, as_of) -> DataFrame:
    """Add ``age_group`` and ``gender_name`` to user rows, with age taken at ``as_of``."""
    return users.withColumn("age_group", age_group(age_years(F.col("birthday"), as_of))).withColumn(
        "gender_name", gender_label(F.col("gender"))
    )


def dim_user(user_info: DataFrame, as_of) -> DataFrame:
    """Current user rows with an age group and a gender label."""
    return user_attributes(current_rows(user_info, "id", USER_COLUMNS), as_of)


def current_sku(sku_info: DataFrame) -> DataFrame:
    """Current SKU rows, without names."""
    return current_rows(sku_info, "id", SKU_COLUMNS)


def sku_names(skus: DataFrame, categories: DataFrame, trademarks: DataFrame, spus: DataFrame) -> DataFrame:
    """Add category, product and brand names to SKU rows by three independent lookups.

    Each lookup is a left join against a current dimension, so a miss or a
    null key leaves only its own name null. Callers pass the lookups through
    :func:`bounded` so that small catalogs are broadcast.
    """
    cat = categories.select(F.col("id").alias("_c_id"), F.col("name").alias("category3_name"))
    spu = spus.select(F.col("id").alias("_s_id"), "spu_name")
    brand = trademarks.select(F.col("tm_id").alias("_t_id"), "tm_name")
    return (
        skus.join(cat, skus["category3_id"] == cat["_c_id"], "left")
        .join(spu, skus["spu_id"] == spu["_s_id"], "left")
        .join(brand, skus["tm_id"] == brand["_t_id"], "left")
        .drop("_c_id", "_s_id", "_t_id")
    )


def dim_sku(sku_info: DataFrame, spu_info: DataFrame, base_trademark: DataFrame, base_category3: DataFrame) -> DataFrame:
    """Current SKU rows with category, product and brand names copied in."""
    named = sku_names(
        current_sku(sku_info),
        bounded(dim_category(base_category3), base_category3),
        bounded(dim_trademark(base_trademark), base_trademark),
        bounded(dim_spu(spu_info), spu_info),
    )
    return named.select(*SKU_COLUMNS, "category3_name", "spu_name", "tm_name")


def sku_snowflake(sku_info: DataFrame, spu_info: DataFrame, base_trademark: DataFrame, base_category3: DataFrame) -> DataFrame:
    """Each current SKU's category, product and brand names."""
    return dim_sku(sku_info, spu_info, base_trademark, base_category3).select("id", "category3_name", "spu_name", "tm_name")


def current_sku_for_keys(sku_info: DataFrame, keys) -> DataFrame:
    """Current SKU rows restricted to a list of ids (repeats and nulls ignored).

    The id list becomes an ``IN`` filter that reaches the scan before the
    version resolution, so only the listed keys' versions are read.
    """
    wanted = sorted({int(k) for k in keys if k is not None})
    if not wanted:
        return current_sku(sku_info.limit(0))
    return current_sku(sku_info.filter(F.col("id").isin(wanted)))


def periods(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` to the versions that were in effect for any time.

    A version holds from its ``op_ts`` until any version of the same key with a higher ``seq`` begins; the
    last one has no end. Deletes neither end nor start a period. Order of input doesn't matter.
    """
    later = Window.partitionBy(key).orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    dated = versions.where(not_deleted(versions)).withColumn("valid_from", F.col("op_ts")).withColumn("valid_to", F.min("op_ts").over(later))
    return dated.where("valid_to is null or valid_from < valid_to")


def in_effect(period: DataFrame, at: Column) -> Column:
    """Whether a period covers all time just before ``at``."""
    return (period["valid_from"] < at) & (period["valid_to"].isNull() | (period["valid_to"] >= at))
