"""Buyer attributes: age in whole 365-day years, age group and gender label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-group labels shown on the dashboard: 20 and under, 21 to 30, over 30.
AGE_UNDER_20 = "20岁及以下"
AGE_21_TO_30 = "21岁到30岁"
AGE_OVER_30 = "30岁以上"

# Gender labels: male for the code 'M', female for anything else.
GENDER_MALE = "男"
GENDER_FEMALE = "女"


def as_date(value) -> Column:
    """A date literal from a date or 'yyyy-MM-dd' text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def age_years(birthday: Column, as_of) -> Column:
    """Whole 365-day years from ``birthday`` to ``as_of`` (floor, may be negative)."""
    days = F.datediff(as_date(as_of), birthday)
    return ((days - F.pmod(days, F.lit(365))) / F.lit(365)).cast("int")


def age_group(age: Column) -> Column:
    """Under 20, over 30, else 21 to 30; a null age gives null."""
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 20, F.lit(AGE_UNDER_20))
        .when(age > 30, F.lit(AGE_OVER_30))
        .otherwise(F.lit(AGE_21_TO_30))
    )


def gender_label(gender: Column) -> Column:
    """Male label only for exactly 'M'; every other value, null included, is female."""
    return F.when(F.coalesce(gender == F.lit("M"), F.lit(False)), F.lit(GENDER_MALE)).otherwise(F.lit(GENDER_FEMALE))
