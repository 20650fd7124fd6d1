"""Money arithmetic in exact integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """An amount with two decimals as whole cents (bigint)."""
    return (amount * F.lit(100)).cast("long")


def from_cents(value: Column, precision: int = 16) -> Column:
    """Whole cents back to a two-decimal amount."""
    return (value.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def half_up_share(part_cents: Column, paid_cents: Column, total_cents: Column) -> Column:
    """round_half_up(part * paid / total) in cents, or 0 when total is 0.

    Computed as (2*part*paid + total) div (2*total) over decimal(38,0), which
    is exact for non-negative amounts and cannot overflow.
    """
    part = part_cents.cast("decimal(38,0)")
    paid = paid_cents.cast("decimal(38,0)")
    total = total_cents.cast("decimal(38,0)")
    numerator = F.lit(2).cast("decimal(38,0)") * part * paid + total
    divisor = F.nullif(total * 2, F.lit(0).cast("decimal(38,0)"))
    share = (numerator - F.pmod(numerator, divisor)) / divisor
    return F.when(total_cents == 0, F.lit(0).cast("long")).otherwise(share.cast("long"))


def round_cents(amount: Column, precision: int = 26) -> Column:
    """Round half up to cents."""
    return F.round(amount, 2).cast(f"decimal({precision},2)")
