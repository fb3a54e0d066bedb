"""Success rates rounded half up on the exact ratio, as numbers and as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_rate(successes: Column, orders: Column, scale: int = 2) -> Column:
    """successes / orders rounded half up to ``scale`` decimals, as DOUBLE.

    The rounding is done in integers, so ratios such as 29/200 land on 0.15
    rather than on the binary double just below it.
    """
    unit = 10**scale
    scaled = F.floor((successes * (2 * unit) + orders) / (orders * 2))
    return F.when(orders > 0, (scaled / F.lit(unit)).cast("double"))


def rate_text(rate: Column, scale: int = 2) -> Column:
    """A rate written with exactly ``scale`` decimals and a leading digit."""
    return F.format_string(f"%.{scale}f", rate)


def failure_count(orders: Column, successes: Column) -> Column:
    return orders - successes
