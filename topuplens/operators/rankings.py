"""Province rankings over the per-province success rates.

Each is a top-k: Spark keeps the best k rows per task and merges them, so no
full sort of the provinces happens. Ties are broken by province name in
code-point order, which is how Spark compares strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(top: DataFrame, *order) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank)


def top_provinces_by_orders(rates: DataFrame, k: int = 10) -> DataFrame:
    order = (F.col("orders").desc(), F.col("province").asc())
    top = rates.orderBy(*order).limit(k)
    return _ranked(top, *order).select("rank", "province", "orders", "successes", "success_rate")


def first_provinces_by_name(rates: DataFrame, k: int = 10) -> DataFrame:
    return rates.orderBy(F.col("province").asc()).limit(k).select("province", "success_rate")


def lowest_success_provinces(rates: DataFrame, k: int = 10) -> DataFrame:
    order = (F.col("success_rate").asc(), F.col("province").asc())
    top = rates.orderBy(*order).limit(k)
    return _ranked(top, *order).select("rank", "province", "success_rate")
