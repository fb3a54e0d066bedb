"""Jobs over the province dimension file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.sources.dimension import last_wins, shared_names, split_lines
from topuplens.sources.tables import read_table


def split_dimension_line(spark: SparkSession, folder: str) -> DataFrame:
    return split_lines(read_table(spark, folder, "province_lines"))


def dimension_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    return last_wins(read_table(spark, folder, "province_lines"))


def province_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Province names reached by more than one code, with each of those codes."""
    return shared_names(dimension_last_wins(spark, folder))
