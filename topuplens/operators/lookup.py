"""Attaching province names by code.

Spark picks the join from the dimension's measured size: a broadcast while it is small, and
otherwise a shuffled join, in which adaptive execution splits the hot codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def province_lookup(
    df: DataFrame,
    dimension: DataFrame,
    code: str = "province_code",
) -> DataFrame:
    """Add ``province`` to every row; null when the code is missing or unknown.

    Codes match exactly as text. No row is lost or repeated: the dimension has
    one row per code.
    """
    dim = dimension.select(
        F.col("province_code").alias("_dim_code"), F.col("province").alias("province")
    )
    joined = df.join(dim, F.col(code) == F.col("_dim_code"), "left")
    return joined.drop("_dim_code")
