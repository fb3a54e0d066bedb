"""The province dimension: a header-less text file of ``code name`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.dimension import code_token, is_blank, name_token


def read_dimension_text(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a dimension text file (1-based), as ``(line_no, line)``.

    The file is small and fixed, so it is read whole to keep line order.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", "\r?\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line with its code and name tokens, nothing trimmed."""
    line = F.col("line")
    return lines.where(~is_blank(line)).select(
        "line_no",
        code_token(line).alias("province_code"),
        name_token(line).alias("province"),
    )


def last_wins(lines: DataFrame) -> DataFrame:
    """The code-to-name map: the line with the largest line number wins for a code.

    A trailing space changes nothing, and a non-blank line without a name
    fails the run.
    """
    tokens = split_lines(lines).withColumn(
        "province", F.when(F.col("province") != "", F.col("province"))
    )
    checked = tokens.where(
        F.when(
            F.col("province").isNull(),
            F.raise_error(F.concat(F.lit("province line without a name: "), F.col("line_no").cast("string"))),
        ).otherwise(F.lit(True))
    )
    return checked.groupBy("province_code").agg(
        F.max_by("province", "line_no").alias("province")
    )


def shared_names(dimension: DataFrame) -> DataFrame:
    """Rows of the code-to-name map whose name is reached by more than one code.

    Reports group by name, so such codes are merged in them; ``codes`` says
    how many codes share the name. The counts are joined back per name rather
    than gathered into lists, so no name's codes are collected in one place.
    """
    counts = dimension.groupBy("province").agg(F.count(F.lit(1)).alias("codes")).where(F.col("codes") > 1)
    return dimension.join(counts, "province").select("province", "province_code", "codes")
