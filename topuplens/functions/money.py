"""Money amounts: fee text to a decimal, and the revenue a notification adds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits, then optionally a point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def fee_amount(text: Column) -> Column:
    """The fee as DECIMAL(18,2), rounded half up; null unless a plain decimal.

    The cast itself rounds half up ('19.995' gives 20.00). A number too large
    for the type is null as well.
    """
    return F.when(is_plain_decimal(text), text.try_cast(MONEY_TYPE))


def success_flag(result_code: Column, success_code: str) -> Column:
    """1 when the result code is exactly the success code, 0 otherwise, null when absent."""
    return (result_code == F.lit(success_code)).cast("int")


def successful_amount(success: Column, fee: Column) -> Column:
    """The fee for a success, 0.00 for a failure; null when success is unknown."""
    return F.when(success == 1, fee).when(success == 0, F.lit(0).cast(MONEY_TYPE))
