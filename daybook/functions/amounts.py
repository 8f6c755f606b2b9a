"""Column expressions for floating-point amounts and their conversion to decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, signum
from pyspark.sql.types import DecimalType

from daybook.schemas import MONEY


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def to_money(amount: Column, column_type: DecimalType = MONEY) -> Column:
    """Cast ``amount`` to ``column_type``, rounding half away from zero. Return null on overflow.

    Rounding to seven decimal places first removes floating-point error: 1.65 * 0.9 is
    1.4849999999999999 as a double, but must be stored as 1.49.
    """
    return amount.try_cast(DecimalType(38, 7)).try_cast(column_type)


def signed_log(amount: Column) -> Column:
    """Apply a signed ``log1p`` transform, which handles zero and negative amounts (refunds)."""
    return signum(amount) * log1p(F.abs(amount))
