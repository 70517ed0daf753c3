"""Expressions for dollar amounts. Sums use decimals so totals do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def to_decimal(amount: str) -> Column:
    """Cast `amount` to decimal(28, 9), returning null if it is NaN, infinite or has over 19 integer digits."""
    return expr(f"try_cast({amount} AS decimal(28, 9))")


def decimal_sum(amount: str = "meter_increment", where: str | None = None) -> Column:
    """Sum the finite amounts as decimals, optionally filtered by `where`. Return null if there are none."""
    return F.sum(to_decimal(f"if({where}, {amount}, NULL)" if where else amount))


def dollars_or_zero(total: Column) -> Column:
    """Cast a decimal total to double for output, replacing null with 0."""
    return coalesce(total.cast("double"), lit(0.0))


def finite_or_null(value: str) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    return expr(f"if(abs({value}) < double('Infinity'), {value}, NULL)")
