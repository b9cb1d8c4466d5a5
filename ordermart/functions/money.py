"""Money: doubles to cents, and exactly rounded ratios of decimals.

A double price becomes DECIMAL(10,2) the way a person reads it: take its
shortest decimal text and round half away from zero to cents (1.005 gives
1.01).  Spark's double-to-decimal cast does exactly that; ``try_cast`` turns a
value that does not fit (or NaN and infinities) into null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import LINE_REVENUE, PRICE


def to_price(price: Column) -> Column:
    """Double price to DECIMAL(10,2); null when it does not fit."""
    return price.try_cast(PRICE)


def to_line_revenue(price: Column, quantity: Column) -> Column:
    """Double ``price * quantity`` rounded to DECIMAL(12,2); null when it does not fit.

    The product is taken in double precision first, so 1.005 x 3 is
    3.0149999999999997 and gives 3.01.
    """
    return (price * quantity.cast("double")).try_cast(LINE_REVENUE)


def rounded_ratio(numerator: Column, denominator: Column, places: int,
                  precision: int = 22) -> Column:
    """``numerator / denominator`` rounded once, half away from zero.

    Both arguments are exact (decimals with at most six places, or integers).
    The quotient is truncated with exact decimal arithmetic and the remainder
    decides the last step, so there is no intermediate rounding: 10,000 lines
    of 0.01 and 10,001 of 0.00 average to 0.00.  Null when the denominator is
    null or zero.
    """
    num = numerator.cast("decimal(38,6)") * F.lit(10 ** places).cast("decimal(12,0)")
    den = F.when(denominator != 0, denominator.cast("decimal(38,6)"))
    rem = num % den
    truncated = ((num - rem) / den).cast("decimal(38,0)")
    away = F.when(F.abs(rem) * 2 >= F.abs(den), F.signum(num) * F.signum(den)).otherwise(F.lit(0.0))
    units = truncated + away.cast("decimal(38,0)")
    return (units / F.lit(10 ** places)).try_cast(f"decimal({precision},{places})")


def line_mean(total: Column, lines: Column) -> Column:
    """Mean per line as a double: ``total / lines`` (null without lines)."""
    return F.when(lines > 0, total.cast("double") / lines.cast("double"))
