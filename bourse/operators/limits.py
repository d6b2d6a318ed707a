"""Daily price limits: the ticks nearest to 10% above and below the previous close."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.windows import bars

#: Price from which a tick holds, the tick, and how many of them make up one unit of money.
TICKS = [("1000", "5", "0.2"), ("500", "1", "1"), ("100", "0.5", "2"), ("50", "0.1", "10"), ("10", "0.05", "20"), ("0", "0.01", "100")]
EXACT = "decimal(28,10)"


def _on_tick(price: Column, nearest) -> Column:
    """``price`` (decimal) moved to a tick by ``nearest`` (floor or ceil).

    The bounds between tick sizes are multiples of both sizes, so the price
    reached is a tick price even when it lies on a bound.
    """
    reached = F.lit(None).cast("double")
    for bound, tick, per_unit in reversed(TICKS):
        at = (nearest(price * F.lit(Decimal(per_unit))) * F.lit(Decimal(tick))).cast("double")
        reached = F.when(price >= F.lit(Decimal(bound)), at).otherwise(reached)
    return reached


def limit_moves(prices: DataFrame) -> DataFrame:
    """Every bar with ``prev_close``, ``limit_up``, ``limit_down`` and ``move`` added.

    ``move`` is ``up`` or ``down`` when the bar closed at or beyond that limit,
    else ``none``. A first bar and one after a close that is null or not above
    0 have no limits and no move.
    """
    exact = F.col("prev_close").try_cast(EXACT)
    usable = F.col("prev_close") > 0
    limits = prices.withColumn("prev_close", F.lag("close").over(bars())).withColumns(
        {
            "limit_up": F.when(usable, _on_tick(exact * F.lit(Decimal("1.1")), F.floor)),
            "limit_down": F.when(usable, _on_tick(exact * F.lit(Decimal("0.9")), F.ceil)),
        }
    )
    close, before = F.col("close"), F.col("prev_close")
    move = (
        F.when(close.isNull() | F.col("limit_up").isNull(), None)
        .when((close >= F.col("limit_up")) & (close > before), "up")
        .when((close <= F.col("limit_down")) & (close < before), "down")
        .otherwise("none")
    )
    return limits.withColumn("move", move)
