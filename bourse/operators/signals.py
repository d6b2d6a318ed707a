"""Trading signals per bar: moving-average crossovers and runs of institutional trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.windows import add_rolling, bars, last_n
from bourse.operators.indicators import INVESTOR_KINDS, net_shares

#: Averages this close to each other, relative to their size, count as equal.
SAME_AVERAGE = 1e-9


def crossing(panel: DataFrame, fast: int, slow: int, name: str = "sma_cross") -> DataFrame:
    """Add ``name``: 1 on the bar where the fast average of close rises above the slow one, -1 where it falls below, else 0.

    Null until both averages exist here and on the previous bar.
    """
    panel = add_rolling(panel, [("__fast", "mean", "close", fast), ("__slow", "mean", "close", slow)])
    gap = F.col("__fast") - F.col("__slow")
    same = F.abs(gap) <= SAME_AVERAGE * F.greatest(F.abs("__fast"), F.abs("__slow"))
    panel = panel.withColumn("__side", F.when(same, 0).otherwise(F.signum(gap).cast("int")))
    side, before = F.col("__side"), F.lag("__side").over(bars())
    cross = F.when(side.isNotNull() & before.isNotNull(), F.when(side != before, side).otherwise(0))
    return panel.withColumn(name, cross).drop("__fast", "__slow", "__side")


def trade_run(kind: str, days: int) -> F.Column:
    """1 (or -1) after ``days`` bars of net buying (or selling) in a row by a kind of investor, else 0.

    A bar without flows ends the run.
    """
    net = F.col(net_shares(kind))
    in_a_row = lambda traded: F.count(F.when(traded, 1)).over(last_n(days)) == days
    return F.when(in_a_row(net > 0), 1).when(in_a_row(net < 0), -1).otherwise(0)


def cross_signals(panel: DataFrame, fast: int = 20, slow: int = 60, days: int = 3) -> DataFrame:
    """The panel with ``sma_cross`` (see :func:`crossing`) and a ``*_signal`` per kind of investor (see :func:`trade_run`)."""
    return crossing(panel, fast, slow).withColumns({f"{kind}_signal": trade_run(kind, days) for kind in INVESTOR_KINDS})
