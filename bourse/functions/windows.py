"""Per-ticker bar windows and a scalable linear recurrence.

Frames count bars (rows), not calendar days, and include the current bar. A
rolling value is null until its frame holds ``n`` bars, and whenever one of
them is null; :func:`full` builds that guard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "ticker"
ORDER = "date"


def bars(key: str = KEY, order: str = ORDER) -> WindowSpec:
    """All bars of a ticker in date order."""
    return Window.partitionBy(key).orderBy(order)


def last_n(n: int, key: str = KEY, order: str = ORDER) -> WindowSpec:
    """The current bar and the ``n - 1`` before it."""
    return bars(key, order).rowsBetween(-(n - 1), 0)


def running(key: str = KEY, order: str = ORDER) -> WindowSpec:
    """Every bar up to and including the current one."""
    return bars(key, order).rowsBetween(Window.unboundedPreceding, 0)


def full(x: Column, n: int, key: str = KEY, order: str = ORDER) -> Column:
    """True when the last ``n`` bars all hold a non-null ``x``."""
    return F.count(x).over(last_n(n, key, order)) == n


def rolling(agg: Column, x: Column, n: int, key: str = KEY, order: str = ORDER) -> Column:
    """``agg`` over the last ``n`` bars, null unless all ``n`` values are present."""
    return F.when(full(x, n, key, order), agg.over(last_n(n, key, order)))


def with_sql(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns given as SQL text.

    Python sends such a column to Spark in one piece, and one built of functions call by
    call, which for the hundreds of expressions of a snapshot takes longer than planning them.
    """
    return df.withColumns({name: F.expr(text) for name, text in columns.items()}) if columns else df


def _block_size(decay: float, limit: int = 512) -> int:
    """Bars per block so that ``decay ** -block`` stays far from overflow."""
    if decay >= 1.0:
        return limit
    return max(1, min(limit, int(300.0 / -math.log(decay))))


def linear_recurrence(
    df: DataFrame,
    adds: Mapping[str, Column],
    decays: Column,
    decay: float,
    key: str = KEY,
    order: str = ORDER,
) -> DataFrame:
    """Add one column per ``adds`` entry: ``y_t = m_t * y_(t-1) + c_t`` per ``key``.

    ``y`` before the first row is 0, ``c_t`` is the entry's column (null
    counts as 0) and ``m_t`` is ``decay`` where ``decays`` holds, else 1 (the
    value carries over unchanged). This is the exponential smoothing behind
    EMA and RSI; outputs that share ``decays`` and ``decay`` are solved
    together.

    The recurrence is solved as a blocked prefix scan: each ticker's rows are
    cut into blocks of ``B`` bars; inside a block a running sum gives the
    zero-seeded result ``decay**K_t * sum(c_j * decay**-K_j)`` (``K`` counts
    decaying bars, at most ``B``, so the powers stay finite); a block's first
    row folds the results of the full blocks before it (``rows / B`` entries)
    into the value carried in, which every row of the block adds with its
    decay. All steps are windows on one partitioning by ``key`` and one sort,
    so the input is read and shuffled once.
    """
    if not 0.0 <= decay <= 1.0:
        raise ValueError("decay must lie in [0, 1]")
    m = decays.cast("boolean")
    outs = list(adds)
    cs = {o: F.coalesce(adds[o].cast("double"), F.lit(0.0)) for o in outs}
    if decay == 0.0:
        # y is the latest c of a decaying row; other rows carry it.
        return df.withColumns(
            {
                o: F.coalesce(F.last(F.when(m, cs[o]), ignorenulls=True).over(running(key, order)), F.lit(0.0))
                for o in outs
            }
        )
    size, d = _block_size(decay), f"{float(decay)!r}D"
    partition, so_far = f"OVER (PARTITION BY `{key}`", "ROWS BETWEEN UNBOUNDED PRECEDING AND"
    in_block = f"{partition}, __lr_blk ORDER BY `{order}` {so_far} CURRENT ROW)"
    # The same order as within the blocks, so that it needs no sort of its own.
    earlier = f"{partition} ORDER BY __lr_blk, `{order}` {so_far} 1 PRECEDING)"
    n = range(len(outs))
    staged = df.withColumns(
        {"__lr_rn": F.row_number().over(bars(key, order)) - 1, "__lr_m": m, **{f"__lr_c{i}": cs[o] for i, o in enumerate(outs)}}
    )
    staged = with_sql(staged, {"__lr_blk": f"cast(floor(__lr_rn / {size}) AS int)"})
    staged = with_sql(staged, {"__lr_k": f"sum(if(__lr_m, 1, 0)) {in_block}"})
    staged = with_sql(staged, {f"__lr_l{i}": f"pow({d}, __lr_k) * sum(__lr_c{i} * pow({d}, -__lr_k)) {in_block}" for i in n})
    end = f"named_struct('k', __lr_k, {', '.join(f"'l{i}', __lr_l{i}" for i in n)})"
    staged = with_sql(staged, {"__lr_ends": f"collect_list(CASE WHEN __lr_rn % {size} = {size - 1} THEN {end} END) {earlier}"})
    fold = f"aggregate(__lr_ends, 0D, (y, past) -> y * pow({d}, past.k) + past.l%d)"
    staged = with_sql(staged, {f"__lr_y{i}": f"first(CASE WHEN __lr_rn % {size} = 0 THEN {fold % i} END) {in_block}" for i in n})
    solved = with_sql(staged, {o: f"__lr_l{i} + __lr_y{i} * pow({d}, __lr_k)" for i, o in enumerate(outs)})
    return solved.drop(*[f"__lr_{x}" for x in ("rn", "m", "blk", "k", "ends", *(f"{x}{i}" for x in "cly" for i in n))])


# ---------------------------------------------------------------- rolling statistics
#
# Spark evaluates a sliding ROWS frame by re-aggregating the whole frame for
# every row, so a 252-bar window costs 252 updates per bar. The helpers below
# give the same values with a constant amount of work per bar where that is
# exact enough: sums, means and counts are differences of running totals
# (exact bigint totals for integer columns, double totals for prices), and
# minima and maxima are built by doubling (a window of 2k bars is two
# overlapping windows of k bars, joined with one ``lag``), so a 252-bar
# extreme takes eight lags. Inputs that are not finite are left out of the
# totals and counted, so they spoil only the windows that hold them. The sample standard deviation keeps Spark's
# sliding, numerically stable aggregate, so a constant window gives exactly 0.

INTEGRAL = ("bigint", "int", "smallint", "tinyint")


def _tot(name: str, kind: str) -> str:
    return f"__tot_{kind}_{name}"


def add_rolling(
    df: DataFrame,
    specs: list[tuple[str, str, str, int]],
    key: str = KEY,
    order: str = ORDER,
) -> DataFrame:
    """Add rolling statistics ``(out, stat, column, n)`` over the last ``n`` bars.

    ``stat`` is ``sum``, ``mean``, ``std`` (sample), ``min``, ``max`` or
    ``count``. Except for ``count``, a value is null unless all ``n`` bars
    hold a non-null input; the sum and mean of bars that are not all finite is NaN. Integer columns are summed exactly as bigint.
    """
    types = dict(df.dtypes)
    over = f"OVER (PARTITION BY `{key}` ORDER BY `{order}`"
    totals: dict[str, str] = {}
    for c in sorted({c for _, _, c, _ in specs}):
        totals[_tot(c, "n")] = f"count(`{c}`)"
        if not any(stat in ("sum", "mean") for _, stat, of, _ in specs if of == c):
            continue
        if types[c] in INTEGRAL:
            totals[_tot(c, "s1")] = f"sum(cast(`{c}` AS bigint))"
        else:
            finite = f"abs(cast(`{c}` AS double)) < double('Infinity')"
            totals[_tot(c, "s1")] = f"sum(CASE WHEN {finite} THEN cast(`{c}` AS double) END)"
            totals[_tot(c, "odd")] = f"count(CASE WHEN NOT {finite} THEN 1 END)"
    out = with_sql(df, {name: f"{total} {over} ROWS UNBOUNDED PRECEDING)" for name, total in totals.items()})

    def since(c: str, kind: str, n: int) -> str:
        total = f"`{_tot(c, kind)}`"
        return f"({total} - coalesce(lag({total}, {n}) {over}), 0))"

    def window_total(c: str, n: int) -> str:
        total = f"coalesce({since(c, 's1', n)}, 0)"
        return total if types[c] in INTEGRAL else f"CASE WHEN {since(c, 'odd', n)} > 0 THEN double('NaN') ELSE {total} END"

    results: dict[str, str] = {}
    extremes = []
    for name, stat, c, n in specs:
        count = since(c, "n", n)
        if stat == "count":
            results[name] = count
        elif stat == "sum":
            results[name] = f"CASE WHEN {count} = {n} THEN {window_total(c, n)} END"
        elif stat == "mean":
            results[name] = f"CASE WHEN {count} = {n} THEN cast({window_total(c, n)} AS double) / {n}D END"
        elif stat == "std":
            deviation = f"stddev_samp(cast(`{c}` AS double)) {over} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
            results[name] = f"CASE WHEN {count} = {n} THEN {deviation} END"
        elif stat in ("min", "max"):
            extremes.append((name, stat, c, n))
            results[f"__full_{name}"] = f"{count} = {n}"
        else:
            raise ValueError(f"unknown rolling statistic {stat!r}")
    out = with_sql(out, results)
    if extremes:
        out = _doubling_extremes(out, extremes, f"{over})")
        out = with_sql(out, {name: f"CASE WHEN `__full_{name}` THEN `{name}` END" for name, _, _, _ in extremes})
    return out.drop(*totals, *[f"__full_{name}" for name, _, _, _ in extremes])


def _doubling_extremes(df: DataFrame, extremes: list[tuple[str, str, str, int]], over: str) -> DataFrame:
    """``min``/``max`` over the last ``n`` bars by doubling window sizes.

    A level of size ``2k`` is the extreme of the level ``k`` at this bar and
    ``k`` bars earlier; the final window of ``n`` bars joins the largest
    power-of-two level at this bar and ``n - 2**p`` bars earlier. All
    extremes advance one level per step, so ``n = 252`` takes eight steps.
    """
    def joined(name: str, stat: str, earlier: int) -> str:
        return f"{'greatest' if stat == 'max' else 'least'}(`{name}`, lag(`{name}`, {earlier}) {over})"

    df = with_sql(df, {name: f"`{c}`" for name, _, c, _ in extremes})
    size = 1
    while step := {name: joined(name, stat, size) for name, stat, _, n in extremes if size * 2 <= n}:
        df = with_sql(df, step)
        size *= 2
    tops = {name: 1 << (n.bit_length() - 1) for name, _, _, n in extremes}
    return with_sql(df, {name: joined(name, stat, n - tops[name]) for name, stat, _, n in extremes if tops[name] < n})


def add_last_days(df: DataFrame, days: int, value: Column, first: list[str], key: str = KEY, order: str = ORDER) -> DataFrame:
    """Add ``__peak`` and ``__first`` of the rows dated up to ``days`` days before each row, itself included.

    ``__peak`` is the maximum of ``value`` over them and ``__first`` a struct
    of the ``first`` columns of the earliest one. A key has one row per date.

    A sliding frame would go over all these rows again for each row. Here the
    work per row is constant. Every row is also sorted in a second time, on
    the day after it falls out of the period, and then hands over to the row
    after it, which is the earliest from then on. For the maximum, time is cut
    into blocks as long as the period, so that a period reaches into two at
    most: the end of one, whose maximum the earliest row knows, and the
    beginning of the next, up to the row itself.
    """
    day = F.unix_date(order)
    block = Window.partitionBy(key, "__ld_block").rowsBetween(Window.unboundedPreceding, 0)
    start = F.struct(*first, F.col("__ld_block").alias("block"), F.col("__ld_rest").alias("rest"))
    df = df.withColumns({"__ld_block": F.floor(day / (days + 1)), "__ld_value": value})
    df = df.withColumn("__ld_rest", F.max("__ld_value").over(block.orderBy(F.desc(order))))
    df = df.withColumn("__ld_so_far", F.max("__ld_value").over(block.orderBy(order))).withColumn("__ld_start", start)
    df = df.withColumn("__ld_next", F.lead("__ld_start").over(bars(key, order)))

    df = df.withColumn("__ld_leaves", F.explode(F.array(F.lit(False), F.lit(True)))).where("NOT __ld_leaves OR __ld_next IS NOT NULL")
    leaves = F.col("__ld_leaves")
    row = [F.when(~leaves, F.col(c)).alias(c) for c in df.columns if c not in (key, "__ld_leaves", "__ld_next")]
    at = F.when(leaves, day + days + 1).otherwise(day).alias("__ld_at")
    events = df.select(key, "__ld_leaves", at, F.when(leaves, F.col("__ld_next")).alias("__ld_next"), *row)
    so_far = Window.partitionBy(key).orderBy("__ld_at", F.desc("__ld_leaves")).rowsBetween(Window.unboundedPreceding, 0)
    earliest = F.coalesce(F.last("__ld_next", ignorenulls=True).over(so_far), F.first("__ld_start", ignorenulls=True).over(so_far))
    found = events.withColumn("__first", earliest).where("NOT __ld_leaves")
    before = F.when(F.col("__first.block") != F.col("__ld_block"), F.col("__first.rest"))
    found = found.withColumn("__peak", F.greatest("__ld_so_far", before))
    return found.drop(*[c for c in found.columns if c.startswith("__ld_")])
