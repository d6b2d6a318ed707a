"""Signals, price limits, dividends, factor tests and backtests.

Series and payouts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from bourse.operators import outcomes, panel, peers, tuning
from bourse.operators import backtest as bt
from bourse.operators.dividends import dividend_adjusted_close
from bourse.operators.factors import quintile_returns
from bourse.operators.limits import limit_moves
from bourse.operators.panel import attach_flows
from bourse.operators.snapshot import feature_snapshot
from bourse.plans import research, research_sql
from bourse.schemas import DIVIDEND_EVENTS, FLOWS, PRICES
from bourse.sources.tables import read_table
from tests.oracle import assert_same

FIRST = dt.date(2011, 3, 1)


def day(i: int) -> dt.date:
    return FIRST + dt.timedelta(days=i)


@pytest.mark.parametrize(
    "job, sql",
    [
        (research.limit_move_flags, research_sql.LIMIT_MOVE_FLAGS_SQL),
        (research.indicator_cross_signals, research_sql.INDICATOR_CROSS_SIGNALS_SQL),
        (research.dividend_adjusted_close, research_sql.DIVIDEND_ADJUSTED_CLOSE_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize(
    "before, close, up, down, move",
    [
        (100.0, 110.0, 110.0, 90.0, "up"),
        (131.5, 118.5, 144.5, 118.5, "down"),
        (9.55, 10.4, 10.5, 8.6, "none"),
        (0.04, 0.04, 0.04, 0.04, "none"),
        (1000.0, 1200.0, 1100.0, 900.0, "up"),
        (0.0, 5.0, None, None, None),
        (20.0, None, 22.0, 18.0, None),
    ],
)
def test_limits_lie_on_ticks(spark, before, close, up, down, move):
    bars = spark.createDataFrame([("2301", day(i), c) for i, c in enumerate((before, close))], "ticker string, date date, close double")
    last = limit_moves(bars).where("prev_close IS NOT NULL").first()
    assert (last["limit_up"], last["limit_down"], last["move"]) == (up, down, move)


def test_payouts_scale_earlier_closes(spark):
    bars = spark.createDataFrame([("2301", day(i), c) for i, c in enumerate((50.0, 40.0, None, 30.0))], "ticker string, date date, close double")
    events = [
        ("2301", day(1), 5.0, None), ("2301", day(1), 5.0, None),  # twice the same: 45 / 50
        ("2301", day(3), None, 0.25), ("2301", day(3), 10.0, None),  # one event in two rows: 30 / (40 * 1.25)
        ("2301", day(0), 1.0, None), ("2301", day(9), 1.0, None), ("2301", day(2), 40.0, None),  # no base, no later bar, ratio 0
    ]
    rows = dividend_adjusted_close(bars, spark.createDataFrame(events, DIVIDEND_EVENTS)).orderBy("date").collect()
    assert [r["factor"] for r in rows] == pytest.approx([0.54, 0.6, 0.6, 1.0])
    assert [r["adj_close"] for r in rows] == [pytest.approx(27.0), pytest.approx(24.0), None, 30.0]


def walked(bars: list[dict]) -> list[tuple]:
    """The strategy bar by bar: what a trader would do each morning and evening."""
    trades, held, order = [], None, None
    for i, b in enumerate(bars):
        fills = all(b[c] for c in ("open", "close", "adj_close", "volume"))
        if order == "buy":
            if fills and not (b["limit_up"] and b["open"] >= b["limit_up"]):
                held = {"at": i, "e": b["open"] * b["adj_close"] / b["close"], "peak": 0.0}
            order = None
        elif order and fills and not (b["limit_down"] and b["open"] <= b["limit_down"]):
            x = b["open"] * b["adj_close"] / b["close"]
            trades.append((bars[held["at"]]["date"], b["date"], order, round(0.9957875 * x / (1.0012125 * held["e"]) - 1, 9)))
            held = order = None
        if held is None:
            order = "buy" if b["sma_cross"] == 1 and b["trust_signal"] == 1 else None
        elif order is None:
            held["peak"] = max(held["peak"], b["adj_close"] or 0.0)
            if b["adj_close"] is not None and b["adj_close"] <= 0.88 * held["peak"]:
                order = "trailing_stop"
            elif i - held["at"] + 1 >= 60:
                order = "holding_days"
    return trades + ([(bars[held["at"]]["date"], None, "open", None)] if held else [])


@pytest.fixture(scope="module")
def wavy(spark):
    """Eight tickers whose prices swing, with gaps, halts and limit moves."""
    dice, bars, flows = random.Random(5), [], []
    for n in range(8):
        price = 80.0
        for i in range(900):
            last, price = price, max(5.0, price * (1 + 0.02 * math.sin(i / (15 + n)) + dice.uniform(-0.03, 0.03)))
            price = last * dice.choice((0.9, 1.1)) if dice.random() < 0.05 else price
            close = None if dice.random() < 0.01 else round(price, 2)
            opened = round(last * dice.choice((0.88, 1.0, 1.01, 1.12)), 2)
            bars.append((str(3000 + n), day(i), opened, price, price, close, close and close * 0.8, 0 if dice.random() < 0.02 else 500))
            flows.append((str(3000 + n), day(i), 0, dice.choice((-1, 5, 5, 5, 5)), 0))
    return spark.createDataFrame(bars, PRICES).cache(), spark.createDataFrame(flows, FLOWS)


def test_backtest_trades_like_a_walk_through_the_bars(spark, wavy):
    panel = attach_flows(*wavy)
    signals = limit_moves(bt.cross_signals(panel)).orderBy("date").collect()
    expected = {(t, *trade) for t in {r["ticker"] for r in signals} for trade in walked([r.asDict() for r in signals if r["ticker"] == t])}
    found = bt.backtest(panel).collect()
    assert {(r["ticker"], r["entry_date"], r["exit_date"], r["exit_reason"], r["net_return"] and round(r["net_return"], 9)) for r in found} == expected
    assert {r["exit_reason"] for r in found} >= {"trailing_stop", "holding_days"}


def test_book_earns_what_its_positions_earn(spark):
    prices = spark.createDataFrame([("2301", day(i), c) for i, c in enumerate((9.0, 10.0, None, 12.0, 12.0))], "ticker string, date date, adj_close double")
    trade = ("2301", day(1), 10.0, day(3), 11.0, "holding_days", 0.1, 10.0, 11.0)
    trades = spark.createDataFrame([trade], bt.TRADES)
    equity = bt.daily_equity(trades, prices)
    growth = 11.0 * 0.9957875 / (10.0 * 1.0012125)
    values = [r["equity"] for r in equity.orderBy("date").collect()]
    assert values == pytest.approx([1 / 1.0012125, 1 / 1.0012125, growth, growth])
    row = bt.book_metrics(equity, trades).first()
    assert (row["days"], row["trades"], row["win_rate"]) == (4, 1, 1.0)
    assert row["cagr"] == pytest.approx(growth**63 - 1) and row["max_drawdown"] == pytest.approx(1 / 1.0012125 - 1)
    none = trades.limit(0)
    assert tuple(bt.book_metrics(bt.daily_equity(none, prices), none).first()) == (0, 0, None, None, None, None)


def test_quintiles_earn_next_month(spark, sf001):
    bars, flows = (read_table(spark, sf001, n) for n in ("daily_bars", "daily_flows"))
    found = [r for r in quintile_returns(attach_flows(bars, flows), bars).where("factor = 'momentum_score'").collect()]
    as_of = sorted({r["as_of"] for r in found})[-3]
    until = min(r["as_of"] for r in found if r["as_of"] > as_of)
    scores = feature_snapshot(attach_flows(bars, flows), as_of).where("momentum_score IS NOT NULL AND adj_close != 0").collect()
    later = {r["ticker"]: r["adj_close"] for r in bars.where("adj_close IS NOT NULL").where(f"date <= '{until}'").orderBy("date").collect()}
    scores.sort(key=lambda r: (-round(r["momentum_score"], 9), r["ticker"]))
    quintiles: dict[int, list[float]] = {}
    for i, r in enumerate(scores):
        quintiles.setdefault(5 * i // len(scores) + 1, []).append(later[r["ticker"]] / r["adj_close"] - 1)
    assert {r["quintile"]: (r["tickers"], pytest.approx(r["mean_return"])) for r in found if r["as_of"] == as_of} == {
        q: (len(v), sum(v) / len(v)) for q, v in quintiles.items()
    }


def followed(bars: dict[str, dict], days: list, cash: float, most: int) -> list[tuple]:
    """An account day by day, with what its owner would do each morning and evening."""
    equity, held, ordered, rows = cash, {}, set(), []
    for day in days:
        here = {t: own[day] for t, own in sorted(bars.items()) if day in own}
        fills = {t for t, b in here.items() if all(b[c] for c in ("open", "close", "adj_close", "volume"))}
        bought = sold = 0.0
        for t in [t for t in here if t in held and held[t]["sell"] and t in fills]:
            b = here[t]
            if not (b["limit_down"] and b["open"] <= b["limit_down"]):
                value = held[t]["v"] * b["open"] * b["adj_close"] / b["close"] / held[t]["e"]
                cash, sold = cash + 0.9957875 * value, sold + value
                del held[t]
        for t in [t for t in here if t in ordered]:
            b = here[t]
            ordered.remove(t)
            lots = int(min(0.1125 * equity, cash - 0.1 * equity) / (1001.2125 * b["open"])) if b["open"] else 0
            if t in fills and not (b["limit_up"] and b["open"] >= b["limit_up"]) and lots > 0 and len(held) < most:
                v = lots * 1000 * b["open"]
                held[t] = {"v": v, "e": b["open"] * b["adj_close"] / b["close"], "bars": 0, "peak": 0.0, "sell": False}
                cash, bought = cash - 1.0012125 * v, bought + v
        for t, b in here.items():
            if t in held:
                own = held[t]
                own["bars"] += 1
                own["last"] = b["adj_close"] or own["last"]
                own["peak"] = max(own["peak"], own["last"])
                own["sell"] = own["sell"] or own["bars"] >= 60 or (b["adj_close"] is not None and b["adj_close"] <= 0.88 * own["peak"])
            elif b["sma_cross"] == 1 and b["trust_signal"] == 1:
                ordered.add(t)
        equity = cash + sum(p["v"] * p["last"] / p["e"] for p in held.values())
        rows.append((day, len(held), cash, equity, bought + sold, 0.0012125 * bought + 0.0042125 * sold))
    return rows


def test_settings_are_backtested_together(spark, wavy):
    panel = attach_flows(*wavy)
    settings = [bt.Settings(), bt.Settings(10, 60, 1, 8)]
    together = bt.backtests(panel, settings)
    key = lambda rows: sorted((r["ticker"], r["entry_date"], r["exit_date"] or day(9999), round(r["net_return"] or 0, 9)) for r in rows)
    assert key(together.where("fast = 20").collect()) == key(bt.backtest(panel).collect())
    assert together.where("fast = 10").count() > together.where("fast = 20").count()


def test_choice_uses_past_years_only(spark):
    sold = lambda setting, entry, exit_, gain: ("2301", dt.date(*entry), 1.0, exit_ and dt.date(*exit_), 1.0, "", gain, 1.0, 1.0, *setting)
    usual, other, lower = (20, 60, 3, 12), (10, 60, 1, 8), (10, 60, 1, 12)
    trades = [
        sold(usual, (2010, 1, 4), (2010, 3, 1), 0.2), sold(usual, (2012, 12, 3), (2013, 1, 7), 0.1),
        sold(other, (2010, 5, 3), (2010, 6, 1), 0.3), sold(other, (2013, 5, 3), (2013, 6, 3), -0.5), sold(other, (2013, 7, 1), None, None),
        sold(lower, (2010, 5, 3), (2010, 6, 1), 0.3 + 1e-12),
    ]
    frame = spark.createDataFrame(trades, f"{bt.TRADES}, fast int, slow int, days int, stop int")
    found = tuning.walk_forward(frame, spark.range(2010, 2019).selectExpr("int(id) AS year")).orderBy("year").collect()
    rows = {r["year"]: (tuple(r)[1:5], *(round(x, 9) for x in tuple(r)[5:])) for r in found}
    assert rows == {
        2011: (other, 1, 0.3, 0, 0.0, 0.0), 2012: (other, 1, 0.3, 0, 0.0, 0.1), 2013: (other, 1, 0.3, 1, -0.5, 0.0),
        **{y: (usual, 1, 0.1, 0, 0.0, 0.0) for y in (2014, 2015, 2016)},
    }


@pytest.mark.parametrize("block", [500, 3])
def test_closest_peers_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    dice, rows = random.Random(11), []
    market = [dice.gauss(0, 0.01) for _ in range(300)]
    for n in range(11):
        price = 50.0
        for i in range(300):
            price *= 1 + (0 if n == 10 else market[i] * (n % 4) + dice.gauss(0, 0.01))
            if dice.random() > 0.1 and (n != 9 or i > 200):
                rows.append((str(4000 + n), day(i), None if dice.random() < 0.02 else price))
    prices = spark.createDataFrame([*rows, *((str(5000), d, p) for t, d, p in rows if t == "4003")], "ticker string, date date, adj_close double")
    table = prices.toPandas().sort_values("date")
    last = sorted(table["date"].unique())[-250]
    table["return"] = table.groupby("ticker")["adj_close"].transform(lambda s: s / s.shift() - 1)
    wide = table[table["date"] >= last].pivot(index="date", columns="ticker", values="return")
    expected = set()
    for ticker, others in wide.corr(min_periods=120).items():
        best = sorted((-round(c, 9), peer) for peer, c in others.items() if peer != ticker and c == c and "4010" not in (peer, ticker))[:5]
        days = lambda peer: int((wide[ticker].notna() & wide[peer].notna()).sum())
        expected |= {(ticker, i + 1, peer, round(-c, 8), days(peer)) for i, (c, peer) in enumerate(best)}
    found = {(r["ticker"], r["rank"], r["peer"], round(r["correlation"], 8), r["days"]) for r in peers.closest_peers(prices).collect()}
    assert found == expected and ("5000", 1, "4003") in {f[:3] for f in found} and "4009" not in {f[0] for f in found}


def test_large_panels_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(panel, "TASK_ROWS", 40)
    bars = [(f"{4000 + t}", day(i), 1.0, 1.0, 1.0, 1.0, 1.0, 1) for t in range(200) for i in range(10)]
    joined = attach_flows(spark.createDataFrame(bars, PRICES), spark.createDataFrame([], FLOWS))
    tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) <= 200


def test_picks_are_judged_by_the_markets_days(spark):
    closes = {"2301": [10.0, 11.0, None, 12.0, 15.0], "2302": [20.0, None, 22.0], "2303": [0.0, 5.0, 5.0, 5.0, 5.0]}
    rows = [(t, day(i), c) for t, own in closes.items() for i, c in enumerate(own)]
    prices = spark.createDataFrame(rows, "ticker string, date date, adj_close double")
    last = lambda t, i: next((c for c in reversed(closes[t][: i + 1]) if c is not None), None)
    snapshots = spark.createDataFrame([(t, d, last(t, i)) for t, own in closes.items() for i, d in enumerate(day(j) for j in range(len(own)))], prices.schema)
    returns = outcomes.later_returns(snapshots, prices, (1, 2))
    found = {(r["ticker"], r["date"], r["horizon"]): r["return"] for r in returns.collect()}
    assert found == {
        (t, day(i), h): pytest.approx(last(t, i + h) / last(t, i) - 1)
        for t, own in closes.items() for i in range(len(own)) for h in (1, 2) if i + h < 5 and last(t, i)
    }
    picks = spark.createDataFrame([(day(0), "up", "2301"), (day(0), "up", "2303"), (day(2), "up", "2302")], "date date, section string, ticker string")
    row = outcomes.screen_outcomes(picks, returns).where("horizon = 1").first()
    mean = (0.0 + 12 / 11 - 1 + 0.0) / 3
    assert (row["picks"], row["mean_return"], row["beat_rate"]) == (2, pytest.approx((0.1 + 0.0) / 2), 0.5)
    assert row["mean_excess"] == pytest.approx((0.1 - 0.05 - mean) / 2)
