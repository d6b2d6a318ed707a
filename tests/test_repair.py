"""Repair of holes in stored prices and flows, on a data folder made up for the test."""

from __future__ import annotations

import datetime as dt

from bourse.operators.store import Store
from bourse.plans import payloads
from bourse.schemas import EXCHANGE_MONTHS, FETCH_BATCHES, FLOWS, PRICES, VENDOR_ADJ_ROWS, VENDOR_FLOW_ROWS, VENDOR_PRICE_ROWS

DAYS = [dt.date(2009, 9, d) for d in (1, 2, 3, 4, 7, 8)]
LANDED = dt.datetime(2009, 9, 9, 6)


def test_holes_are_filled_once(spark, tmp_path):
    bar = lambda ticker, i, close=5.0: (ticker, DAYS[i], close, close, close, close, close, 7)
    # 1802 lacks days 1 to 3 and has no close on day 4; 1803 makes all of them trading days and begins late.
    bars = [bar("1802", 0), bar("1802", 4, None), bar("1802", 5), *(bar("1803", i) for i in range(1, 6))]
    flows = [(t, DAYS[i], 1, 1, 1) for t, i in (("1802", 0), ("1802", 5), *(("1803", i) for i in range(1, 5)))]
    sent = lambda batch, source, dataset: (batch, batch, source, dataset, "1802", DAYS[0], DAYS[-1], LANDED, "200", "success")
    quote = lambda d, close: [f"98/09/0{d}", "3", "0", "0", "0", "0", close, "0", "0"]
    tables = {
        "daily_bars": (bars, PRICES), "daily_flows": (flows, FLOWS),
        "fetch_batches": ([sent(1, "vendor", "price"), sent(2, "vendor", "flows"), sent(3, "exchange", "stock_day")], FETCH_BATCHES),
        "vendor_price_rows": ([(1, n, str(DAYS[i]), "-", 9, 0, 1.0, 1.0, 1.0, c, 0.0, 1) for n, (i, c) in enumerate([(0, 8.0), (1, 6.0), (2, None)])], VENDOR_PRICE_ROWS),
        "vendor_adj_rows": ([], VENDOR_ADJ_ROWS),
        "vendor_flow_rows": ([(2, 0, str(DAYS[1]), "-", "Investment_Trust", 5, 1), (2, 1, str(DAYS[3]), "-", "Investment_Trust", 5, 1)], VENDOR_FLOW_ROWS),
        "exchange_months": ([(3, "OK", "20090901", "made up", ["a"], [quote(2, "9.0"), quote(3, "6.5"), quote(7, "6.8")])], EXCHANGE_MONTHS),
    }
    folder, store = str(tmp_path / "data"), str(tmp_path / "store")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    def repaired():
        rows = payloads.repair_gaps(spark, folder, store).collect()
        return {(r["ticker"], DAYS.index(r["date"]), r["dataset"]): (r["filled_from"], r["adj_close"] or r["trust_net_shares"]) for r in rows}

    nothing = {("1802", 3, "prices"): ("none", None), **{(t, i, "flows"): ("none", None) for t, i in (("1802", 2), ("1802", 4), ("1803", 5))}}
    assert repaired() == nothing | {
        ("1802", 1, "prices"): ("vendor", 6.0), ("1802", 2, "prices"): ("exchange", 6.5), ("1802", 4, "prices"): ("exchange", 6.8),
        ("1802", 1, "flows"): ("vendor", 4),
    }
    closes = {(r["ticker"], DAYS.index(r["date"])): r["close"] for r in Store(spark, store).read("prices").collect()}
    assert closes == {("1802", 0): 5.0, ("1802", 1): 6.0, ("1802", 2): 6.5, ("1802", 4): 6.8, ("1802", 5): 5.0, **{("1803", i): 5.0 for i in range(1, 6)}}
    assert repaired() == nothing
