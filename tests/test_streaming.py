"""Streams of prices and flows into one store with loads, on landings made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators.cleanse import canonical_flows, canonical_prices
from bourse.operators.store import Store, upsert_by_key
from bourse.plans import payloads, report
from bourse.schemas import (
    FETCH_BATCHES, FLOWS, HOLDINGS, LOAD_LOG, PRICES, TICKER_SETS, VENDOR_ADJ_ROWS, VENDOR_FLOW_ROWS, VENDOR_PRICE_ROWS,
)
from bourse.streaming import ingest as streaming

YEAR_END = [dt.date(2016, 12, 29), dt.date(2016, 12, 30), dt.date(2017, 1, 3), dt.date(2017, 1, 4)]
KEYS = ["ticker", "date"]


def envelope(batch, request, dataset, ticker, day, status="200"):
    landed = dt.datetime(2017, 1, 5 + day, 20, 15)
    return (batch, request, "vendor", dataset, ticker, YEAR_END[0], YEAR_END[-1], landed, status, "success" if status == "200" else "timeout")


SENT = [
    envelope(31, 7, "price", "6505", 0),
    envelope(32, 8, "price", "6505", 2),  # fetched again with other closes
    envelope(33, 8, "price_adj", "6505", 5),  # the adjusted closes come days later
    envelope(34, 9, "price", "1301", 0, status="504"),
    envelope(35, 10, "flows", "6505", 1),
    envelope(36, 11, "flows", "6505", 3),
]


def landed_rows():
    bar = lambda batch, i, close: (batch, i, str(YEAR_END[i]), "-", 3, 3, close, close, close, close, 0.0, 1)
    raw = [bar(31, i, 80.0 + i) for i in range(4)] + [bar(32, i, 60.0 + i) for i in (1, 2)]
    adjusted = [(33, 0, str(YEAR_END[1]), "-", 3, 1.0, 1.0, 1.0, 55.5)]
    flows = [(batch, i, str(YEAR_END[i]), "-", "Investment_Trust", batch, i) for batch, days in ((35, (0, 1, 2)), (36, (2, 3))) for i in days]
    return {"price": (raw, VENDOR_PRICE_ROWS), "price_adj": (adjusted, VENDOR_ADJ_ROWS), "flows": (flows, VENDOR_FLOW_ROWS)}


@pytest.fixture
def folder(spark, tmp_path):
    """A data folder: one stored bar and flow, two tickers in the lists, and all that has landed."""
    stored = [("6505", YEAR_END[0], 1.0, 1.0, 1.0, 2.0, 2.0, 5), ("1301", YEAR_END[0], 1.0, 1.0, 1.0, 3.0, 3.0, 5)]
    rows = landed_rows()
    tables = {
        "daily_bars": (stored, PRICES), "daily_flows": ([("1301", YEAR_END[0], 4, 5, 6)], FLOWS), "load_log": ([], LOAD_LOG),
        "holdings": ([("6505", 1000, 50.0)], HOLDINGS), "ticker_sets": ([("universe", "6505"), ("watchlist", "1301")], TICKER_SETS),
        "fetch_batches": (SENT, FETCH_BATCHES), "vendor_price_rows": rows["price"], "vendor_adj_rows": rows["price_adj"], "vendor_flow_rows": rows["flows"],
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    return str(tmp_path / "data")


def test_streams_equal_one_merge_whatever_the_order(spark, folder, tmp_path):
    records = {name: spark.createDataFrame(*rows) for name, rows in landed_rows().items()}
    store = Store(spark, str(tmp_path / "store"), folder)
    landing = str(tmp_path / "landing")
    # The later envelopes land first, the first one after the streams have stopped; a last run has nothing new.
    for part in (SENT[1:], SENT[:1], []):
        if part:
            spark.createDataFrame(part, FETCH_BATCHES).repartition(2).write.mode("append").parquet(landing)
        for dataset in ("prices", "flows"):
            streaming.run_stream(spark, landing, store, dataset, records, files_per_trigger=1)
    batches = spark.createDataFrame(SENT, FETCH_BATCHES)
    canonical = {"prices": canonical_prices(batches, records["price"], records["price_adj"]), "flows": canonical_flows(batches, records["flows"])}
    for dataset, name in (("prices", "daily_bars"), ("flows", "daily_flows")):
        expected = upsert_by_key(spark.read.parquet(f"{folder}/{name}.parquet"), canonical[dataset], KEYS)
        assert sorted(store.read(dataset).collect()) == sorted(expected.collect())
    closes = {r["date"]: (r["close"], r["adj_close"]) for r in store.read("prices").where("ticker = '6505'").collect()}
    assert closes == dict(zip(YEAR_END, [(80.0, 80.0), (61.0, 55.5), (62.0, 62.0), (83.0, 83.0)]))
    assert [r["batch_id"] for r in spark.read.parquet(f"{store.path}/streams/prices/rejects").collect()] == [34]


def test_loads_streams_and_the_report_share_a_store(spark, folder, tmp_path):
    path = str(tmp_path / "store")
    prices = payloads.stream_ingest_prices(spark, folder, path)
    flows = payloads.stream_ingest_flows(spark, folder, path)
    assert prices.count() == 5 and flows.count() == 5
    assert flows.agg(F.sum("trust_net_shares")).first()[0] == 5 + 35 + 34 + 34 + 33
    picks = {r["section"]: (r["date"], r["ticker"], r["value"]) for r in report.daily_run(spark, folder, path).collect()}
    # The newest day is one that was streamed, and its last return 83 / 62 - 1.
    assert picks["top_gainers"] == (YEAR_END[-1], "6505", pytest.approx(83 / 62 - 1))
    again = {r["section"]: (r["date"], r["ticker"], r["value"]) for r in report.daily_run(spark, folder, path).collect()}
    assert again == picks
    digest = {r["section"]: r["ticker"] for r in report.daily_digest(spark, path).collect()}
    assert digest == {section: pick[1] for section, pick in picks.items()}
    log = spark.read.parquet(f"{path}/load_log")
    assert log.where("ticker = '6505' AND dataset = 'prices' AND status = 'ok'").count() > 0


def test_a_report_needs_prices(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="no stored bar"):
        report.build_digest(spark, *(spark.createDataFrame([], s) for s in (PRICES, FLOWS, LOAD_LOG, HOLDINGS, TICKER_SETS)), str(tmp_path))
