"""Cleansing of landed payloads on small rows; all prices, shares and messages are made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators.cleanse import canonical_prices, check_tickers, quarantine_bad_records
from bourse.operators.reconcile import reconcile_closes
from bourse.plans import payloads
from bourse.schemas import EXCHANGE_MONTHS, FETCH_BATCHES, HOLDINGS, PRICES, VENDOR_ADJ_ROWS, VENDOR_FLOW_ROWS, VENDOR_PRICE_ROWS
from bourse.schemas import SchemaDriftError, assert_schema
from bourse.sources import vendor as vd

LANDED = dt.datetime(2019, 7, 1, 6, 30)
FROM, TO = dt.date(2019, 6, 3), dt.date(2019, 6, 28)


def envelope(number, dataset, ticker="9910", status="200", message="success", source="vendor", days=0):
    return (number, 70 + days, source, dataset, ticker, FROM, TO, LANDED + dt.timedelta(days=days), status, message)


def envelopes(spark, *rows):
    return spark.createDataFrame(list(rows), FETCH_BATCHES)


def prices(spark, *rows):
    return spark.createDataFrame([(b, s, day, "9910", 40, 0, c, c, c, c, 0.0, 1) for b, s, day, c in rows], VENDOR_PRICE_ROWS)


def adjusted(spark, *rows):
    return spark.createDataFrame([(b, s, day, "9910", 40, c, c, c, c) for b, s, day, c in rows], VENDOR_ADJ_ROWS)


def month(spark, *data, stat="OK"):
    return spark.createDataFrame([(8, stat, "20190601", "made up", ["a"], [list(d) for d in data])], EXCHANGE_MONTHS)


@pytest.mark.parametrize("status, expected", [("200", [31.5, 44.0]), ("503", [35.0, 44.0])])
def test_adjusted_close_comes_from_good_envelopes_only(spark, status, expected):
    sent = envelopes(spark, envelope(1, "price"), envelope(2, "price_adj", status=status, message="busy" if status == "503" else "success"))
    raw = prices(spark, (1, 0, "2019-06-10", 35.0), (1, 1, "2019-06-11", 44.0))
    found = vd.attach_adjusted_close(sent, raw, adjusted(spark, (2, 0, "2019-06-10", 31.5)))
    assert [r["adj_close"] for r in found.orderBy("date").collect()] == expected


def test_net_shares_add_up_by_kind(spark):
    named = [("Foreign_Investor", 900, 150), ("Foreign_Dealer_Self", 1, 31), ("Investment_Trust", 8, 80), ("Dealer_self", 64, 4), ("Dealer_Hedging", 5, 5), ("Bank", 77, 0)]
    rows = [(1, i, "2019-06-12", "9910", *r) for i, r in enumerate(named)]
    found = vd.net_flows_by_investor(envelopes(spark, envelope(1, "flows")), spark.createDataFrame(rows, VENDOR_FLOW_ROWS)).collect()
    assert [(r["foreign_net_shares"], r["trust_net_shares"], r["dealer_net_shares"]) for r in found] == [(720, -72, 60)]


def quote(day, volume, close):
    return (day, volume, "0", "0", "0", "0", close, "0", "0")


def test_closes_are_compared_with_the_exchange(spark):
    tickers = {"9910": 12.4, "9911": 12.0, "9912": 12.4, "9913": None}
    stored = [(t, dt.date(2019, 6, 5 if t != "9912" else 7), 1.0, 1.0, 1.0, c, c, 1) for t, c in tickers.items()]
    sent = envelopes(spark, *(envelope(20 + i, "stock_day", t, source="exchange") for i, t in enumerate(tickers)))
    months = spark.createDataFrame([(20 + i, "OK", "20190601", "made up", ["a"], [list(quote("108/06/05", "1", "12.40"))]) for i in range(4)], EXCHANGE_MONTHS)
    found = reconcile_closes(spark.createDataFrame(stored, PRICES), sent, months).collect()
    assert {r["ticker"]: r["note"] for r in found} == {"9911": "gap", "9912": "missing"}


def test_tickers_are_four_ascii_digits(spark):
    sets = spark.createDataFrame([("universe", t) for t in ("9910", "991", "99100", "٩٩١٠")], "set_name string, ticker string")
    held = spark.createDataFrame([("9910 ", 3, 2.0)], HOLDINGS)
    found = check_tickers(envelopes(spark, envelope(1, "price", ticker="99-1")), sets, held).collect()
    assert {(r["origin"], r["ticker"]) for r in found} == {("fetch_batches", "99-1"), ("holdings", "9910 "), *(("ticker_sets", t) for t in ("991", "99100", "٩٩١٠"))}


def test_latest_arrival_wins(spark):
    sent = envelopes(spark, envelope(1, "price", days=9), envelope(2, "price"))
    found = canonical_prices(sent, prices(spark, (1, 0, "2019-06-10", 21.0), (2, 5, "2019-06-10", 22.0), (2, 6, "2019-06-11", 23.0)), adjusted(spark))
    assert {r["date"].day: r["close"] for r in found.collect()} == {10: 21.0, 11: 23.0}
    with pytest.raises(SchemaDriftError):
        assert_schema(found.drop("open"), PRICES, "prices")


def test_rejects_name_their_reason(spark):
    sent = envelopes(spark, envelope(1, "price"), envelope(2, "price", status="429", message="slow down"), envelope(3, "flows", ticker="X"))
    raw = prices(spark, (1, 0, "soon", 5.0), (1, 1, "2019-08-01", 5.0), (1, 2, "2019-06-10", 5.0))
    found = quarantine_bad_records(sent, raw, spark.createDataFrame([], VENDOR_FLOW_ROWS), month(spark, ("108/06/05", "many")))
    assert {(r["batch_id"], r["seq"], r["reason"]) for r in found.collect()} == {
        (1, 0, "bad_date"), (1, 1, "out_of_range"), (2, None, "bad_status"), (3, None, "bad_ticker"), (8, 0, "bad_number")
    }


def test_a_folder_without_files_is_an_empty_dataset(spark, tmp_path):
    found = payloads.scan_raw_dataset(spark, str(tmp_path))
    assert found.columns == PRICES.names and found.count() == 0


def test_empty_holdings_leave_the_positions(spark, tmp_path):
    def held(name, *rows):
        spark.createDataFrame(list(rows), HOLDINGS).write.parquet(str(tmp_path / name / "holdings.parquet"))
        return payloads.replace_positions_job(spark, str(tmp_path / name), str(tmp_path / "store")).count()

    assert [held("none"), held("two", ("9910", 1, 2.0), ("9911", 1, 2.0)), held("none_again")] == [0, 2, 2]
