"""Store writes and incremental loads, on a made-up store of three tickers and four days."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators.loadlog import plan_load_ranges, record_load_log, request_log_rows
from bourse.operators.store import Store, upsert_by_key
from bourse.plans import ingest, market, payloads
from bourse.schemas import FETCH_BATCHES, LOAD_LOG, PRICES, VENDOR_ADJ_ROWS, VENDOR_FLOW_ROWS, VENDOR_PRICE_ROWS

WEEK = [dt.date(2018, 12, 27), dt.date(2018, 12, 28), dt.date(2019, 1, 2), dt.date(2019, 1, 3)]
LISTED = ["4104", "4105", "4106"]
LANDED = dt.datetime(2019, 1, 4, 7)


def bars(spark, closes: dict[tuple[str, int], float]):
    """Bars whose close is given by ticker and number of the day."""
    return spark.createDataFrame([(t, WEEK[i], c, c, c, c, c, 9) for (t, i), c in closes.items()], PRICES)


def closes(frame) -> dict:
    return {(r["ticker"], WEEK.index(r["date"])): r["close"] for r in frame.collect()}


def test_upsert_replaces_and_adds(spark):
    old = {("4104", 0): 15.0, ("4104", 1): 16.0}
    new = {("4104", 1): 16.5, ("4105", 1): 70.0}
    once = upsert_by_key(bars(spark, old), bars(spark, new), PRICES.names[:2])
    assert closes(once) == old | new
    assert closes(upsert_by_key(once, bars(spark, new), PRICES.names[:2])) == old | new


def arrived(spark, closes: dict[tuple[str, int], float], hour: int):
    """Bars that landed at an hour of the day after the week."""
    envelope = f"struct(timestamp '2019-01-04 {hour:02}:00:00' AS landed_at, 1L AS batch_id, 0 AS seq) AS arrival"
    return bars(spark, closes).selectExpr("*", envelope, "'vendor' AS source")


def test_a_run_writes_only_the_years_it_touches_and_shows_them_once_done(spark, tmp_path):
    now = {("4104", 0): 15.0, ("4104", 2): 17.0, ("4105", 3): 71.0}
    bars(spark, now).write.parquet(str(tmp_path / "base" / "daily_bars.parquet"))
    store = Store(spark, str(tmp_path / "store"), str(tmp_path / "base"))
    reader = Store(spark, store.path, store.manifest.base)
    changes = [({("4104", 2): 17.5}, 8, True), ({("4106", 3): 9.0}, 8, True), ({("4104", 2): 16.0}, 7, False), ({("4104", 2): 18.0}, 9, True)]
    for n, (change, hour, counts) in enumerate(changes):
        run = store.new_run()
        store.load("prices", arrived(spark, change, hour), run)
        assert closes(store.read("prices")) == now
        store.commit(run)
        now |= change if counts else {}
        assert closes(store.read("prices")) == now
        assert [p.name for p in (tmp_path / "store" / "prices" / f"run={run}").glob("year=*")] == ["year=2019"]
        # However many runs there were, one version is read, and the others are known.
        current = {f.split("/prices/")[1].split("/part")[0] for f in store.read("prices").inputFiles() if "/prices/" in f}
        assert current == {f"run={run}/year=2019"} and len(store.replaced()) == n
    # Who began to read before has what was there then; opened again, the store has all.
    assert closes(reader.read("prices"))[("4104", 2)] == 17.0
    assert closes(Store(spark, store.path).read("prices")) == now


@pytest.mark.parametrize(
    "status, until, force, expected",
    [("ok", 3, False, None), ("ok", 3, True, 0), ("ok", 1, False, 1), ("error", 3, False, 0)],
)
def test_only_what_is_missing_is_planned(spark, status, until, force, expected):
    log = spark.createDataFrame([("vendor", "prices", "4106", WEEK[0], WEEK[until], 2, status, "", LANDED)], LOAD_LOG)
    plan = plan_load_ranges(log, spark.createDataFrame([("4106",)], "ticker string"), WEEK[0], WEEK[-1], force=force)
    row = plan.where("dataset = 'prices'").first()
    assert row["skip"] == (expected is None)
    if expected is not None:
        # A load goes on from the day after the last one that is there.
        assert row["load_start"] == WEEK[expected] + dt.timedelta(days=expected > 0)


def landed(spark, broken: tuple[str, ...] = ()) -> ingest.Landed:
    """A request per ticker for prices, adjusted prices and flows; those of ``broken`` tickers for prices failed."""
    sent, raw, adjusted, flows = [], [], [], []
    for n, ticker in enumerate(LISTED):
        for k, dataset in enumerate(("price", "price_adj", "flows")):
            failed = ticker in broken and dataset == "price"
            batch = 10 * n + k
            sent.append((batch, n, "vendor", dataset, ticker, WEEK[0], WEEK[-1], LANDED, "504" if failed else "200", "late" if failed else "success"))
            for i, day in enumerate(map(str, WEEK)):
                if dataset == "price" and not failed:
                    raw.append((batch, i, day, ticker, 9, 9, 5.0, 5.0, 5.0, 20.0 + n + i, 0.0, 1))
                elif dataset == "price_adj":
                    adjusted.append((batch, i, day, ticker, 9, 5.0, 5.0, 5.0, 19.0 + n + i))
                elif dataset == "flows":
                    flows.append((batch, i, day, ticker, "Investment_Trust", i, n))
    rows = ((sent, FETCH_BATCHES), (raw, VENDOR_PRICE_ROWS), (adjusted, VENDOR_ADJ_ROWS), (flows, VENDOR_FLOW_ROWS))
    return ingest.Landed(*(spark.createDataFrame(r, schema) for r, schema in rows))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def loaded_closes() -> dict:
    return {(t, i): 20.0 + n + i for n, t in enumerate(LISTED) for i in range(4)}


def test_second_load_finishes_what_the_first_could_not(spark, store):
    first = ingest.incremental_load(store, landed(spark, broken=("4105",)), WEEK[0], WEEK[-1])
    summary = ingest.load_summary(first.units).first()
    assert (summary["price_rows"], summary["flow_rows"], summary["error_units"]) == (8, 12, ["4105/prices"])
    second = ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[-1])
    assert second.units.where("not skip").count() == 1
    assert closes(store.read("prices")) == loaded_closes()
    assert ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[-1]).units.where("not skip").count() == 0
    assert store.read("load_log").count() == 6


def test_a_stopped_load_is_done_again(spark, store, monkeypatch):
    def stops(log, run):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "replace_log", stops)
        with pytest.raises(KeyboardInterrupt):
            ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[-1])
    assert store.read("prices").isEmpty() and store.read("load_log").isEmpty()
    again = ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[-1])
    assert again.units.where("skip").isEmpty() and closes(store.read("prices")) == loaded_closes()


def test_landed_data_is_replayed_into_the_tables(spark, store):
    counts = ingest.rebuild_tables(store, {"vendor": landed(spark, broken=("4106",))})
    assert {r["table"]: r["rows"] for r in counts.collect()} == {"prices": 8, "flows": 12}
    assert store.read("flows").agg({"trust_net_shares": "sum"}).first()[0] == 6


def test_lost_tables_come_back_from_the_raw_layer(spark, store, tmp_path):
    ingest.incremental_load(store, landed(spark, broken=("4105",)), WEEK[0], WEEK[1], force=True)
    ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[-1], force=True)
    before = {t: sorted(store.read(t).collect()) for t in ("prices", "flows", "load_log")}
    assert len(before["prices"]) == len(before["flows"]) == 12
    for table in ("prices", "flows"):
        (tmp_path / "store" / table).rename(tmp_path / f"lost_{table}")
    for _ in range(2):
        both = payloads.restore_store(spark, store.path)
        assert both.where("in_prices and in_flows").count() == both.count() == 12
        assert {t: sorted(Store(spark, store.path).read(t).collect()) for t in before} == before


def test_a_restored_load_is_not_one_tasks_work(spark, store, capsys):
    ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[3])
    rows = store.finished_rows("prices")
    assert rows.count() == len(loaded_closes())
    rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_analysis_reads_what_was_loaded(spark, store, tmp_path):
    ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[2])
    assert market.last_trading_day(spark, store.path).first()[0] == WEEK[2]
    ingest.incremental_load(store, landed(spark), WEEK[0], WEEK[3])
    assert market.last_trading_day(spark, store.path).first()[0] == WEEK[3]
    assert market.sma(spark, store.path).count() == len(loaded_closes())


def test_requests_are_logged_with_the_outcome_of_their_main_envelope(spark):
    def envelope(batch, request, dataset, ticker, status="200", message="success", hour=7):
        return (batch, request, "vendor", dataset, ticker, WEEK[0], WEEK[1], LANDED.replace(hour=hour), status, message)

    sent = [
        envelope(1, 1, "price", "4104"), envelope(2, 1, "price_adj", "4104", "500", "adjusted prices are late"),
        envelope(3, 2, "price_adj", "4105"),  # its main envelope never landed
        envelope(4, 3, "flows", "4104", "500", "busy"),
        # Two requests for one range that landed at once: the higher number counts.
        envelope(5, 4, "flows", "4106", "500", "busy"), envelope(6, 5, "flows", "4106"),
        envelope(7, 6, "price", "4106", hour=6), envelope(8, 7, "price", "4106", "402", "no quota"),
        envelope(9, 8, "price", " 4106"),
    ]
    old = [("vendor", "flows", "4104", WEEK[0], WEEK[1], 2, "ok", "", LANDED), ("vendor", "flows", "4104", WEEK[0], WEEK[2], 3, "ok", "", LANDED)]
    delivered = spark.createDataFrame([(1,), (1,), (3,), (6,), (7,)], "batch_id long")
    merged = record_load_log(spark.createDataFrame(old, LOAD_LOG), request_log_rows(spark.createDataFrame(sent, FETCH_BATCHES), delivered))
    found = {(r["dataset"], r["ticker"], WEEK.index(r["end_date"])): (r["rows"], r["status"], r["message"]) for r in merged.collect()}
    assert found == {
        ("prices", "4104", 1): (2, "ok", ""), ("prices", "4105", 1): (0, "error", None), ("flows", "4104", 1): (0, "error", "busy"),
        ("flows", "4104", 2): (3, "ok", ""), ("flows", "4106", 1): (1, "ok", ""), ("prices", "4106", 1): (0, "error", "no quota"),
    }
