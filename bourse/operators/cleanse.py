"""Cleansing: canonical price rows, ticker checks and the quarantine of bad input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bourse.functions.exprs import iso_date, valid_ticker
from bourse.schemas import FLOWS, PRICES, assert_schema
from bourse.sources import exchange as ex
from bourse.sources import vendor as vd


def arrival(seq: str | None = "seq") -> F.Column:
    """Arrival order of a record: landing time, then batch, then position (if it has one)."""
    place = F.lit(None).cast("int") if seq is None else F.col(seq)
    return F.struct("landed_at", "batch_id", place.alias("seq"))


def latest_per_key(rows: DataFrame, keys: list[str], order: F.Column, columns: list[str]) -> DataFrame:
    """The values of the latest row per key, by ``order`` (a sortable struct).

    One aggregate with ``max_by``: each map task keeps only its latest row
    per key before the shuffle, so many re-fetched copies of a key cost one
    row per task, and a key's copies never have to sit in one task together.
    """
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), order).alias("__latest"))
    return picked.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in columns])


def canonical_prices(batches: DataFrame, price_rows: DataFrame, adj_rows: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The latest arriving vendor price row per ``(ticker, date)``, in the price contract.

    Ticker text stays as requested; rows without a date are dropped. The
    result is checked against the contract: any drift in names, order or
    types raises. ``with_arrival`` adds when each row arrived.
    """
    rows = vd.attach_adjusted_close(batches, price_rows, adj_rows).filter(F.col("date").isNotNull())
    return _latest(rows, arrival(), PRICES, "canonical prices", with_arrival)


def canonical_flows(batches: DataFrame, flow_rows: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Net flows per ``(ticker, date)`` of the latest arriving good batch."""
    return _latest(vd.landed_net_flows(batches, flow_rows), arrival(seq=None), FLOWS, "canonical flows", with_arrival)


def _latest(rows: DataFrame, order: F.Column, contract: StructType, name: str, with_arrival: bool) -> DataFrame:
    extra = ["arrival"] if with_arrival else []
    rows = rows.withColumn("arrival", order)
    latest = latest_per_key(rows, ["ticker", "date"], F.col("arrival"), [*contract.names[2:], *extra])
    assert_schema(latest.select(*contract.names), contract, name)
    return latest.select(*contract.names, *extra)


def check_tickers(batches: DataFrame, ticker_sets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Every invalid ticker text per origin with the number of rows carrying it."""
    tagged = (
        batches.select(F.lit("fetch_batches").alias("origin"), "ticker")
        .unionByName(ticker_sets.select(F.lit("ticker_sets").alias("origin"), "ticker"))
        .unionByName(holdings.select(F.lit("holdings").alias("origin"), "ticker"))
    )
    return (
        tagged.filter(F.col("ticker").isNull() | ~valid_ticker("ticker"))
        .groupBy("origin", "ticker")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _with_reasons(items: DataFrame, seq: F.Column, reasons: dict[str, F.Column]) -> DataFrame:
    """``batch_id, seq, reason`` of every reason that holds for an item, in one pass."""
    found = F.array_compact(F.array(*(F.when(holds, F.lit(reason)) for reason, holds in reasons.items())))
    return items.select("batch_id", seq.cast("int").alias("seq"), F.explode(found).alias("reason"))


def quarantine_bad_records(
    batches: DataFrame, price_rows: DataFrame, flow_rows: DataFrame, months: DataFrame
) -> DataFrame:
    """Every rejected envelope, record and exchange row with its reason.

    Reasons: ``bad_status`` (bad vendor envelope or unaccepted exchange
    payload), ``bad_ticker`` (requested ticker not four ASCII digits),
    ``bad_date`` (vendor date text that does not parse, or exchange Minguo
    date that does not convert), ``out_of_range`` (vendor record dated
    outside its request), ``unknown_name`` (investor name outside the five
    known ones) and ``bad_number`` (exchange numeric text that is junk). An
    item with several faults appears once per reason.
    """
    whole, seq, pos = F.lit(None), F.col("seq"), F.col("pos")
    envelopes = _with_reasons(
        batches,
        whole,
        {
            "bad_status": (F.col("source") == "vendor") & ~vd.good_envelope(),
            "bad_ticker": F.col("ticker").isNull() | ~valid_ticker("ticker"),
        },
    )
    ranges = batches.select("batch_id", "start_date", "end_date")
    day = iso_date("date")

    def records(rows: DataFrame, known: F.Column) -> DataFrame:
        reasons = {
            "bad_date": day.isNull(),
            "out_of_range": ~day.between(F.col("start_date"), F.col("end_date")),
            "unknown_name": ~known,
        }
        return _with_reasons(rows.join(ranges, "batch_id", "left"), seq, reasons)

    payloads = _with_reasons(months, whole, {"bad_status": ~ex.accepted()})
    exchange = _with_reasons(ex.data_rows(months), pos, {"bad_date": ex.bad_date(), "bad_number": ex.any_bad_number()})
    parts = [
        envelopes, payloads, exchange,
        records(price_rows, F.lit(True)), records(flow_rows, F.col("name").isin(*vd.KNOWN_NAMES)),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
