"""Table contracts as explicit Spark schemas, and the check that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


# Curated store.
PRICES = _schema(
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

FLOWS = _schema(
    ("ticker", StringType()),
    ("date", DateType()),
    ("foreign_net_shares", LongType()),
    ("trust_net_shares", LongType()),
    ("dealer_net_shares", LongType()),
)

LOAD_LOG = _schema(
    ("source", StringType()),
    ("dataset", StringType()),
    ("ticker", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("rows", IntegerType()),
    ("status", StringType()),
    ("message", StringType()),
    ("fetched_at", TimestampType()),
)

# When a stored row arrived: the landing of its envelope, its place there, and the run that stored it.
ARRIVAL = _schema(("landed_at", TimestampType()), ("batch_id", LongType()), ("seq", IntegerType()), ("run", LongType()))

HOLDINGS = _schema(
    ("ticker", StringType()),
    ("qty", LongType()),
    ("avg_cost", DoubleType()),
)

POSITIONS = _schema(
    ("ticker", StringType()),
    ("qty", LongType()),
    ("avg_cost", DoubleType()),
    ("opened_at", DateType()),
    ("closed_at", DateType()),
)

DIVIDEND_EVENTS = _schema(
    ("ticker", StringType()), ("ex_date", DateType()), ("cash", DoubleType()), ("stock", DoubleType())
)

TICKER_SETS = _schema(("set_name", StringType()), ("ticker", StringType()))

# Landed payloads.
FETCH_BATCHES = _schema(
    ("batch_id", LongType()),
    ("request_id", LongType()),
    ("source", StringType()),
    ("dataset", StringType()),
    ("ticker", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("landed_at", TimestampType()),
    ("status", StringType()),
    ("msg", StringType()),
)

VENDOR_PRICE_ROWS = _schema(
    ("batch_id", LongType()),
    ("seq", IntegerType()),
    ("date", StringType()),
    ("stock_id", StringType()),
    ("Trading_Volume", LongType()),
    ("Trading_money", LongType()),
    ("open", DoubleType()),
    ("max", DoubleType()),
    ("min", DoubleType()),
    ("close", DoubleType()),
    ("spread", DoubleType()),
    ("Trading_turnover", LongType()),
)

VENDOR_ADJ_ROWS = _schema(
    ("batch_id", LongType()),
    ("seq", IntegerType()),
    ("date", StringType()),
    ("stock_id", StringType()),
    ("Trading_Volume", LongType()),
    ("open", DoubleType()),
    ("max", DoubleType()),
    ("min", DoubleType()),
    ("close", DoubleType()),
)

VENDOR_FLOW_ROWS = _schema(
    ("batch_id", LongType()),
    ("seq", IntegerType()),
    ("date", StringType()),
    ("stock_id", StringType()),
    ("name", StringType()),
    ("buy", LongType()),
    ("sell", LongType()),
)

EXCHANGE_MONTHS = _schema(
    ("batch_id", LongType()),
    ("stat", StringType()),
    ("date", StringType()),
    ("title", StringType()),
    ("fields", ArrayType(StringType())),
    ("data", ArrayType(ArrayType(StringType()))),
)

TABLES: dict[str, StructType] = {
    "daily_bars": PRICES,
    "positions": POSITIONS,
    "daily_flows": FLOWS,
    "load_log": LOAD_LOG,
    "holdings": HOLDINGS,
    "ticker_sets": TICKER_SETS,
    "dividend_events": DIVIDEND_EVENTS,
    "fetch_batches": FETCH_BATCHES,
    "vendor_price_rows": VENDOR_PRICE_ROWS,
    "vendor_adj_rows": VENDOR_ADJ_ROWS,
    "vendor_flow_rows": VENDOR_FLOW_ROWS,
    "exchange_months": EXCHANGE_MONTHS,
}


class SchemaDriftError(ValueError):
    """A frame's column names, order or types differ from its contract."""


def assert_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Fail when ``df`` does not carry exactly ``schema``'s names, order and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise SchemaDriftError(f"{name}: columns {got} do not match contract {want}")
    return df
