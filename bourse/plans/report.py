"""The daily digest: every screen of one day beside health, regime and holdings.

One snapshot at the as-of date (420-day lookback, all loaded tickers) is
written once to the report folder and read by every output; screens and the regime see only the
universe, holdings and the watchlist see every ticker. The store is only
read; the outputs are written under the report folder partitioned by date.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.calendar import resolve_as_of
from bourse.operators.loadlog import data_health
from bourse.operators.panel import attach_flows, restrict_to_universe, ticker_set
from bourse.operators.portfolio import mark_to_market, portfolio_totals, watchlist_view
from bourse.operators.regime import market_regime
from bourse.operators.screens import all_screens
from bourse.operators.snapshot import LOOKBACK_DAYS, feature_snapshot
from bourse.operators.store import Store
from bourse.plans import ingest, payloads
from bourse.sources.tables import read_table, run_folder, written


OUTPUTS = ["screens", "health", "regime", "holdings", "watchlist", "totals"]


@dataclass
class Digest:
    """All outputs of one daily report, as written and read back."""

    as_of: dt.date
    outputs: dict[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        """One written output (``screens``, ``health``, ``regime``, ``holdings``, ``watchlist``, ``totals``)."""
        return self.outputs[name]


def build_digest(
    spark: SparkSession,
    bars: DataFrame,
    flows: DataFrame,
    log: DataFrame,
    holdings: DataFrame,
    ticker_sets: DataFrame,
    out: str,
    requested: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> Digest:
    """Compute and write the digest for the last trading day on or before ``requested``."""
    as_of = resolve_as_of(bars, requested)
    if as_of is None:
        raise ValueError(f"no stored bar on or before {requested}")
    # Written once to the report folder: every output reads the stored
    # snapshot, so it is computed once and survives lost executors.
    snap = written(feature_snapshot(attach_flows(bars, flows), as_of, lookback_days), f"{out}/snapshot")
    universe = ticker_set(ticker_sets, "universe")
    in_universe = restrict_to_universe(snap, universe)
    day = spark.range(1).select(F.lit(as_of).alias("date"))
    outputs = {
        "screens": all_screens(in_universe, with_metrics=True),
        "health": data_health(log, as_of),
        "regime": market_regime(in_universe, day),
        "holdings": mark_to_market(holdings, bars, snap, as_of),
        "watchlist": watchlist_view(snap, ticker_set(ticker_sets, "watchlist")),
    }

    def write(name: str) -> DataFrame:
        df = outputs[name]
        dated = df if "date" in df.columns else df.withColumn("date", F.lit(as_of))
        return written(dated, f"{out}/{name}", "date")

    # The outputs are small and do not depend on each other, so their jobs run side by side.
    with ThreadPoolExecutor(len(outputs)) as pool:
        outputs = dict(zip(outputs, pool.map(write, list(outputs))))
    # Totals read the written marks instead of marking the holdings again.
    totals = portfolio_totals(outputs["holdings"].drop("date")).withColumn("date", F.lit(as_of))
    outputs["totals"] = written(totals, f"{out}/totals", "date")
    return Digest(as_of, outputs)


def daily_digest(spark: SparkSession, root: str, requested: dt.date | None = None) -> DataFrame:
    """The digest's screen table: ``date, section, rank, ticker, metrics``."""
    tables = [read_table(spark, root, n) for n in ("daily_bars", "daily_flows", "load_log", "holdings", "ticker_sets")]
    digest = build_digest(spark, *tables, run_folder(spark, "daily_digest"), requested)
    return digest.read("screens").select("date", "section", "rank", "ticker", "metrics")


def daily_run(
    spark: SparkSession, root: str, store: str | None = None, start: dt.date = payloads.LOAD_START, end: dt.date = payloads.LOAD_END
) -> DataFrame:
    """The whole daily job: load what the store lacks, then report from it.

    A load that failed in part is logged and does not stop the report. The
    outputs lie in the store's ``reports``, partitioned by date. Returns every
    pick of the screens with the ``value`` that ranks it.
    """
    tables = Store(spark, store or run_folder(spark, "daily_run"), root)
    ingest.incremental_load(tables, ingest.Landed.read(spark, root), start, end)
    current = [tables.read(t) for t in ("prices", "flows", "load_log")]
    lists = [read_table(spark, root, n) for n in ("holdings", "ticker_sets")]
    digest = build_digest(spark, *current, *lists, f"{tables.path}/reports/run={tables.manifest.runs[-1]}")
    return digest.read("screens").select("date", "section", "rank", "ticker", "value")
