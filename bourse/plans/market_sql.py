"""DuckDB SQL stating what the market analytics jobs return, for tests.

Each constant is one job at its default parameters, over views named after
the stored tables (``daily_bars``, ``daily_flows``, ``ticker_sets``,
``holdings``, ``load_log``). They are written independently of the Spark
plans: windows over the same definitions, recursive CTEs for the smoothing.
"""

LATEST_DATE_SQL = "(SELECT max(date) FROM daily_bars)"

TRADING_DAYS_SQL = """
SELECT DISTINCT date FROM daily_bars
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
"""

LAST_TRADING_DAY_SQL = "SELECT max(date) AS date FROM daily_bars"

PREVIOUS_TRADING_DAY_SQL = """
SELECT date, lag(date) OVER (ORDER BY date) AS previous
FROM (SELECT DISTINCT date FROM daily_bars)
"""

IS_TRADING_DAY_SQL = """
SELECT CAST(d.date AS DATE) AS date, d.date IN (SELECT date FROM daily_bars) AS trading
FROM (SELECT unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS date) d
"""

CALENDAR_GAP_REPORT_SQL = """
WITH days AS (SELECT DISTINCT date FROM daily_bars),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM daily_bars GROUP BY ticker)
SELECT s.ticker, d.date, 'prices' AS dataset
FROM spans s JOIN days d ON d.date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = s.ticker AND b.date = d.date)
UNION ALL
SELECT DISTINCT b.ticker, b.date, 'flows'
FROM daily_bars b
WHERE NOT EXISTS (SELECT 1 FROM daily_flows f WHERE f.ticker = b.ticker AND f.date = b.date)
"""

PANEL_SQL = """
SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.adj_close, b.volume,
       f.foreign_net_shares, f.trust_net_shares, f.dealer_net_shares
FROM daily_bars b
LEFT JOIN (SELECT DISTINCT * FROM daily_flows) f ON f.ticker = b.ticker AND f.date = b.date
"""

PRICE_FLOW_PANEL_SQL = f"""
SELECT * FROM ({PANEL_SQL}) p
WHERE p.ticker IN (SELECT ticker FROM ticker_sets WHERE set_name = 'universe')
  AND p.date BETWEEN {LATEST_DATE_SQL} - INTERVAL 420 DAY AND {LATEST_DATE_SQL}
"""

RESTRICT_TO_UNIVERSE_SQL = """
SELECT ticker, date, close, adj_close, volume FROM daily_bars
WHERE ticker IN (SELECT ticker FROM ticker_sets WHERE set_name = 'universe')
"""

TRACKED_TICKERS_SQL = "SELECT ticker FROM ticker_sets UNION SELECT ticker FROM holdings"

SMA_SQL = """
SELECT ticker, date,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS sma_20
FROM daily_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

RETURNS_SQL = """
SELECT ticker, date,
  CASE WHEN lag(adj_close, 20) OVER w <> 0 THEN adj_close / lag(adj_close, 20) OVER w - 1 END AS ret_20
FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

VOLUME_ZSCORE_SQL = """
SELECT ticker, date,
  CASE WHEN count(volume) OVER w = 60 AND stddev_samp(volume) OVER w > 0
       THEN (volume - avg(volume) OVER w) / stddev_samp(volume) OVER w END AS volume_z
FROM daily_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

HIGH_LOW_52W_SQL = """
SELECT ticker, date,
  CASE WHEN count(close) OVER w = 252 AND max(close) OVER w > min(close) OVER w
       THEN (close - min(close) OVER w) / (max(close) OVER w - min(close) OVER w) END AS range_pos
FROM daily_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
"""

DRAWDOWN_FROM_PEAK_SQL = """
SELECT ticker, date,
  CASE WHEN max(adj_close) OVER w <> 0 THEN adj_close / max(adj_close) OVER w - 1 END AS drawdown
FROM daily_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FLOW_SUM_SQL = f"""
SELECT ticker, date,
  CASE WHEN count(foreign_net_shares) OVER w = 5 THEN CAST(sum(foreign_net_shares) OVER w AS BIGINT) END
    AS foreign_sum_5
FROM ({PANEL_SQL}) p
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def _streak(col: str, name: str) -> str:
    return f"""
  CAST(s_{name} * (row_number() OVER (PARTITION BY ticker, g_{name} ORDER BY date)) AS BIGINT) AS {name}_streak"""


FLOW_STREAK_SQL = f"""
WITH p AS ({PANEL_SQL}),
s AS (
  SELECT ticker, date,
    CAST(coalesce(sign(foreign_net_shares), 0) AS BIGINT) AS s_foreign,
    CAST(coalesce(sign(trust_net_shares), 0) AS BIGINT) AS s_trust,
    CAST(coalesce(sign(dealer_net_shares), 0) AS BIGINT) AS s_dealer
  FROM p),
c AS (
  SELECT *,
    CASE WHEN lag(s_foreign) OVER w IS DISTINCT FROM s_foreign THEN 1 ELSE 0 END AS c_foreign,
    CASE WHEN lag(s_trust) OVER w IS DISTINCT FROM s_trust THEN 1 ELSE 0 END AS c_trust,
    CASE WHEN lag(s_dealer) OVER w IS DISTINCT FROM s_dealer THEN 1 ELSE 0 END AS c_dealer
  FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)),
g AS (
  SELECT *,
    sum(c_foreign) OVER w AS g_foreign, sum(c_trust) OVER w AS g_trust, sum(c_dealer) OVER w AS g_dealer
  FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT ticker, date, {_streak('foreign_net_shares', 'foreign')}, {_streak('trust_net_shares', 'trust')},
  {_streak('dealer_net_shares', 'dealer')}
FROM g
"""

FLOW_VS_VOLUME_SQL = f"""
SELECT ticker, date,
  CASE WHEN volume <> 0 THEN CAST(foreign_net_shares AS DOUBLE) / volume END AS foreign_vs_vol
FROM ({PANEL_SQL}) p
"""

EMA_SQL = """
WITH RECURSIVE b AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i FROM daily_bars),
r AS (
  SELECT ticker, i, date, close, close AS y FROM b WHERE i = 0
  UNION ALL
  SELECT b.ticker, b.i, b.date, b.close,
    CASE WHEN b.close IS NULL THEN r.y WHEN r.y IS NULL THEN b.close
         ELSE (1 - 2.0 / 21) * r.y + (2.0 / 21) * b.close END
  FROM r JOIN b ON b.ticker = r.ticker AND b.i = r.i + 1)
SELECT ticker, date, CASE WHEN close IS NOT NULL AND i >= 19 THEN y END AS ema_20 FROM r
"""


def rsi_series_sql(source: str, n: int = 14) -> str:
    """RSI per ticker over the rows of ``source`` (``ticker, date, close``)."""
    return f"""
WITH RECURSIVE b AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i,
    coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS d
  FROM ({source}) src),
r AS (
  SELECT ticker, i, date, greatest(d, 0) / {n} AS g, greatest(-d, 0) / {n} AS l FROM b WHERE i = 0
  UNION ALL
  SELECT b.ticker, b.i, b.date,
    (1 - 1.0 / {n}) * r.g + greatest(b.d, 0) / {n},
    (1 - 1.0 / {n}) * r.l + greatest(-b.d, 0) / {n}
  FROM r JOIN b ON b.ticker = r.ticker AND b.i = r.i + 1)
SELECT ticker, date, i,
  CASE WHEN i < {n - 1} THEN NULL
       WHEN l = 0 AND g > 0 THEN 100.0
       WHEN l = 0 AND g = 0 THEN NULL
       ELSE 100 - 100 / (1 + g / l) END AS rsi_{n}
FROM r
"""


RSI_SQL = f"SELECT ticker, date, rsi_14 FROM ({rsi_series_sql('SELECT ticker, date, close FROM daily_bars')})"


def snapshot_sql(as_of: str = LATEST_DATE_SQL, lookback_days: int = 420) -> str:
    """The 30-column feature snapshot at ``as_of`` (a SQL date expression)."""
    cut = f"""SELECT * FROM ({PANEL_SQL}) p
      WHERE p.date BETWEEN {as_of} - INTERVAL {lookback_days} DAY AND {as_of}"""
    return f"""
WITH c AS ({cut}),
w AS (
  SELECT ticker, date, close, adj_close, volume,
    foreign_net_shares AS fn, trust_net_shares AS tn, dealer_net_shares AS dn,
    CASE WHEN lag(adj_close, 1) OVER o <> 0 THEN adj_close / lag(adj_close, 1) OVER o - 1 END AS ret_1,
    CASE WHEN lag(adj_close, 20) OVER o <> 0 THEN adj_close / lag(adj_close, 20) OVER o - 1 END AS ret_20,
    CASE WHEN lag(adj_close, 60) OVER o <> 0 THEN adj_close / lag(adj_close, 60) OVER o - 1 END AS ret_60,
    CASE WHEN lag(adj_close, 120) OVER o <> 0 THEN adj_close / lag(adj_close, 120) OVER o - 1 END AS ret_120,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(close) OVER w60 = 60 THEN avg(close) OVER w60 END AS sma60,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS vol_mean_20,
    CASE WHEN count(volume) OVER w5 = 5 THEN sum(volume) OVER w5 END AS vol_sum_5,
    CASE WHEN count(volume) OVER w60 = 60 AND stddev_samp(volume) OVER w60 > 0
         THEN (volume - avg(volume) OVER w60) / stddev_samp(volume) OVER w60 END AS volume_z,
    CASE WHEN count(close) OVER w252 = 252 AND max(close) OVER w252 > min(close) OVER w252
         THEN (close - min(close) OVER w252) / (max(close) OVER w252 - min(close) OVER w252) END AS range_pos,
    CASE WHEN max(adj_close) OVER run <> 0 THEN adj_close / max(adj_close) OVER run - 1 END AS drawdown,
    CASE WHEN count(foreign_net_shares) OVER w5 = 5 THEN sum(foreign_net_shares) OVER w5 END AS foreign_sum_5,
    CASE WHEN count(trust_net_shares) OVER w5 = 5 THEN sum(trust_net_shares) OVER w5 END AS trust_sum_5
  FROM c
  WINDOW o AS (PARTITION BY ticker ORDER BY date),
    w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
    w60 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
    w252 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW),
    run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sg AS (
  SELECT ticker, date,
    coalesce(sign(fn), 0) AS sf, coalesce(sign(tn), 0) AS s_t, coalesce(sign(dn), 0) AS sd
  FROM w),
sc AS (
  SELECT *,
    CASE WHEN lag(sf) OVER o IS DISTINCT FROM sf THEN 1 ELSE 0 END AS cf,
    CASE WHEN lag(s_t) OVER o IS DISTINCT FROM s_t THEN 1 ELSE 0 END AS ct,
    CASE WHEN lag(sd) OVER o IS DISTINCT FROM sd THEN 1 ELSE 0 END AS cd
  FROM sg WINDOW o AS (PARTITION BY ticker ORDER BY date)),
st AS (
  SELECT *,
    sum(cf) OVER r AS gf, sum(ct) OVER r AS gt, sum(cd) OVER r AS gd
  FROM sc WINDOW r AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)),
streaks AS (
  SELECT ticker, date,
    CAST(sf * row_number() OVER (PARTITION BY ticker, gf ORDER BY date) AS BIGINT) AS foreign_streak,
    CAST(s_t * row_number() OVER (PARTITION BY ticker, gt ORDER BY date) AS BIGINT) AS trust_streak,
    CAST(sd * row_number() OVER (PARTITION BY ticker, gd ORDER BY date) AS BIGINT) AS dealer_streak
  FROM st),
rs AS ({rsi_series_sql(f"SELECT ticker, date, close FROM ({cut})")}),
agg AS (
  SELECT w.ticker,
    arg_max(close, w.date) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(adj_close, w.date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    arg_max(volume, w.date) FILTER (WHERE volume IS NOT NULL) AS volume,
    arg_max(ret_1, w.date) FILTER (WHERE ret_1 IS NOT NULL) AS ret_1,
    arg_max(ret_20, w.date) FILTER (WHERE ret_20 IS NOT NULL) AS ret_20,
    arg_max(ret_60, w.date) FILTER (WHERE ret_60 IS NOT NULL) AS ret_60,
    arg_max(ret_120, w.date) FILTER (WHERE ret_120 IS NOT NULL) AS ret_120,
    arg_max(sma20, w.date) FILTER (WHERE sma20 IS NOT NULL) AS sma20,
    arg_max(sma60, w.date) FILTER (WHERE sma60 IS NOT NULL) AS sma60,
    arg_max(vol_mean_20, w.date) FILTER (WHERE vol_mean_20 IS NOT NULL) AS vol_mean_20,
    arg_max(vol_sum_5, w.date) FILTER (WHERE vol_sum_5 IS NOT NULL) AS vol_sum_5,
    arg_max(volume_z, w.date) FILTER (WHERE volume_z IS NOT NULL) AS volume_z,
    arg_max(range_pos, w.date) FILTER (WHERE range_pos IS NOT NULL) AS range_pos,
    arg_max(drawdown, w.date) FILTER (WHERE drawdown IS NOT NULL) AS drawdown,
    arg_max(fn, w.date) FILTER (WHERE fn IS NOT NULL) AS foreign_net,
    arg_max(tn, w.date) FILTER (WHERE tn IS NOT NULL) AS trust_net,
    arg_max(dn, w.date) FILTER (WHERE dn IS NOT NULL) AS dealer_net,
    arg_max(foreign_sum_5, w.date) FILTER (WHERE foreign_sum_5 IS NOT NULL) AS foreign_sum_5,
    arg_max(trust_sum_5, w.date) FILTER (WHERE trust_sum_5 IS NOT NULL) AS trust_sum_5,
    max(w.date) AS last_date
  FROM w GROUP BY w.ticker),
rl AS (
  SELECT ticker, arg_max(rsi_14, date) FILTER (WHERE rsi_14 IS NOT NULL) AS rsi14 FROM rs GROUP BY ticker),
base AS (
  SELECT a.*, r.rsi14, s.foreign_streak, s.trust_streak, s.dealer_streak
  FROM agg a LEFT JOIN rl r USING (ticker)
  LEFT JOIN streaks s ON s.ticker = a.ticker AND s.date = a.last_date
  WHERE a.last_date = {as_of}
    AND a.ticker IN (SELECT ticker FROM daily_bars WHERE date = {as_of}))
SELECT ticker, CAST({as_of} AS DATE) AS date, close, adj_close, CAST(volume AS BIGINT) AS volume,
  ret_1, ret_20, ret_60, ret_120, sma20, sma60,
  CASE WHEN close <> 0 AND sma20 <> 0 THEN close / sma20 - 1 END AS dist_sma20,
  rsi14,
  CASE WHEN volume <> 0 AND vol_mean_20 <> 0 THEN volume / vol_mean_20 END AS vol_ratio,
  volume_z, range_pos, drawdown,
  CAST(foreign_net AS BIGINT) AS foreign_net, CAST(trust_net AS BIGINT) AS trust_net,
  CAST(dealer_net AS BIGINT) AS dealer_net,
  foreign_streak, trust_streak, dealer_streak,
  CAST(foreign_sum_5 AS BIGINT) AS foreign_sum_5, CAST(trust_sum_5 AS BIGINT) AS trust_sum_5,
  CASE WHEN vol_sum_5 <> 0
       THEN CAST(coalesce(foreign_sum_5, 0) + coalesce(trust_sum_5, 0) AS DOUBLE) / vol_sum_5 END
    AS inst_flow_strength,
  (coalesce(ret_20, 0) + coalesce(ret_60, 0) + coalesce(ret_120, 0))
    / nullif((ret_20 IS NOT NULL)::INT + (ret_60 IS NOT NULL)::INT + (ret_120 IS NOT NULL)::INT, 0)
    AS momentum_score,
  CASE WHEN close <> 0 AND sma20 <> 0 THEN sma20 / close - 1 END AS mean_reversion_score,
  CASE WHEN close <> 0 AND sma20 <> 0 THEN close - sma20 > 1e-9 * abs(sma20) END AS above_sma20,
  CASE WHEN close <> 0 AND sma60 <> 0 THEN close - sma60 > 1e-9 * abs(sma60) END AS above_sma60
FROM base
"""


FEATURE_SNAPSHOT_SQL = snapshot_sql()

UNIVERSE_SNAPSHOT = f"""(SELECT * FROM ({FEATURE_SNAPSHOT_SQL}) s
  WHERE s.ticker IN (SELECT ticker FROM ticker_sets WHERE set_name = 'universe'))"""


def _screen(columns: str, order: str, where: str = "TRUE", limit: int | None = None) -> str:
    lim = f"WHERE rank <= {limit}" if limit else ""
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {order}, ticker) AS INTEGER) AS rank, ticker, {columns}
  FROM {UNIVERSE_SNAPSHOT} u WHERE {where}) {lim}
"""


MOVERS = "close, ret_1, volume_z"
TOP_GAINERS_SQL = _screen(MOVERS, "ret_1 DESC NULLS LAST", limit=5)
TOP_LOSERS_SQL = _screen(MOVERS, "ret_1 ASC NULLS LAST", limit=5)
VOLUME_ANOMALIES_SQL = _screen(MOVERS, "volume_z DESC", "volume_z > 2")
NEAR_52W_HIGH_SQL = _screen("close, range_pos", "range_pos DESC", "range_pos >= 0.98")
NEAR_52W_LOW_SQL = _screen("close, range_pos", "range_pos ASC", "range_pos <= 0.02")
TOP_FOREIGN_BUYS_SQL = _screen("foreign_net, foreign_streak", "foreign_net DESC", "foreign_net IS NOT NULL", 5)
TOP_FOREIGN_SELLS_SQL = _screen("foreign_net, foreign_streak", "foreign_net ASC", "foreign_net IS NOT NULL", 5)
BOTH_BOUGHT_SQL = _screen("foreign_net, trust_net", "foreign_net DESC", "foreign_net > 0 AND trust_net > 0", 8)
ACTIVE_STREAKS_SQL = _screen(
    "foreign_streak, trust_streak", "foreign_streak DESC", "abs(foreign_streak) >= 3 OR abs(trust_streak) >= 3"
)
MOMENTUM_RANKING_SQL = _screen(
    "close, ret_20, ret_60, momentum_score, rsi14", "momentum_score DESC", "momentum_score IS NOT NULL", 10
)
MEAN_REVERSION_CANDIDATES_SQL = _screen(
    "close, rsi14, dist_sma20, mean_reversion_score",
    "mean_reversion_score DESC",
    "rsi14 < 35.0 AND above_sma20 = FALSE AND mean_reversion_score IS NOT NULL",
    10,
)

MOMENTUM_SCORE_SQL = f"SELECT ticker, ret_20, ret_60, ret_120, momentum_score FROM ({FEATURE_SNAPSHOT_SQL})"
SMA_DISTANCE_SQL = f"SELECT ticker, dist_sma20, mean_reversion_score FROM ({FEATURE_SNAPSHOT_SQL})"
TREND_FLAGS_SQL = f"SELECT ticker, above_sma20, above_sma60 FROM ({FEATURE_SNAPSHOT_SQL})"
VOLUME_RATIO_SQL = f"SELECT ticker, vol_ratio FROM ({FEATURE_SNAPSHOT_SQL})"
INST_FLOW_STRENGTH_SQL = f"SELECT ticker, inst_flow_strength FROM ({FEATURE_SNAPSHOT_SQL})"

MARKET_REGIME_SQL = f"""
WITH u AS {UNIVERSE_SNAPSHOT},
a AS (
  SELECT count(*) FILTER (WHERE above_sma20 IS NOT NULL AND above_sma60 IS NOT NULL) AS n,
    count(*) FILTER (WHERE above_sma20 IS NOT NULL AND above_sma60 IS NOT NULL AND above_sma20) AS n20,
    count(*) FILTER (WHERE above_sma20 IS NOT NULL AND above_sma60 IS NOT NULL AND above_sma60) AS n60,
    coalesce(median(ret_20), 0.0) AS med
  FROM u),
v AS (
  SELECT n, CASE WHEN n > 0 THEN n20 / n ELSE 0.0 END AS p20, CASE WHEN n > 0 THEN n60 / n ELSE 0.0 END AS p60,
    CASE WHEN n > 0 THEN med ELSE 0.0 END AS med FROM a),
votes AS (
  SELECT *,
    CASE WHEN n > 0 THEN (p20 >= 0.6)::INT + (p60 >= 0.6)::INT + (med > 0)::INT ELSE 0 END AS bull,
    CASE WHEN n > 0 THEN (p20 <= 0.4)::INT + (p60 <= 0.4)::INT + (med < 0)::INT ELSE 0 END AS bear
  FROM v)
SELECT CAST({LATEST_DATE_SQL} AS DATE) AS date,
  CASE WHEN bull >= 2 THEN 'Bull' WHEN bear >= 2 THEN 'Bear' ELSE 'Neutral' END AS regime,
  CAST(n AS BIGINT) AS breadth_n, p20 AS pct_above_sma20, p60 AS pct_above_sma60, med AS median_ret_20,
  CAST(bull AS INTEGER) AS bull_votes, CAST(bear AS INTEGER) AS bear_votes
FROM votes
"""

MARK_TO_MARKET_SQL = f"""
WITH lb AS (
  SELECT ticker, arg_max_null(close, date) AS close, arg_max_null(prev, date) AS prev FROM (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
    FROM daily_bars WHERE date <= {LATEST_DATE_SQL}) GROUP BY ticker),
s AS ({FEATURE_SNAPSHOT_SQL})
SELECT h.ticker, h.qty, h.avg_cost, lb.close,
  CASE WHEN lb.close <> 0 AND lb.prev <> 0 THEN lb.close / lb.prev - 1 END AS day_move,
  CASE WHEN lb.close <> 0 THEN h.qty * lb.close END AS market_value,
  CASE WHEN lb.close <> 0 THEN h.qty * lb.close - h.qty * h.avg_cost END AS unrealized_pnl,
  CASE WHEN lb.close <> 0 AND h.avg_cost <> 0 THEN lb.close / h.avg_cost - 1 END AS unrealized_pct,
  s.rsi14, s.above_sma20, s.foreign_streak
FROM holdings h LEFT JOIN lb USING (ticker) LEFT JOIN s USING (ticker)
"""

PORTFOLIO_TOTALS_SQL = f"""
SELECT coalesce(sum(coalesce(market_value, 0)), 0.0) AS market_value,
  coalesce(sum(coalesce(unrealized_pnl, 0)), 0.0) AS unrealized_pnl
FROM ({MARK_TO_MARKET_SQL})
"""

WATCHLIST_VIEW_SQL = f"""
SELECT ticker, close, ret_1, ret_20, rsi14, above_sma20, momentum_score, foreign_streak
FROM ({FEATURE_SNAPSHOT_SQL})
WHERE ticker IN (SELECT ticker FROM ticker_sets WHERE set_name = 'watchlist')
"""

HOLDINGS_VALUE_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT date FROM daily_bars WHERE date BETWEEN DATE '2025-01-02' AND {LATEST_DATE_SQL}),
m AS (
  SELECT d.date, h.ticker, h.qty, h.avg_cost,
    (SELECT arg_max_null(b.close, b.date) FROM daily_bars b WHERE b.ticker = h.ticker AND b.date <= d.date) AS close
  FROM days d, holdings h)
SELECT date, ticker, close,
  CASE WHEN close <> 0 THEN qty * close END AS market_value,
  CASE WHEN close <> 0 THEN qty * close - qty * avg_cost END AS unrealized_pnl
FROM m
"""


def _joined(parts: list[tuple[str, list[str]]]) -> str:
    """Join per-indicator results on (ticker, date), keeping the named columns."""
    sel = ", ".join(f"t{i}.{c}" for i, (_, cols) in enumerate(parts) for c in cols)
    first = f"({parts[0][0]}) t0"
    joins = " ".join(
        f"JOIN ({sql}) t{i} ON t{i}.ticker = t0.ticker AND t{i}.date = t0.date"
        for i, (sql, _) in enumerate(parts)
        if i
    )
    return f"SELECT t0.ticker, t0.date, {sel} FROM {first} {joins}"


SMA_60_SQL = SMA_SQL.replace("19 PRECEDING", "59 PRECEDING").replace("= 20", "= 60").replace("sma_20", "sma_60")
RETURNS_1_SQL = RETURNS_SQL.replace("lag(adj_close, 20)", "lag(adj_close, 1)").replace("ret_20", "ret_1")
TRUST_SUM_SQL = FLOW_SUM_SQL.replace("foreign_net_shares", "trust_net_shares").replace("foreign_sum_5", "trust_sum_5")

APPLY_INDICATORS_SQL = _joined(
    [
        (SMA_SQL, ["sma_20"]),
        (SMA_60_SQL, ["sma_60"]),
        (RSI_SQL, ["rsi_14"]),
        (RETURNS_1_SQL, ["ret_1"]),
        (FLOW_STREAK_SQL, ["trust_streak"]),
    ]
)

INDICATOR_PANEL_SQL = _joined(
    [
        (SMA_SQL, ["sma_20"]),
        (EMA_SQL, ["ema_20"]),
        (RSI_SQL, ["rsi_14"]),
        (RETURNS_1_SQL, ["ret_1"]),
        (RETURNS_SQL, ["ret_20"]),
        (VOLUME_ZSCORE_SQL, ["volume_z"]),
        (HIGH_LOW_52W_SQL, ["range_pos"]),
        (DRAWDOWN_FROM_PEAK_SQL, ["drawdown"]),
        (FLOW_SUM_SQL, ["foreign_sum_5"]),
        (TRUST_SUM_SQL, ["trust_sum_5"]),
        (FLOW_STREAK_SQL, ["foreign_streak", "trust_streak"]),
        (FLOW_VS_VOLUME_SQL, ["foreign_vs_vol"]),
    ]
)

_FEATURES = [
    "close", "adj_close", "volume", "ret_1", "ret_20", "ret_60", "ret_120", "sma20", "sma60", "dist_sma20",
    "rsi14", "vol_ratio", "volume_z", "range_pos", "drawdown", "foreign_net", "trust_net", "dealer_net",
    "foreign_streak", "trust_streak", "dealer_streak", "foreign_sum_5", "trust_sum_5", "inst_flow_strength",
    "momentum_score", "mean_reversion_score", "above_sma20", "above_sma60",
]

TICKER_FEATURES_SQL = f"""
SELECT ticker, feature, value FROM (
  SELECT ticker, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES)}
  FROM ({FEATURE_SNAPSHOT_SQL})
  WHERE ticker IN (SELECT ticker FROM ticker_sets WHERE set_name = 'watchlist'))
UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_FEATURES)}))
"""
