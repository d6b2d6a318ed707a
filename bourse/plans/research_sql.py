"""DuckDB SQL that states what research jobs return."""

LIMIT_MOVE_FLAGS_SQL = """
WITH ticks(bound, tick) AS (
    VALUES (0, 0.01), (10, 0.05), (50, 0.1), (100, 0.5), (500, 1), (1000, 5)
), b AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM daily_bars
), caps AS (
    SELECT DISTINCT prev_close, round(prev_close * 1.1, 8) AS hi, round(prev_close * 0.9, 8) AS lo FROM b WHERE prev_close > 0
), limits AS (
    SELECT prev_close,
        (SELECT round(floor(round(hi / arg_max(tick, bound), 6)) * arg_max(tick, bound), 2) FROM ticks WHERE bound <= hi) AS limit_up,
        (SELECT round(ceil(round(lo / arg_max(tick, bound), 6)) * arg_max(tick, bound), 2) FROM ticks WHERE bound <= lo) AS limit_down
    FROM caps
)
SELECT ticker, date, close, prev_close, limit_up, limit_down,
    CASE WHEN close IS NULL OR limit_up IS NULL THEN NULL
         WHEN close >= limit_up AND close > prev_close THEN 'up'
         WHEN close <= limit_down AND close < prev_close THEN 'down' ELSE 'none' END AS move
FROM b LEFT JOIN limits USING (prev_close)
"""

INDICATOR_CROSS_SIGNALS_SQL = """
WITH p AS (
    SELECT b.ticker, b.date, b.close, f.foreign_net_shares AS f, f.trust_net_shares AS t, f.dealer_net_shares AS d
    FROM daily_bars b LEFT JOIN daily_flows f USING (ticker, date)
), m AS (
    SELECT *,
        CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS fast,
        CASE WHEN count(close) OVER w60 = 60 THEN avg(close) OVER w60 END AS slow,
        count(*) FILTER (f > 0) OVER w3 AS fb, count(*) FILTER (f < 0) OVER w3 AS fs,
        count(*) FILTER (t > 0) OVER w3 AS tb, count(*) FILTER (t < 0) OVER w3 AS ts,
        count(*) FILTER (d > 0) OVER w3 AS db, count(*) FILTER (d < 0) OVER w3 AS ds
    FROM p
    WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
        w60 AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING),
        w3 AS (PARTITION BY ticker ORDER BY date ROWS 2 PRECEDING)
), s AS (
    SELECT *, CASE WHEN abs(fast - slow) <= 1e-9 * greatest(fast, slow) THEN 0 ELSE sign(fast - slow) END AS side FROM m
), c AS (
    SELECT *, lag(side) OVER (PARTITION BY ticker ORDER BY date) AS was FROM s
)
SELECT ticker, date,
    CASE WHEN side IS NULL OR was IS NULL THEN NULL WHEN side != was THEN side ELSE 0 END::INT AS sma_cross,
    CASE WHEN fb = 3 THEN 1 WHEN fs = 3 THEN -1 ELSE 0 END AS foreign_signal,
    CASE WHEN tb = 3 THEN 1 WHEN ts = 3 THEN -1 ELSE 0 END AS trust_signal,
    CASE WHEN db = 3 THEN 1 WHEN ds = 3 THEN -1 ELSE 0 END AS dealer_signal
FROM c
"""

DIVIDEND_ADJUSTED_CLOSE_SQL = """
WITH e AS (
    SELECT ticker, ex_date, sum(cash) AS cash, sum(stock) AS stock
    FROM (SELECT DISTINCT ticker, ex_date, coalesce(cash, 0) AS cash, coalesce(stock, 0) AS stock FROM dividend_events)
    GROUP BY ticker, ex_date
), r AS (
    SELECT ticker, ex_date, (base - cash) / (base * (1 + stock)) AS ratio
    FROM (SELECT *, (SELECT arg_max(close, date) FROM daily_bars b
                     WHERE b.ticker = e.ticker AND b.date < e.ex_date AND close IS NOT NULL) AS base,
                 (SELECT max(date) FROM daily_bars b WHERE b.ticker = e.ticker) AS last_bar FROM e)
    WHERE ex_date <= last_bar
), f AS (
    SELECT b.ticker, b.date, any_value(b.close) AS close, coalesce(product(ratio), 1) AS factor
    FROM daily_bars b LEFT JOIN r ON r.ticker = b.ticker AND r.ex_date > b.date AND isfinite(ratio) AND ratio > 0
    GROUP BY b.ticker, b.date
)
SELECT ticker, date, close, factor, close * factor AS adj_close FROM f
"""
