"""DuckDB SQL stating what the ingest-side jobs return, for tests.

Views carry the table names (``fetch_batches``, ``vendor_price_rows``,
``vendor_adj_rows``, ``vendor_flow_rows``, ``exchange_months``,
``daily_bars``, ``daily_flows``, ``load_log``, ``holdings``,
``ticker_sets``). Each constant is one job at its default parameters.
"""

GOOD = "NOT (status IS NOT NULL AND status <> '200' AND (msg IS NULL OR msg <> 'success'))"
VALID_TICKER = "regexp_full_match(ticker, '[0-9]{4}')"


def _clean(text: str) -> str:
    return f"replace(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'), ',', '')"


DECIMAL = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$'"


def _value(text: str) -> str:
    c = _clean(text)
    return f"CASE WHEN {c} NOT IN ('', '-', '--') AND regexp_matches({c}, {DECIMAL}) THEN TRY_CAST({c} AS DOUBLE) END"


def _bad(text: str) -> str:
    c = _clean(text)
    return f"({text} IS NOT NULL AND {c} NOT IN ('', '-', '--') AND NOT regexp_matches({c}, {DECIMAL}))"


def _roc(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    parts = f"string_split({t}, '/')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+/[0-9]+/[0-9]+') THEN "
        f"CAST(try_strptime(printf('%04d-%02d-%02d', TRY_CAST({parts}[1] AS BIGINT) + 1911, "
        f"TRY_CAST({parts}[2] AS BIGINT), TRY_CAST({parts}[3] AS BIGINT)), '%Y-%m-%d') AS DATE) END"
    )


ISO = "CAST(try_strptime(date, '%Y-%m-%d') AS DATE)"

SCAN_VENDOR_PAYLOADS_SQL = f"""
WITH counts AS (
  SELECT batch_id, 'price' AS dataset, count(*) AS n FROM vendor_price_rows GROUP BY 1
  UNION ALL SELECT batch_id, 'price_adj', count(*) FROM vendor_adj_rows GROUP BY 1
  UNION ALL SELECT batch_id, 'flows', count(*) FROM vendor_flow_rows GROUP BY 1)
SELECT b.batch_id, b.dataset, b.ticker, {GOOD} AS good,
  CAST(CASE WHEN {GOOD} THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS records
FROM fetch_batches b LEFT JOIN counts c ON c.batch_id = b.batch_id AND c.dataset = b.dataset
WHERE b.source = 'vendor'
"""

EXCHANGE_ROWS = """
SELECT m.batch_id, m.stat, m.date AS month_text, u.fields, CAST(u.pos AS INTEGER) AS pos
FROM exchange_months m,
  LATERAL (SELECT unnest(m.data) AS fields, unnest(range(len(m.data))) AS pos) u
"""

SCAN_EXCHANGE_PAYLOADS_SQL = f"""
SELECT r.batch_id, b.ticker, CAST(try_strptime(r.month_text, '%Y%m%d') AS DATE) AS month, r.pos, r.fields
FROM ({EXCHANGE_ROWS}) r JOIN fetch_batches b ON b.batch_id = r.batch_id AND b.source = 'exchange'
WHERE r.stat IS NULL OR r.stat = 'OK'
"""

NORMALIZE_PRICES_SQL = f"""
SELECT r.batch_id, r.seq, b.ticker, CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) AS date,
  r.open, r.max AS high, r.min AS low, r.close, r.Trading_Volume AS volume
FROM vendor_price_rows r JOIN fetch_batches b USING (batch_id)
WHERE b.source = 'vendor' AND b.dataset = 'price' AND {GOOD.replace('status', 'b.status').replace('msg', 'b.msg')}
"""

ADJ_SQL = f"""
SELECT b.request_id, CAST(try_strptime(a.date, '%Y-%m-%d') AS DATE) AS date, arg_max(a.close, a.seq) AS adj
FROM vendor_adj_rows a JOIN fetch_batches b USING (batch_id)
WHERE b.source = 'vendor' AND b.dataset = 'price_adj' AND {GOOD.replace('status', 'b.status').replace('msg', 'b.msg')}
  AND try_strptime(a.date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

ATTACHED = f"""
SELECT p.batch_id, p.seq, p.ticker, p.date, p.open, p.high, p.low, p.close,
  coalesce(a.adj, p.close) AS adj_close, p.volume, b.landed_at, b.request_id
FROM ({NORMALIZE_PRICES_SQL}) p JOIN fetch_batches b USING (batch_id)
LEFT JOIN ({ADJ_SQL}) a ON a.request_id = b.request_id AND a.date = p.date
"""

ATTACH_ADJUSTED_CLOSE_SQL = f"SELECT batch_id, seq, ticker, date, close, adj_close FROM ({ATTACHED})"

CANONICALIZE_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, batch_id DESC, seq DESC) AS rk
  FROM ({ATTACHED}) WHERE date IS NOT NULL)
WHERE rk = 1
"""

NET_FLOWS_BY_INVESTOR_SQL = f"""
SELECT r.batch_id, b.ticker, CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) AS date,
  CAST(coalesce(sum(CASE WHEN r.name IN ('Foreign_Investor', 'Foreign_Dealer_Self') THEN coalesce(r.buy - r.sell, 0) ELSE 0 END), 0) AS BIGINT) AS foreign_net_shares,
  CAST(coalesce(sum(CASE WHEN r.name IN ('Investment_Trust') THEN coalesce(r.buy - r.sell, 0) ELSE 0 END), 0) AS BIGINT) AS trust_net_shares,
  CAST(coalesce(sum(CASE WHEN r.name IN ('Dealer_self', 'Dealer_Hedging') THEN coalesce(r.buy - r.sell, 0) ELSE 0 END), 0) AS BIGINT) AS dealer_net_shares
FROM vendor_flow_rows r JOIN fetch_batches b USING (batch_id)
WHERE b.source = 'vendor' AND b.dataset = 'flows' AND {GOOD.replace('status', 'b.status').replace('msg', 'b.msg')}
  AND try_strptime(r.date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3
"""

CANONICAL_FLOWS_SQL = f"""
SELECT ticker, date, foreign_net_shares, trust_net_shares, dealer_net_shares FROM (
  SELECT n.*, row_number() OVER (PARTITION BY n.ticker, n.date ORDER BY b.landed_at DESC, n.batch_id DESC) AS rk
  FROM ({NET_FLOWS_BY_INVESTOR_SQL}) n JOIN fetch_batches b USING (batch_id))
WHERE rk = 1
"""

RAW_INVENTORY_SQL = f"SELECT DISTINCT source, dataset FROM fetch_batches WHERE {GOOD}"

CHECK_TICKERS_SQL = f"""
SELECT origin, ticker, count(*) AS n FROM (
  SELECT 'fetch_batches' AS origin, ticker FROM fetch_batches
  UNION ALL SELECT 'ticker_sets', ticker FROM ticker_sets
  UNION ALL SELECT 'holdings', ticker FROM holdings)
WHERE ticker IS NULL OR NOT {VALID_TICKER}
GROUP BY 1, 2
"""

EXPAND_MONTHS_SQL = """
SELECT batch_id, CAST(unnest(range(date_trunc('month', start_date), date_trunc('month', end_date) + INTERVAL 1 DAY,
  INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM fetch_batches WHERE date_trunc('month', start_date) <= date_trunc('month', end_date)
"""

CONVERT_ROC_DATES_SQL = f"""
SELECT batch_id, pos, fields[1] AS text, {_roc('fields[1]')} AS date, {_roc('fields[1]')} IS NULL AS bad
FROM ({EXCHANGE_ROWS}) WHERE len(fields) >= 1
"""

CLEAN_NUMERIC_TEXT_SQL = f"""
SELECT batch_id, pos, CAST(f AS INTEGER) AS field, fields[f + 1] AS text,
  {_value('fields[f + 1]')} AS value, {_bad('fields[f + 1]')} AS bad
FROM ({EXCHANGE_ROWS}) r, range(1, 9) t(f)
WHERE f < len(fields)
"""

LOTS_TO_SHARES_SQL = f"""
SELECT batch_id, pos, CAST(x AS DOUBLE) AS lots, CAST(round_even(x * 1000, 0) AS BIGINT) AS shares FROM (
  SELECT batch_id, pos,
    CASE WHEN {_clean('fields[2]')} NOT IN ('', '-', '--') AND regexp_matches({_clean('fields[2]')}, {DECIMAL})
         THEN TRY_CAST({_clean('fields[2]')} AS DECIMAL(38, 12)) END AS x
  FROM ({EXCHANGE_ROWS}))
WHERE x IS NOT NULL
"""

NORMALIZE_EXCHANGE_QUOTES_SQL = f"""
SELECT batch_id, pos, ticker, {_roc('fields[1]')} AS date, {_value('fields[7]')} AS close,
  CAST(coalesce(floor({_value('fields[2]')}), 0) AS BIGINT) AS volume
FROM ({SCAN_EXCHANGE_PAYLOADS_SQL})
WHERE {_roc('fields[1]')} IS NOT NULL AND {_value('fields[7]')} IS NOT NULL
  AND NOT {_bad('fields[7]')} AND NOT {_bad('fields[2]')}
"""

CLOSES_IN_RANGE_SQL = f"""
SELECT ticker, date, close FROM ({NORMALIZE_EXCHANGE_QUOTES_SQL})
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-10-31'
"""

LOAD_CHECKPOINTS_SQL = """
SELECT source, dataset, ticker, max(end_date) AS checkpoint FROM load_log WHERE status = 'ok' GROUP BY 1, 2, 3
"""

LOAD_COVERAGE_SQL = """
SELECT source, dataset, ticker, min(start_date) AS first, max(end_date) AS last, CAST(sum(rows) AS BIGINT) AS rows
FROM load_log WHERE status = 'ok' GROUP BY 1, 2, 3
"""

DATA_HEALTH_SQL = """
SELECT dataset, max(end_date) AS last, CAST(sum(rows) AS BIGINT) AS rows,
  CAST(date_diff('day', max(end_date), (SELECT max(date) FROM daily_bars)) AS INTEGER) AS stale_days,
  date_diff('day', max(end_date), (SELECT max(date) FROM daily_bars)) > 0 AS stale
FROM load_log WHERE status = 'ok' GROUP BY 1
"""

PLAN_LOAD_RANGES_SQL = f"""
WITH t AS (SELECT DISTINCT ticker FROM fetch_batches WHERE source = 'vendor' AND {VALID_TICKER}),
u AS (SELECT ticker, d AS dataset FROM t, (VALUES ('prices'), ('flows')) v(d)),
c AS ({LOAD_CHECKPOINTS_SQL})
SELECT u.ticker, u.dataset, c.checkpoint,
  coalesce(c.checkpoint >= DATE '2025-12-31', FALSE) AS skip,
  CASE WHEN coalesce(c.checkpoint >= DATE '2025-12-31', FALSE) THEN NULL
       WHEN c.checkpoint IS NULL THEN DATE '2000-01-03'
       ELSE greatest(DATE '2000-01-03', CAST(c.checkpoint + INTERVAL 1 DAY AS DATE)) END AS load_start,
  CASE WHEN coalesce(c.checkpoint >= DATE '2025-12-31', FALSE) THEN NULL ELSE DATE '2025-12-31' END AS load_end
FROM u LEFT JOIN c ON c.source = 'vendor' AND c.dataset = u.dataset AND c.ticker = u.ticker
"""

SAMPLE_LATEST_CLOSES_SQL = """
WITH chosen AS (SELECT DISTINCT ticker FROM daily_bars ORDER BY md5('check' || ticker) LIMIT 5)
SELECT ticker, max(date) AS date, arg_max_null(close, date) AS close
FROM daily_bars WHERE ticker IN (SELECT ticker FROM chosen) GROUP BY ticker
"""

RESTATED_BARS_SQL = f"""
SELECT b.ticker, b.date, b.close AS old_close, c.close AS new_close, b.adj_close AS old_adj, c.adj_close AS new_adj
FROM daily_bars b JOIN ({CANONICALIZE_SQL}) c USING (ticker, date)
WHERE (b.close IS NULL) <> (c.close IS NULL) OR abs(b.close - c.close) > 1e-9
   OR (b.adj_close IS NULL) <> (c.adj_close IS NULL) OR abs(b.adj_close - c.adj_close) > 1e-9
"""

SCAN_RAW_DATASET_SQL = CANONICALIZE_SQL

UPSERT_BY_KEY_SQL = f"""
WITH incoming AS (SELECT * FROM ({CANONICAL_FLOWS_SQL}) WHERE {VALID_TICKER})
SELECT * FROM incoming
UNION ALL
SELECT f.* FROM daily_flows f WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.ticker = f.ticker AND i.date = f.date)
"""

MERGE_RAW_PARTITIONS_SQL = f"""
WITH incoming AS (SELECT * FROM ({CANONICALIZE_SQL}) WHERE {VALID_TICKER}),
merged AS (
  SELECT * FROM incoming
  UNION ALL
  SELECT b.* FROM daily_bars b WHERE NOT EXISTS (
    SELECT 1 FROM incoming i WHERE i.ticker = b.ticker AND i.date = b.date))
SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, open, high, low, close, adj_close, volume FROM merged
"""

STREAM_INGEST_PRICES_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume FROM ({MERGE_RAW_PARTITIONS_SQL})
"""

STREAM_INGEST_FLOWS_SQL = UPSERT_BY_KEY_SQL

REPLACE_POSITIONS_SQL = """
SELECT ticker, qty, avg_cost, CAST(NULL AS DATE) AS opened_at, CAST(NULL AS DATE) AS closed_at FROM holdings
"""

RECONCILE_CLOSES_SQL = f"""
WITH p AS (SELECT ticker, max(date) AS date, arg_max_null(close, date) AS primary_close FROM daily_bars GROUP BY 1),
ok_months AS (
  SELECT DISTINCT b.ticker, CAST(try_strptime(m.date, '%Y%m%d') AS DATE) AS month
  FROM exchange_months m JOIN fetch_batches b ON b.batch_id = m.batch_id AND b.source = 'exchange'
  WHERE m.stat IS NULL OR m.stat = 'OK'),
checked AS (
  SELECT p.* FROM p JOIN ok_months o ON o.ticker = p.ticker AND o.month = date_trunc('month', p.date)),
q AS (
  SELECT n.ticker, n.date, n.close, row_number() OVER (PARTITION BY n.ticker, n.date
    ORDER BY b.landed_at DESC, n.batch_id DESC, n.pos DESC) AS rk
  FROM ({NORMALIZE_EXCHANGE_QUOTES_SQL}) n JOIN fetch_batches b USING (batch_id)),
s AS (SELECT ticker, date, close AS secondary FROM q WHERE rk = 1),
cmp AS (
  SELECT c.ticker, c.date, c.primary_close AS "primary", s.secondary,
    CASE WHEN s.secondary IS NULL THEN 'missing'
         WHEN abs(c.primary_close - s.secondary) > 1e-6 THEN 'gap' END AS note
  FROM checked c LEFT JOIN s USING (ticker, date))
SELECT ticker, date, "primary", secondary, note, (SELECT count(*) FROM checked) AS checked
FROM cmp WHERE note IS NOT NULL
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT DISTINCT batch_id, seq, reason FROM (
  SELECT batch_id, CAST(NULL AS INTEGER) AS seq, 'bad_status' AS reason
  FROM fetch_batches WHERE source = 'vendor' AND NOT ({GOOD})
  UNION ALL
  SELECT batch_id, NULL, 'bad_status' FROM exchange_months WHERE NOT (stat IS NULL OR stat = 'OK')
  UNION ALL
  SELECT batch_id, NULL, 'bad_ticker' FROM fetch_batches WHERE ticker IS NULL OR NOT {VALID_TICKER}
  UNION ALL
  SELECT r.batch_id, r.seq, CASE WHEN {ISO.replace('date', 'r.date')} IS NULL THEN 'bad_date' ELSE 'out_of_range' END
  FROM (SELECT batch_id, seq, date FROM vendor_price_rows UNION ALL SELECT batch_id, seq, date FROM vendor_flow_rows) r
  LEFT JOIN fetch_batches b USING (batch_id)
  WHERE {ISO.replace('date', 'r.date')} IS NULL
     OR NOT ({ISO.replace('date', 'r.date')} BETWEEN b.start_date AND b.end_date)
  UNION ALL
  SELECT batch_id, seq, 'unknown_name' FROM vendor_flow_rows
  WHERE name NOT IN ('Foreign_Investor', 'Foreign_Dealer_Self', 'Investment_Trust', 'Dealer_self', 'Dealer_Hedging')
  UNION ALL
  SELECT batch_id, pos, 'bad_date' FROM ({CONVERT_ROC_DATES_SQL}) WHERE bad
  UNION ALL
  SELECT batch_id, pos, 'bad_number' FROM ({CLEAN_NUMERIC_TEXT_SQL}) WHERE bad)
"""

_LOADED = f"""
plan AS ({PLAN_LOAD_RANGES_SQL}),
loaded_prices AS (
  SELECT c.* FROM ({CANONICALIZE_SQL}) c
  JOIN plan p ON p.ticker = c.ticker AND p.dataset = 'prices' AND NOT p.skip
  WHERE c.date BETWEEN p.load_start AND p.load_end),
loaded_flows AS (
  SELECT c.* FROM ({CANONICAL_FLOWS_SQL}) c
  JOIN plan p ON p.ticker = c.ticker AND p.dataset = 'flows' AND NOT p.skip
  WHERE c.date BETWEEN p.load_start AND p.load_end)"""

INCREMENTAL_LOAD_SQL = f"""
WITH {_LOADED}
SELECT * FROM loaded_prices
UNION ALL
SELECT b.* FROM daily_bars b
WHERE NOT EXISTS (SELECT 1 FROM loaded_prices l WHERE l.ticker = b.ticker AND l.date = b.date)
"""

LOAD_SUMMARY_SQL = f"""
WITH {_LOADED},
env AS (
  SELECT ticker, CASE WHEN dataset = 'price' THEN 'prices' ELSE 'flows' END AS dataset, start_date, end_date,
    {GOOD} AS good
  FROM fetch_batches WHERE source = 'vendor' AND dataset IN ('price', 'flows')),
units AS (
  SELECT p.ticker, p.dataset, count(e.ticker) AS n, count(e.ticker) FILTER (WHERE e.good) AS n_good
  FROM plan p LEFT JOIN env e ON e.ticker = p.ticker AND e.dataset = p.dataset
    AND e.start_date <= p.load_end AND e.end_date >= p.load_start
  WHERE NOT p.skip GROUP BY 1, 2)
SELECT (SELECT count(*) FROM loaded_prices) AS price_rows,
  (SELECT count(*) FROM loaded_flows) AS flow_rows,
  (SELECT count(*) FROM plan WHERE skip) AS skipped,
  (SELECT count(*) FROM units WHERE n > 0 AND n_good = 0) AS errors,
  coalesce((SELECT list(ticker || '/' || dataset ORDER BY ticker || '/' || dataset) FROM units
            WHERE n > 0 AND n_good = 0), []) AS error_units
"""

LOAD_AND_VALIDATE_SQL = f"""
WITH loaded AS ({INCREMENTAL_LOAD_SQL}),
latest AS (SELECT ticker, max(date) AS date, arg_max_null(close, date) AS "primary" FROM loaded GROUP BY ticker),
fetched AS (
  SELECT DISTINCT b.ticker, CAST(try_strptime(m.date, '%Y%m%d') AS DATE) AS month
  FROM exchange_months m JOIN fetch_batches b ON b.batch_id = m.batch_id AND b.source = 'exchange'
  WHERE m.stat IS NULL OR m.stat = 'OK'),
quotes AS (
  SELECT q.ticker, q.date, arg_max_null(q.close, (b.landed_at, q.batch_id, q.pos)) AS secondary
  FROM ({NORMALIZE_EXCHANGE_QUOTES_SQL}) q JOIN fetch_batches b USING (batch_id) GROUP BY 1, 2),
checked AS (
  SELECT l.*, q.secondary, CASE WHEN "primary" IS NULL OR f.month IS NULL THEN 'unchecked' WHEN secondary IS NULL THEN 'missing'
    WHEN abs("primary" - secondary) > 1e-6 THEN 'gap' ELSE 'match' END AS status
  FROM latest l LEFT JOIN fetched f ON f.ticker = l.ticker AND f.month = date_trunc('month', l.date)
  LEFT JOIN quotes q ON q.ticker = l.ticker AND q.date = l.date)
SELECT ticker, date, "primary", CASE WHEN status IN ('gap', 'match') THEN secondary END AS secondary, status FROM checked
"""
