"""SQL (DuckDB dialect) stating what the jobs about the whole market return, built from the
statements of the staged tables."""

from .expected_sql import (
    CANDLE_GAPS,
    CANDLE_PAYLOADS,
    CANDLE_REPLAY,
    CURRENT_CANDLES,
    CURRENT_PROFILES,
    CURRENT_SYMBOLS,
    LEDGER,
    NEW_52WK_HIGHS,
    PROFILE_CHANGE_HISTORY,
    REQUEST_RANGES,
    ROLLING_52WK,
)

# Each candle with the latest earlier close above 0, and the returns that are no breaks.
RETURNS = f"""
candles AS ({CURRENT_CANDLES}),
priced AS (
  SELECT a.symbol, a."timestamp", CAST(a.open AS DOUBLE) AS open, CAST(a.close AS DOUBLE) AS close,
         CAST(b.close AS DOUBLE) AS before
  FROM candles a ASOF LEFT JOIN (SELECT * FROM candles WHERE close > 0) b
    ON a.symbol = b.symbol AND a."timestamp" > b."timestamp"
),
breaks AS (
  SELECT symbol, "timestamp" FROM priced WHERE open > 0 AND greatest(open, before) >= 1.5 * least(open, before)
),
moves AS (
  SELECT symbol, "timestamp", close / before - 1 AS change
  FROM priced ANTI JOIN breaks USING (symbol, "timestamp") WHERE close > 0 AND before > 0
)"""

BACKFILL_REQUESTS = f"""
WITH {RETURNS},
counted AS (
  SELECT symbol, 1 AS broken, 0 AS missing FROM breaks
  UNION ALL SELECT symbol, 0, 1 FROM ({CANDLE_GAPS})
)
SELECT c.symbol, 'D' AS resolution, TIMESTAMPTZ '0001-01-01 00:00:01+00' AS from_ts,
       (SELECT max(to_ts) FROM ({REQUEST_RANGES})) AS to_ts,
       CAST(sum(broken) AS BIGINT) AS breaks, CAST(sum(missing) AS BIGINT) AS missing_days
FROM counted c SEMI JOIN ({REQUEST_RANGES}) r ON c.symbol = r.symbol
GROUP BY c.symbol"""

INDUSTRY_INDEX = f"""
WITH {RETURNS},
days AS (
  SELECT v.currency, v.industry, m."timestamp", count(*) AS members,
         sum(CAST(v.market_capitalization AS DOUBLE)) AS market_cap,
         sum(v.market_capitalization * m.change) / sum(CAST(v.market_capitalization AS DOUBLE)) AS mean
  FROM moves m JOIN ({PROFILE_CHANGE_HISTORY}) v
    ON v.symbol = m.symbol AND v.valid_from <= m."timestamp"
   AND (v.valid_to IS NULL OR m."timestamp" < v.valid_to)
  WHERE v.market_capitalization > 0
  GROUP BY ALL
)
SELECT currency, industry, "timestamp", members, market_cap,
       100 * exp(sum(ln(1 + mean)) OVER (PARTITION BY currency, industry ORDER BY "timestamp")) AS level
FROM days"""

MARKET_BREADTH = f"""
WITH candles AS ({CURRENT_CANDLES}),
closes AS (
  SELECT a.symbol, a."timestamp", sign(CAST(a.close AS DOUBLE) - b.close) AS step
  FROM candles a ASOF JOIN (SELECT * FROM candles WHERE close <> 0) b
    ON a.symbol = b.symbol AND a."timestamp" > b."timestamp"
  WHERE a.close <> 0
),
highs AS (SELECT symbol, "timestamp", 1 AS high FROM ({NEW_52WK_HIGHS})),
lows AS (
  SELECT a.symbol, a."timestamp", 1 AS low
  FROM candles a JOIN candles b
    ON a.symbol = b.symbol AND b."timestamp" < a."timestamp" AND b."timestamp" >= a."timestamp" - INTERVAL 31449600 SECOND
  WHERE a.low <> 0 AND b.low <> 0
  GROUP BY a.symbol, a."timestamp", a.low HAVING a.low < min(b.low)
)
SELECT coalesce(p.exchange, '') AS exchange, c."timestamp", count(*) AS symbols,
       count(*) FILTER (step > 0) AS advancing, count(*) FILTER (step < 0) AS declining,
       count(*) FILTER (step = 0) AS unchanged, count(high) AS new_highs, count(low) AS new_lows
FROM (SELECT symbol, "timestamp" FROM candles) c
LEFT JOIN closes USING (symbol, "timestamp")
LEFT JOIN highs USING (symbol, "timestamp")
LEFT JOIN lows USING (symbol, "timestamp")
LEFT JOIN ({CURRENT_PROFILES}) p ON p.symbol = c.symbol
GROUP BY ALL"""

CLOSEST_PEERS = f"""
WITH {RETURNS},
recent AS (
  SELECT * FROM moves WHERE "timestamp" > (SELECT max("timestamp") FROM candles) - INTERVAL 364 DAY
),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.change, b.change) AS correlation, count(*) AS shared_days
  FROM recent a JOIN recent b ON a."timestamp" = b."timestamp" AND a.symbol <> b.symbol
  GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS INTEGER) AS rank,
       peer, correlation, shared_days
FROM pairs QUALIFY rank <= 10"""

STAGE_FRESHNESS = f"""
WITH candles AS (SELECT max(modified) AS m FROM ({CURRENT_CANDLES}))
SELECT 'symbols' AS stage, max(modified) AS last_modified FROM ({CURRENT_SYMBOLS})
UNION ALL SELECT 'profiles', max(modified) FROM ({CURRENT_PROFILES})
UNION ALL SELECT 'candles', m FROM candles
UNION ALL SELECT 'candles_52wk', m FROM candles"""

SPLIT_ADJUSTED_CANDLES = f"""
WITH candles AS (SELECT * FROM ({CURRENT_CANDLES})),
priced AS (
  SELECT *, CAST(CASE WHEN open > 0 THEN open WHEN close > 0 THEN close END AS DOUBLE) AS first_price,
         CAST(CASE WHEN close > 0 THEN close WHEN open > 0 THEN open END AS DOUBLE) AS last_price
  FROM candles
),
jumps AS (
  SELECT a.symbol, a."timestamp", a.first_price < b.last_price AS fell,
         greatest(a.first_price, b.last_price) / least(a.first_price, b.last_price) AS q
  FROM priced a ASOF JOIN (SELECT * FROM priced WHERE last_price IS NOT NULL) b
    ON a.symbol = b.symbol AND a."timestamp" > b."timestamp"
  WHERE a.first_price IS NOT NULL
),
splits AS (
  SELECT symbol, "timestamp", CASE WHEN fell THEN ratio ELSE 1 / ratio END AS ratio FROM (
    SELECT *, CASE WHEN q - 1.5 < 2 - q THEN 1.5 ELSE greatest(round(q), 2) END AS ratio FROM jumps WHERE q >= 1.5)
),
factors AS (
  SELECT c.symbol, c."timestamp", coalesce(product(s.ratio), 1) AS factor
  FROM candles c LEFT JOIN splits s ON s.symbol = c.symbol AND s."timestamp" > c."timestamp" GROUP BY ALL
)
SELECT symbol, "timestamp", CAST(open / factor AS FLOAT) AS open, CAST(high / factor AS FLOAT) AS high,
       CAST(low / factor AS FLOAT) AS low, CAST(close / factor AS FLOAT) AS close,
       CAST(volume * factor AS FLOAT) AS volume, factor AS split_factor
FROM candles JOIN factors USING (symbol, "timestamp")"""

SUSPECT_EXTREMES = f"""
WITH bodies AS (
  SELECT *, greatest(CASE WHEN open > 0 THEN CAST(open AS DOUBLE) END, CASE WHEN close > 0 THEN CAST(close AS DOUBLE) END) AS top,
         least(CASE WHEN open > 0 THEN CAST(open AS DOUBLE) END, CASE WHEN close > 0 THEN CAST(close AS DOUBLE) END) AS bottom
  FROM ({CURRENT_CANDLES})
),
suspects AS (
  SELECT symbol, "timestamp", 'high' AS side, high AS value FROM bodies WHERE CAST(high AS DOUBLE) >= CAST(1.2 AS DOUBLE) * top
  UNION ALL
  SELECT symbol, "timestamp", 'low', low FROM bodies WHERE low <= 0 OR CAST(1.2 AS DOUBLE) * CAST(low AS DOUBLE) <= bottom
)
SELECT s.symbol, s."timestamp", s.side, s.value, count(r.symbol) AS wk52_rows
FROM suspects s LEFT JOIN ({ROLLING_52WK}) r
  ON r.symbol = s.symbol AND r."timestamp" BETWEEN s."timestamp" AND s."timestamp" + INTERVAL 31449600 SECOND
 AND CASE WHEN s.side = 'high' THEN r.high_52wk ELSE r.low_52wk END = s.value
GROUP BY ALL"""


# After each run, a symbol's latest candle against the candles in force of the year before it.
HIGH_LOW_ALERTS = f"""
WITH {LEDGER}, {CANDLE_PAYLOADS}, {CANDLE_REPLAY},
numbered AS (SELECT job_run_id, row_number() OVER (ORDER BY run_created, job_run_id) AS nth_run FROM ok_runs),
versions AS (
  SELECT symbol, "timestamp", job_run_id, nth_run, CASE WHEN high > 0 THEN high END AS high, CASE WHEN low > 0 THEN low END AS low,
         lead(nth_run) OVER (PARTITION BY symbol, "timestamp" ORDER BY nth_run) AS until
  FROM cc_hist JOIN numbered USING (job_run_id) WHERE action <> 'unchanged'
),
judged AS (
  SELECT r.symbol, r.nth_run, r.job_run_id, max(v."timestamp") AS latest
  FROM (SELECT DISTINCT symbol, nth_run, job_run_id FROM versions) r
  JOIN versions v ON v.symbol = r.symbol AND v.nth_run <= r.nth_run GROUP BY ALL
),
years AS (
  SELECT j.symbol, j.latest, j.nth_run, j.job_run_id,
         max(v.high) FILTER (v."timestamp" = j.latest) AS high, max(v.high) FILTER (v."timestamp" < j.latest) AS year_high,
         min(v.low) FILTER (v."timestamp" = j.latest) AS low, min(v.low) FILTER (v."timestamp" < j.latest) AS year_low
  FROM judged j JOIN versions v
    ON v.symbol = j.symbol AND v.nth_run <= j.nth_run AND (v.until IS NULL OR v.until > j.nth_run)
   AND v."timestamp" BETWEEN j.latest - INTERVAL 31449600 SECOND AND j.latest
  GROUP BY ALL
),
broken AS (
  SELECT *, 'high' AS side, high AS price, year_high AS previous FROM years WHERE high > year_high
  UNION ALL SELECT *, 'low', low, year_low FROM years WHERE low < year_low
)
SELECT symbol, latest AS "timestamp", side, job_run_id, price, previous FROM broken
QUALIFY row_number() OVER (PARTITION BY symbol, latest, side ORDER BY nth_run) = 1"""

HIGH_MOMENTUM_BACKTEST = f"""
WITH adjusted AS (
  SELECT symbol, "timestamp", CASE WHEN high > 0 THEN CAST(high AS DOUBLE) END AS high,
         CASE WHEN close > 0 THEN CAST(close AS DOUBLE) END AS close
  FROM ({SPLIT_ADJUSTED_CANDLES})
),
months AS (
  SELECT month_end, lead(month_end) OVER (ORDER BY month_end) AS hold_until
  FROM (SELECT max("timestamp") AS month_end FROM adjusted GROUP BY date_trunc('month', "timestamp"))
),
scored AS (
  SELECT m.month_end, m.hold_until, a.symbol, a.close, any_value(a.close) / max(y.high) AS score
  FROM months m JOIN adjusted a ON a."timestamp" = m.month_end AND a.close IS NOT NULL
  JOIN adjusted y ON y.symbol = a.symbol AND y."timestamp" BETWEEN m.month_end - INTERVAL 31449600 SECOND AND m.month_end
  WHERE m.hold_until IS NOT NULL
  GROUP BY m.month_end, m.hold_until, a.symbol, a.close HAVING max(y.high) IS NOT NULL
),
gains AS (
  SELECT s.month_end, s.hold_until, s.symbol, s.score, coalesce(arg_max(l.close, l."timestamp") / any_value(s.close) - 1, 0) AS gain
  FROM scored s LEFT JOIN adjusted l
    ON l.symbol = s.symbol AND l."timestamp" > s.month_end AND l."timestamp" <= s.hold_until AND l.close IS NOT NULL
  GROUP BY s.month_end, s.hold_until, s.symbol, s.score, s.close
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY score DESC, symbol) AS place,
         count(*) OVER (PARTITION BY month_end) AS eligible FROM gains
),
returns AS (
  SELECT month_end, hold_until, eligible, count(*) FILTER (place <= ceil(eligible / 10)) AS held,
         avg(gain) FILTER (place <= ceil(eligible / 10)) AS held_return, avg(gain) AS market_return
  FROM placed GROUP BY ALL
)
SELECT *, product(1 + held_return) OVER (ORDER BY month_end) AS held_value,
       product(1 + market_return) OVER (ORDER BY month_end) AS market_value
FROM returns"""
