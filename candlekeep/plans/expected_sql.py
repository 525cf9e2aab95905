"""SQL (DuckDB dialect) stating what each job is expected to return.

Written independently of the Spark plans, over the landing tables registered
as views under their own names, with the session time zone set to UTC. The
tests compare each job's Spark result with its statement here. Common table
expressions are composed from the fragments below; per-run jobs resolve their
default run in SQL exactly as the Spark jobs do.
"""

# Runs folded from the append-only ledger: the row with the latest modified
# wins; on ties a non-NULL success beats NULL and false beats true.
LEDGER = """
ledger AS (
  SELECT id, job_definition_id, created, success,
         CASE WHEN success IS NOT NULL THEN modified END AS ended,
         CASE WHEN success THEN 'succeeded' WHEN NOT success THEN 'failed' ELSE 'open' END AS status
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY modified DESC,
               CASE WHEN success IS NULL THEN 0 WHEN success THEN 1 ELSE 2 END DESC,
               job_definition_id DESC NULLS LAST, created DESC) AS rn
    FROM (SELECT DISTINCT * FROM job_runs)
  ) WHERE rn = 1
),
ok_runs AS (SELECT id AS job_run_id, created AS run_created FROM ledger WHERE status = 'succeeded')"""

# Candle bodies: distinct landed rows, decoded when they are a JSON object.
CANDLE_PAYLOADS = """
lc_rows AS (SELECT DISTINCT job_run_id, symbol, from_ts, to_ts, data FROM landed_candles),
lc_dec AS (
  SELECT job_run_id, symbol, from_ts, to_ts, data,
         coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS ok
  FROM lc_rows
),
lc_arr AS (
  SELECT job_run_id, symbol, from_ts, to_ts,
         json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.s') AS status,
         CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.t') AS BIGINT[]) AS t,
         CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.o') AS DOUBLE[]) AS o,
         CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.h') AS DOUBLE[]) AS h,
         CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.l') AS DOUBLE[]) AS l,
         CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.c') AS DOUBLE[]) AS c,
         CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.v') AS DOUBLE[]) AS v
  FROM lc_dec WHERE ok
),
lc_check AS (
  SELECT *, coalesce(len(t), 0) AS n_bars,
         CASE WHEN coalesce(len(t), 0) = 0 THEN NULL
              WHEN coalesce(len(o), 0) <> coalesce(len(t), 0) THEN 'open'
              WHEN coalesce(len(h), 0) <> coalesce(len(t), 0) THEN 'high'
              WHEN coalesce(len(l), 0) <> coalesce(len(t), 0) THEN 'low'
              WHEN coalesce(len(c), 0) <> coalesce(len(t), 0) THEN 'close'
              WHEN coalesce(len(v), 0) <> coalesce(len(t), 0) THEN 'volume'
         END AS mismatch
  FROM lc_arr
),
lc_single AS (
  SELECT k.* FROM lc_check k
  JOIN (SELECT job_run_id, symbol FROM lc_rows GROUP BY ALL HAVING count(*) = 1) s
    USING (job_run_id, symbol)
  WHERE k.mismatch IS NULL AND k.n_bars > 0
),
bars AS (
  SELECT job_run_id, symbol, CAST(i - 1 AS INTEGER) AS position,
         to_timestamp(t[i]) AS "timestamp",
         CAST(coalesce(o[i], 0) AS FLOAT) AS open,
         CAST(coalesce(h[i], 0) AS FLOAT) AS high,
         CAST(coalesce(l[i], 0) AS FLOAT) AS low,
         CAST(coalesce(c[i], 0) AS FLOAT) AS close,
         CAST(coalesce(v[i], 0) AS FLOAT) AS volume
  FROM lc_single, LATERAL generate_series(1, n_bars) AS g(i)
),
lww AS (
  SELECT job_run_id, symbol, "timestamp", open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY job_run_id, symbol, "timestamp" ORDER BY position DESC) AS rn
    FROM bars) WHERE rn = 1
)"""


def _replay(name: str, offers: str, runs: str, keys: str, values: list[str]) -> str:
    """CTEs ``{name}_hist`` (every applied offer with its action) and
    ``{name}_state`` (the table after the applied runs)."""
    differs = " OR ".join(f"{v} IS DISTINCT FROM prev_{v}" for v in values)
    lags = ", ".join(
        f"lag({v}) OVER (PARTITION BY {keys} ORDER BY run_created, job_run_id) AS prev_{v}" for v in values
    )
    vals = ", ".join(values)
    return f"""
{name}_offers AS (SELECT o.*, r.run_created FROM {offers} o JOIN {runs} r USING (job_run_id)),
{name}_lagged AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY run_created, job_run_id) AS nth,
         min(run_created) OVER (PARTITION BY {keys}) AS first_created, {lags}
  FROM {name}_offers
),
{name}_hist AS (
  SELECT *, CASE WHEN nth = 1 THEN 'inserted' WHEN {differs} THEN 'updated' ELSE 'unchanged' END AS action
  FROM {name}_lagged
),
{name}_state AS (
  SELECT job_run_id, {keys}, {vals}, first_created AS created, run_created AS modified FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY run_created DESC, job_run_id DESC) AS rk
    FROM {name}_hist WHERE action <> 'unchanged') WHERE rk = 1
)"""


MEASURES = ["open", "high", "low", "close", "volume"]
PROFILE_VALUES = [
    "country", "currency", "exchange", "name", "ticker", "ipo", "market_capitalization",
    "shares_outstanding", "logo", "phone", "web_url", "industry",
]

CANDLE_REPLAY = _replay("cc", "lww", "ok_runs", 'symbol, "timestamp"', MEASURES)

# Listing entries: distinct landed rows, symbol from the JSON; a run whose
# listing repeats a symbol offers nothing.
SYMBOL_OFFERS = """
ls_rows AS (SELECT job_run_id, symbol AS col_symbol, data FROM landed_symbols),
ls_dec AS (
  SELECT job_run_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') AS symbol,
         json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.displaySymbol') AS display_symbol,
         json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.description') AS description
  FROM ls_rows WHERE coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
),
ls_valid AS (SELECT * FROM ls_dec WHERE symbol IS NOT NULL AND symbol <> ''),
ls_broken AS (SELECT DISTINCT job_run_id FROM ls_valid GROUP BY job_run_id, symbol HAVING count(*) > 1),
sym_offers AS (
  SELECT job_run_id, symbol, coalesce(display_symbol, '') AS display_symbol, coalesce(description, '') AS description
  FROM ls_valid WHERE job_run_id NOT IN (SELECT job_run_id FROM ls_broken)
)"""

SYMBOL_REPLAY = _replay("cs", "sym_offers", "ok_runs", "symbol", ["display_symbol", "description"])

# Profiles: distinct landed rows with a JSON-object body; one body per
# (run, symbol); absent texts '', absent numbers 0, real dates only.
PROFILE_OFFERS = """
lp_rows AS (SELECT DISTINCT job_run_id, symbol, data FROM landed_profiles),
lp_single AS (
  SELECT * FROM lp_rows
  WHERE (job_run_id, symbol) IN (SELECT job_run_id, symbol FROM lp_rows GROUP BY ALL HAVING count(*) = 1)
    AND coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
),
prof_offers AS (
  SELECT job_run_id, symbol,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.country'), '') AS country,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.currency'), '') AS currency,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.exchange'), '') AS exchange,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.name'), '') AS name,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.ticker'), '') AS ticker,
    CASE WHEN regexp_full_match(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.ipo'), '\\d{4}-\\d{2}-\\d{2}')
         THEN try_strptime(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.ipo'), '%Y-%m-%d')::DATE END AS ipo,
    CAST(coalesce(CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.marketCapitalization') AS DOUBLE), 0) AS FLOAT) AS market_capitalization,
    CAST(coalesce(CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.shareOutstanding') AS DOUBLE), 0) AS FLOAT) AS shares_outstanding,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.logo'), '') AS logo,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.phone'), '') AS phone,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.weburl'), '') AS web_url,
    coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.finnhubIndustry'), '') AS industry
  FROM lp_single
)"""

PROFILE_REPLAY = _replay("cp", "prof_offers", "ok_runs", "symbol", PROFILE_VALUES)


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


CURRENT_CANDLES = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + "SELECT * FROM cc_state"

CURRENT_SYMBOLS = _with(LEDGER, SYMBOL_OFFERS, SYMBOL_REPLAY) + "SELECT * FROM cs_state"

CURRENT_PROFILES = _with(LEDGER, PROFILE_OFFERS, PROFILE_REPLAY) + "SELECT * FROM cp_state"

# Trailing statistics in join form: each candle joined with its band.
ROLLING_52WK = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT a.symbol, a."timestamp", a.open, a.high, a.low, a.close, a.volume, a.created, a.modified,
       max(b.high) AS high_52wk, min(b.low) AS low_52wk,
       CAST(avg(CAST(b.volume AS DOUBLE)) AS FLOAT) AS volume_52wk_avg,
       CAST(count(*) AS INTEGER) AS timestamp_52wk_count
FROM cc_state a JOIN cc_state b
  ON a.symbol = b.symbol AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 31449600 SECOND AND a."timestamp"
GROUP BY ALL"""

TRAILING_BAND_JOIN = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT a.symbol, a."timestamp" AS anchor_timestamp, b."timestamp" AS lag_timestamp,
       b.high AS lag_high, b.low AS lag_low, b.volume AS lag_volume
FROM cc_state a JOIN cc_state b
  ON a.symbol = b.symbol AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 31449600 SECOND AND a."timestamp\""""

NEW_52WK_HIGHS = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT a.symbol, a."timestamp", a.high, max(b.high) AS previous_high
FROM cc_state a JOIN cc_state b
  ON a.symbol = b.symbol AND b."timestamp" >= a."timestamp" - INTERVAL 31449600 SECOND AND b."timestamp" < a."timestamp"
WHERE a.high IS NOT NULL
GROUP BY ALL
HAVING max(b.high) IS NOT NULL AND a.high > max(b.high)"""

LATEST_CANDLES = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT symbol, max("timestamp") AS latest_timestamp FROM cc_state GROUP BY symbol"""

REPORT_STOCKS = _with(LEDGER, SYMBOL_OFFERS, SYMBOL_REPLAY) + """
SELECT symbol, display_symbol, description, created, modified FROM cs_state"""

REPORT_CANDLES = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT symbol, "timestamp", open, high, low, close, volume, created, modified FROM cc_state"""

REPORT_COMPANY_PROFILES = _with(LEDGER, PROFILE_OFFERS, PROFILE_REPLAY) + """
SELECT * EXCLUDE (job_run_id) FROM cp_state"""

# The default run of per-run candle jobs: the last run, in run order, with
# landed candle rows.
LAST_CANDLE_RUN = """
target AS (
  SELECT l.id AS job_run_id, l.created AS run_created FROM ledger l
  WHERE l.id IN (SELECT job_run_id FROM landed_candles)
  QUALIFY row_number() OVER (ORDER BY l.created DESC, l.id DESC) = 1
)"""

CANDLES_AS_OF_RUN = _with(
    LEDGER, LAST_CANDLE_RUN, CANDLE_PAYLOADS,
    """
asof_runs AS (
  SELECT o.* FROM ok_runs o, target t
  WHERE (o.run_created, o.job_run_id) <= (t.run_created, t.job_run_id)
)""",
    _replay("ca", "lww", "asof_runs", 'symbol, "timestamp"', MEASURES),
) + "SELECT * FROM ca_state"


# ---------------------------------------------------------------- one run of candles
# Runs ordered before the target, plus the target treated as successful.
THROUGH_TARGET = """
before_runs AS (
  SELECT o.* FROM ok_runs o, target t
  WHERE (o.run_created, o.job_run_id) < (t.run_created, t.job_run_id)
),
through_runs AS (SELECT * FROM before_runs UNION SELECT * FROM target)"""

RUN_CANDLES = _with(
    LEDGER, LAST_CANDLE_RUN, CANDLE_PAYLOADS, THROUGH_TARGET,
    _replay("cr", "lww", "through_runs", 'symbol, "timestamp"', MEASURES),
    _replay("cb", "lww", "before_runs", 'symbol, "timestamp"', MEASURES),
    """
run_rows AS (SELECT * FROM cr_hist WHERE job_run_id = (SELECT job_run_id FROM target)),
changed AS (SELECT symbol, "timestamp" FROM run_rows WHERE action <> 'unchanged'),
fwd AS (
  SELECT DISTINCT a.symbol, a."timestamp" FROM cr_state a JOIN changed m
    ON a.symbol = m.symbol AND a."timestamp" BETWEEN m."timestamp" AND m."timestamp" + INTERVAL 31449600 SECOND
),
bwd AS (
  SELECT DISTINCT a.symbol, a."timestamp" FROM cr_state a JOIN changed m
    ON a.symbol = m.symbol AND a."timestamp" BETWEEN m."timestamp" - INTERVAL 31449600 SECOND AND m."timestamp"
),
roll_after AS (
  SELECT a.symbol, a."timestamp", max(b.high) AS high_52wk, min(b.low) AS low_52wk,
         CAST(avg(CAST(b.volume AS DOUBLE)) AS FLOAT) AS volume_52wk_avg,
         a.open, a.high, a.low, a.close, a.volume, a.created, a.modified,
         CAST(count(*) AS INTEGER) AS timestamp_52wk_count
  FROM cr_state a JOIN cr_state b
    ON a.symbol = b.symbol AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 31449600 SECOND AND a."timestamp"
  WHERE a.symbol IN (SELECT symbol FROM changed)
  GROUP BY ALL
),
roll_before AS (
  SELECT a.symbol, a."timestamp", max(b.high) AS high_52wk, min(b.low) AS low_52wk,
         CAST(avg(CAST(b.volume AS DOUBLE)) AS FLOAT) AS volume_52wk_avg,
         a.open, a.high, a.low, a.close, a.volume,
         CAST(count(*) AS INTEGER) AS timestamp_52wk_count
  FROM cb_state a JOIN cb_state b
    ON a.symbol = b.symbol AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 31449600 SECOND AND a."timestamp"
  WHERE a.symbol IN (SELECT symbol FROM changed)
  GROUP BY ALL
),
refreshed AS (
  SELECT r.*, CASE
      WHEN p.symbol IS NULL THEN 'inserted'
      WHEN r.high_52wk IS DISTINCT FROM p.high_52wk OR r.low_52wk IS DISTINCT FROM p.low_52wk
        OR r.volume_52wk_avg IS DISTINCT FROM p.volume_52wk_avg OR r.timestamp_52wk_count IS DISTINCT FROM p.timestamp_52wk_count
        OR r.open IS DISTINCT FROM p.open OR r.high IS DISTINCT FROM p.high OR r.low IS DISTINCT FROM p.low
        OR r.close IS DISTINCT FROM p.close OR r.volume IS DISTINCT FROM p.volume THEN 'updated'
      ELSE 'unchanged' END AS action
  FROM roll_after r JOIN fwd f USING (symbol, "timestamp")
  LEFT JOIN roll_before p USING (symbol, "timestamp")
)""",
)

CHANGED_ROWS = RUN_CANDLES + 'SELECT symbol, "timestamp", action FROM run_rows'

UPSERT_CANDLES = RUN_CANDLES + """
SELECT job_run_id, symbol, "timestamp", open, high, low, close, volume,
       first_created AS created, run_created AS modified, action
FROM run_rows WHERE action <> 'unchanged'"""

AFFECTED_CANDLES = RUN_CANDLES + 'SELECT symbol, "timestamp" FROM fwd'

AFFECTED_CANDLES_BACKWARD = RUN_CANDLES + 'SELECT symbol, "timestamp" FROM bwd'

AFFECTED_52WK_ROWS = RUN_CANDLES + """
SELECT symbol, "timestamp", open, high, low, close, volume, created, modified,
       high_52wk, low_52wk, volume_52wk_avg, timestamp_52wk_count
FROM roll_after JOIN fwd USING (symbol, "timestamp")"""

REFRESH_52WK = RUN_CANDLES + """
SELECT symbol, "timestamp", high_52wk, low_52wk, volume_52wk_avg, open, high, low, close, volume,
       created, modified, timestamp_52wk_count, action
FROM refreshed"""

REFRESH_52WK_BACKWARD = RUN_CANDLES + """
SELECT symbol, "timestamp", high_52wk, low_52wk, volume_52wk_avg, open, high, low, close, volume,
       created, modified, timestamp_52wk_count
FROM roll_after JOIN bwd USING (symbol, "timestamp")"""

UPSERT_52WK = RUN_CANDLES + """
SELECT (SELECT job_run_id FROM target) AS job_run_id, symbol, "timestamp", high_52wk, low_52wk,
       volume_52wk_avg, open, high, low, close, volume, created, modified, timestamp_52wk_count, action
FROM refreshed WHERE action <> 'unchanged'"""

STAGING_BY_SYMBOL = RUN_CANDLES + """
SELECT b.symbol, b.bars_staged, b.bars_modified, b.bars_modified > 0 AS changed,
       coalesce(w.wk52_affected, 0) AS wk52_affected, coalesce(w.wk52_modified, 0) AS wk52_modified
FROM (SELECT symbol, count(*) AS bars_staged, count(*) FILTER (WHERE action <> 'unchanged') AS bars_modified
      FROM run_rows GROUP BY symbol) b
LEFT JOIN (SELECT symbol, count(*) AS wk52_affected, count(*) FILTER (WHERE action <> 'unchanged') AS wk52_modified
           FROM refreshed GROUP BY symbol) w USING (symbol)"""


# ---------------------------------------------------------------- decoding one run
def _last_run_with(table: str) -> str:
    return f"""
target AS (
  SELECT l.id AS job_run_id, l.created AS run_created FROM ledger l
  WHERE l.id IN (SELECT job_run_id FROM {table})
  QUALIFY row_number() OVER (ORDER BY l.created DESC, l.id DESC) = 1
)"""


SCAN_RAW_SYMBOLS = _with(LEDGER, _last_run_with("landed_symbols")) + """
SELECT job_run_id,
       CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') END AS symbol,
       CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.displaySymbol') END AS display_symbol,
       CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.description') END AS description,
       NOT ok AS corrupt
FROM (SELECT *, coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS ok FROM landed_symbols)
WHERE job_run_id = (SELECT job_run_id FROM target)"""

VALID_SYMBOLS = _with(LEDGER, _last_run_with("landed_symbols")) + """
SELECT job_run_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') AS symbol,
       json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.displaySymbol') AS display_symbol,
       json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.description') AS description
FROM landed_symbols
WHERE job_run_id = (SELECT job_run_id FROM target)
  AND coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
  AND json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') <> ''"""

TYPED_SYMBOLS = _with(LEDGER, _last_run_with("landed_symbols")) + """
SELECT job_run_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') AS symbol,
       coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.displaySymbol'), '') AS display_symbol,
       coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.description'), '') AS description
FROM landed_symbols
WHERE job_run_id = (SELECT job_run_id FROM target)
  AND coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
  AND json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') <> ''"""

CHECK_CANDLE_ARRAYS = _with(LEDGER, _last_run_with("landed_candles"), CANDLE_PAYLOADS) + """
SELECT job_run_id, symbol, from_ts, to_ts, CAST(n_bars AS INTEGER) AS n_bars, mismatch, mismatch IS NULL AS valid
FROM lc_check WHERE job_run_id = (SELECT job_run_id FROM target)"""

UNNEST_CANDLES = _with(LEDGER, _last_run_with("landed_candles"), CANDLE_PAYLOADS) + """
SELECT * FROM bars WHERE job_run_id = (SELECT job_run_id FROM target)"""

LAST_WRITE_WINS = _with(LEDGER, _last_run_with("landed_candles"), CANDLE_PAYLOADS) + """
SELECT * FROM lww WHERE job_run_id = (SELECT job_run_id FROM target)"""

TYPED_PROFILES = _with(LEDGER, _last_run_with("landed_profiles"), PROFILE_OFFERS) + """
SELECT * FROM prof_offers WHERE job_run_id = (SELECT job_run_id FROM target)"""

SCAN_RAW_PROFILES = _with(LEDGER, _last_run_with("landed_profiles")) + """
SELECT job_run_id, symbol,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.country') END AS country,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.currency') END AS currency,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.exchange') END AS exchange,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.name') END AS name,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.ticker') END AS ticker,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.ipo') END AS ipo,
  CASE WHEN ok THEN CAST(CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.marketCapitalization') AS DOUBLE) AS FLOAT) END AS market_capitalization,
  CASE WHEN ok THEN CAST(CAST(json_extract(CASE WHEN json_valid(data) THEN data END, '$.shareOutstanding') AS DOUBLE) AS FLOAT) END AS share_outstanding,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.logo') END AS logo,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.phone') END AS phone,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.weburl') END AS web_url,
  CASE WHEN ok THEN json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.finnhubIndustry') END AS industry,
  NOT ok AS corrupt
FROM (SELECT *, coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS ok FROM landed_profiles)
WHERE job_run_id = (SELECT job_run_id FROM target)"""

UNDECODABLE_PAYLOADS = """
SELECT 'symbols' AS source, job_run_id, symbol, CAST(length(data) AS INTEGER) AS data_length
FROM (SELECT DISTINCT job_run_id, symbol, data FROM landed_symbols)
WHERE NOT coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
UNION ALL
SELECT 'candles', job_run_id, symbol, CAST(length(data) AS INTEGER)
FROM (SELECT DISTINCT job_run_id, symbol, from_ts, to_ts, data FROM landed_candles)
WHERE NOT coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
UNION ALL
SELECT 'profiles', job_run_id, symbol, CAST(length(data) AS INTEGER)
FROM (SELECT DISTINCT job_run_id, symbol, data FROM landed_profiles)
WHERE NOT coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)"""


# ---------------------------------------------------------------- ledger and audits
RUN_LEDGER = _with(LEDGER) + "SELECT id, job_definition_id, created, success, ended, status FROM ledger"

RUN_STATUS_SUMMARY = _with(LEDGER) + """
SELECT l.job_definition_id, d.name, l.status, count(*) AS runs,
       avg(epoch_us(l.ended) - epoch_us(l.created)) / 1e6 AS mean_seconds
FROM ledger l LEFT JOIN job_definitions d ON d.id = l.job_definition_id
GROUP BY l.job_definition_id, d.name, l.status"""

SUCCESSFUL_RUN_ROWS = _with(LEDGER) + """
SELECT DISTINCT job_run_id, symbol, from_ts, to_ts, data FROM landed_candles
WHERE job_run_id IN (SELECT job_run_id FROM ok_runs)"""

INVISIBLE_RUN_ROWS = _with(LEDGER) + """
SELECT c.job_run_id, coalesce(l.status, 'unknown') AS status, c.symbol,
       CASE WHEN coalesce(CASE WHEN json_valid(c.data) THEN json_type(c.data) = 'OBJECT' END, false)
            THEN CAST(coalesce(json_array_length(CASE WHEN json_valid(c.data) THEN c.data END, '$.t'), 0) AS INTEGER) END AS n_bars
FROM (SELECT DISTINCT job_run_id, symbol, from_ts, to_ts, data FROM landed_candles) c
LEFT JOIN ledger l ON l.id = c.job_run_id
WHERE coalesce(l.status, 'unknown') <> 'succeeded'"""

KEY_VIOLATIONS = """
WITH sym AS (
  SELECT DISTINCT job_run_id, symbol AS col_symbol, data FROM landed_symbols
  WHERE coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false)
)
SELECT 'landed_symbols' AS table_name, job_run_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') AS symbol, count(*) AS distinct_rows
FROM sym WHERE json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') <> ''
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'landed_candles', job_run_id, symbol, count(*)
FROM (SELECT DISTINCT * FROM landed_candles) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'landed_profiles', job_run_id, symbol, count(*)
FROM (SELECT DISTINCT * FROM landed_profiles) GROUP BY ALL HAVING count(*) > 1"""

LOAD_COVERAGE = """
WITH listed AS (
  SELECT job_run_id, count(DISTINCT json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol')) FILTER (
    WHERE coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AND json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') <> '') AS n
  FROM landed_symbols GROUP BY job_run_id
),
cand_req AS (
  SELECT job_run_id, count(DISTINCT symbol) AS n FROM (
    SELECT job_run_id, symbol FROM landed_candles
    UNION SELECT job_run_id, symbol FROM fetch_errors WHERE endpoint = 'candles') GROUP BY job_run_id
),
cand_load AS (SELECT job_run_id, count(DISTINCT symbol) AS n FROM landed_candles GROUP BY job_run_id),
prof_req AS (
  SELECT job_run_id, count(DISTINCT symbol) AS n FROM (
    SELECT job_run_id, symbol FROM landed_profiles
    UNION SELECT job_run_id, symbol FROM fetch_errors WHERE endpoint = 'profile') GROUP BY job_run_id
),
prof_load AS (SELECT job_run_id, count(DISTINCT symbol) AS n FROM landed_profiles GROUP BY job_run_id),
bars AS (
  SELECT job_run_id, sum(coalesce(json_array_length(CASE WHEN json_valid(data) THEN data END, '$.t'), 0)) AS n
  FROM (SELECT DISTINCT * FROM landed_candles)
  WHERE coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) GROUP BY job_run_id
),
runs AS (
  SELECT job_run_id FROM landed_symbols UNION SELECT job_run_id FROM landed_candles
  UNION SELECT job_run_id FROM landed_profiles UNION SELECT job_run_id FROM fetch_errors
)
SELECT r.job_run_id,
       coalesce(listed.n, 0) AS symbols_listed, coalesce(cand_req.n, 0) AS candles_requested,
       coalesce(cand_load.n, 0) AS candles_loaded, coalesce(prof_req.n, 0) AS profiles_requested,
       coalesce(prof_load.n, 0) AS profiles_loaded, CAST(coalesce(bars.n, 0) AS BIGINT) AS bars_received
FROM runs r
LEFT JOIN listed USING (job_run_id) LEFT JOIN cand_req USING (job_run_id) LEFT JOIN cand_load USING (job_run_id)
LEFT JOIN prof_req USING (job_run_id) LEFT JOIN prof_load USING (job_run_id) LEFT JOIN bars USING (job_run_id)"""

FETCH_OUTCOMES = """
WITH errs AS (SELECT DISTINCT * FROM fetch_errors),
reqs AS (
  SELECT job_run_id, endpoint, symbol FROM errs
  UNION SELECT job_run_id, 'symbols', NULL FROM landed_symbols
  UNION SELECT job_run_id, 'candles', symbol FROM landed_candles
  UNION SELECT job_run_id, 'profile', symbol FROM landed_profiles
),
loaded AS (
  SELECT DISTINCT job_run_id, 'symbols' AS endpoint, NULL AS symbol FROM landed_symbols
  UNION SELECT job_run_id, 'candles', symbol FROM landed_candles
  UNION SELECT job_run_id, 'profile', symbol FROM landed_profiles
),
e AS (
  SELECT job_run_id, endpoint, symbol,
         count(*) FILTER (WHERE status = 429) AS rate_limited,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 429) AS other_errors,
         count(*) FILTER (WHERE status IS NULL) AS no_response,
         count(*) AS n
  FROM errs GROUP BY ALL
)
SELECT r.job_run_id, r.endpoint, r.symbol,
       coalesce(e.n, 0) + CASE WHEN l.job_run_id IS NOT NULL THEN 1 ELSE 0 END AS attempts,
       coalesce(e.rate_limited, 0) AS rate_limited, coalesce(e.other_errors, 0) AS other_errors,
       coalesce(e.no_response, 0) AS no_response,
       CASE WHEN l.job_run_id IS NOT NULL THEN 'loaded' WHEN r.endpoint = 'symbols' THEN 'failed' ELSE 'skipped' END AS outcome
FROM reqs r
LEFT JOIN e ON e.job_run_id = r.job_run_id AND e.endpoint = r.endpoint AND e.symbol IS NOT DISTINCT FROM r.symbol
LEFT JOIN loaded l ON l.job_run_id = r.job_run_id AND l.endpoint = r.endpoint AND l.symbol IS NOT DISTINCT FROM r.symbol"""

REPEATED_BAR_TIMESTAMPS = _with(LEDGER, CANDLE_PAYLOADS) + """
SELECT job_run_id, symbol, "timestamp", count(*) AS copies, arg_max(close, position) AS kept_close,
       min(close) AS min_close, max(close) AS max_close
FROM bars GROUP BY ALL HAVING count(*) > 1"""

VOLUME_PRECISION_LOSS = _with(LEDGER, CANDLE_PAYLOADS) + """
SELECT DISTINCT job_run_id, symbol, to_timestamp(t[i]) AS "timestamp", v[i] AS landed_volume,
       CAST(v[i] AS FLOAT) AS stored_volume
FROM lc_check, LATERAL generate_series(1, n_bars) AS g(i)
WHERE mismatch IS NULL AND n_bars > 0 AND v[i] IS NOT NULL AND v[i] <> CAST(CAST(v[i] AS FLOAT) AS DOUBLE)"""

RUN_VALIDATION = _with(LEDGER, CANDLE_PAYLOADS) + """,
undec AS (
  SELECT job_run_id, count(*) AS n FROM (
    SELECT job_run_id, data FROM (SELECT DISTINCT job_run_id, symbol, data FROM landed_symbols)
    UNION ALL SELECT job_run_id, data FROM lc_rows
    UNION ALL SELECT job_run_id, data FROM (SELECT DISTINCT job_run_id, symbol, data FROM landed_profiles))
  WHERE NOT coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) GROUP BY job_run_id
),
dups AS (
  SELECT job_run_id, count(*) AS n FROM (
    SELECT job_run_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') AS s FROM landed_symbols
    WHERE coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AND json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.symbol') <> ''
    GROUP BY ALL HAVING count(*) > 1) GROUP BY job_run_id
),
inval AS (SELECT job_run_id, count(*) AS n FROM lc_check WHERE mismatch IS NOT NULL GROUP BY job_run_id),
runs AS (SELECT job_run_id FROM landed_symbols UNION SELECT job_run_id FROM landed_candles UNION SELECT job_run_id FROM landed_profiles)
SELECT r.job_run_id,
       CASE WHEN coalesce(undec.n, 0) > 0 THEN 'undecodable_body'
            WHEN coalesce(dups.n, 0) > 0 THEN 'duplicate_listing_symbol'
            WHEN coalesce(inval.n, 0) > 0 THEN 'invalid_candle_arrays' ELSE 'ok' END AS result,
       coalesce(inval.n, 0) AS invalid_payloads, coalesce(dups.n, 0) AS duplicate_symbols,
       coalesce(undec.n, 0) AS undecodable, coalesce(l.status, 'unknown') AS ledger_status
FROM runs r LEFT JOIN undec USING (job_run_id) LEFT JOIN dups USING (job_run_id)
LEFT JOIN inval USING (job_run_id) LEFT JOIN ledger l ON l.id = r.job_run_id"""

# Distinct typed symbols per successful run with listing rows, in run order.
LISTINGS = """
listing_runs AS (
  SELECT job_run_id, run_created FROM ok_runs WHERE job_run_id IN (SELECT job_run_id FROM landed_symbols)
),
listing_sets AS (
  SELECT DISTINCT s.job_run_id, json_extract_string(CASE WHEN json_valid(s.data) THEN s.data END, '$.symbol') AS symbol
  FROM landed_symbols s JOIN listing_runs USING (job_run_id)
  WHERE coalesce(CASE WHEN json_valid(s.data) THEN json_type(s.data) = 'OBJECT' END, false)
    AND json_extract_string(CASE WHEN json_valid(s.data) THEN s.data END, '$.symbol') <> ''
),
latest_listing AS (
  SELECT symbol FROM listing_sets WHERE job_run_id = (
    SELECT job_run_id FROM listing_runs QUALIFY row_number() OVER (ORDER BY run_created DESC, job_run_id DESC) = 1)
)"""

LISTING_CHANGES = _with(LEDGER, LISTINGS) + """,
ordered AS (
  SELECT job_run_id, lag(job_run_id) OVER (ORDER BY run_created, job_run_id) AS prev_id FROM listing_runs
)
SELECT o.job_run_id, c.symbol, 'added' AS change
FROM ordered o JOIN listing_sets c ON c.job_run_id = o.job_run_id
WHERE NOT EXISTS (SELECT 1 FROM listing_sets p WHERE p.job_run_id = o.prev_id AND p.symbol = c.symbol)
UNION ALL
SELECT o.job_run_id, p.symbol, 'removed'
FROM ordered o JOIN listing_sets p ON p.job_run_id = o.prev_id
WHERE NOT EXISTS (SELECT 1 FROM listing_sets c WHERE c.job_run_id = o.job_run_id AND c.symbol = p.symbol)"""

DELISTED_SYMBOLS = _with(LEDGER, LISTINGS, SYMBOL_OFFERS, SYMBOL_REPLAY, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT s.symbol,
       (SELECT arg_max(ls.job_run_id, (lr.run_created, lr.job_run_id)) FROM listing_sets ls
          JOIN listing_runs lr USING (job_run_id) WHERE ls.symbol = s.symbol) AS last_listed_run,
       (SELECT max(c."timestamp") FROM cc_state c WHERE c.symbol = s.symbol) AS latest_timestamp
FROM cs_state s WHERE s.symbol NOT IN (SELECT symbol FROM latest_listing)"""

MISSING_PROFILES = _with(LEDGER, SYMBOL_OFFERS, SYMBOL_REPLAY, PROFILE_OFFERS, PROFILE_REPLAY) + """
SELECT s.symbol, CASE WHEN p.symbol IS NULL THEN 'no_profile' ELSE 'empty_profile' END AS reason
FROM cs_state s LEFT JOIN cp_state p USING (symbol)
WHERE p.symbol IS NULL OR (p.name = '' AND p.ticker = '')"""

TICKER_MISMATCHES = _with(LEDGER, PROFILE_OFFERS, PROFILE_REPLAY) + """
SELECT symbol, ticker, name FROM cp_state WHERE ticker <> '' AND ticker <> symbol"""

SYMBOL_WATERMARKS = _with(LEDGER, LISTINGS, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT l.symbol, coalesce(max(c."timestamp"), TIMESTAMPTZ '0001-01-01 00:00:00+00') AS watermark
FROM latest_listing l LEFT JOIN cc_state c USING (symbol) GROUP BY l.symbol"""

REQUEST_RANGES = _with(LEDGER, LISTINGS, CANDLE_PAYLOADS, CANDLE_REPLAY) + """,
marks AS (
  SELECT l.symbol, coalesce(max(c."timestamp"), TIMESTAMPTZ '0001-01-01 00:00:00+00') AS watermark
  FROM latest_listing l LEFT JOIN cc_state c USING (symbol) GROUP BY l.symbol
),
now_local AS (
  SELECT CAST(timezone('America/Chicago', max(modified)) AS DATE) AS d FROM job_runs
),
bounds AS (
  SELECT symbol, watermark + INTERVAL 1 SECOND AS f,
         timezone('America/Chicago', CAST((SELECT d FROM now_local) - INTERVAL 1 DAY AS TIMESTAMP)) AS t
  FROM marks
)
SELECT symbol, 'D' AS resolution, least(f, t) AS from_ts, greatest(f, t) AS to_ts FROM bounds"""

STALE_WATERMARKS = _with(LEDGER, LISTINGS, CANDLE_PAYLOADS, CANDLE_REPLAY) + """,
marks AS (
  SELECT l.symbol, coalesce(max(c."timestamp"), TIMESTAMPTZ '0001-01-01 00:00:00+00') AS watermark
  FROM latest_listing l LEFT JOIN cc_state c USING (symbol) GROUP BY l.symbol
),
as_of_time AS (SELECT epoch_us(max(modified)) AS us FROM job_runs)
SELECT symbol, watermark, CAST(floor(((SELECT us FROM as_of_time) - epoch_us(watermark)) / 86400000000) AS BIGINT) AS lag_days
FROM marks WHERE (SELECT us FROM as_of_time) - epoch_us(watermark) > 7 * 86400000000"""

# ---------------------------------------------------------------- histories
SYMBOL_CHANGE_HISTORY = _with(LEDGER, SYMBOL_OFFERS, SYMBOL_REPLAY) + """
SELECT symbol, job_run_id, run_created AS valid_from,
       lead(run_created) OVER (PARTITION BY symbol ORDER BY run_created, job_run_id) AS valid_to,
       display_symbol, description
FROM cs_hist WHERE action <> 'unchanged'"""

PROFILE_CHANGE_HISTORY = _with(LEDGER, PROFILE_OFFERS, PROFILE_REPLAY) + """
SELECT symbol, job_run_id, run_created AS valid_from,
       lead(run_created) OVER (PARTITION BY symbol ORDER BY run_created, job_run_id) AS valid_to,
       country, currency, exchange, name, ticker, ipo, market_capitalization, shares_outstanding,
       logo, phone, web_url, industry
FROM cp_hist WHERE action <> 'unchanged'"""

BAR_REVISIONS = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT symbol, "timestamp", count(*) FILTER (WHERE action <> 'unchanged') AS versions,
       arg_min(job_run_id, (run_created, job_run_id)) AS first_run,
       arg_max(job_run_id, (run_created, job_run_id)) FILTER (WHERE action <> 'unchanged') AS last_run,
       count(*) AS offers
FROM cc_hist GROUP BY symbol, "timestamp\""""

# The latest stored bar of the symbol before each run: band-free, by a
# correlated maximum over earlier inserts.
PRIOR_LATEST = """
events AS (SELECT * FROM cc_hist WHERE action <> 'unchanged'),
run_syms AS (SELECT DISTINCT symbol, job_run_id, run_created FROM events),
prior AS (
  SELECT r.symbol, r.job_run_id,
         (SELECT max(e."timestamp") FROM events e WHERE e.symbol = r.symbol AND e.action = 'inserted'
            AND (e.run_created, e.job_run_id) < (r.run_created, r.job_run_id)) AS later_timestamp
  FROM run_syms r
)"""

LATE_BARS = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY, PRIOR_LATEST) + """
SELECT e.symbol, e."timestamp", e.job_run_id, p.later_timestamp
FROM events e JOIN prior p USING (symbol, job_run_id)
WHERE e.action = 'inserted' AND p.later_timestamp > e."timestamp\""""

HISTORY_CORRECTIONS = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY, PRIOR_LATEST) + """
SELECT e.job_run_id, e.symbol, count(*) AS corrected_bars, min(e."timestamp") AS earliest_corrected
FROM events e JOIN prior p USING (symbol, job_run_id)
WHERE e.action = 'updated' AND e."timestamp" < p.later_timestamp
GROUP BY e.job_run_id, e.symbol"""

CANDLE_GAPS = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """,
calendar AS (SELECT DISTINCT "timestamp" FROM cc_state),
spans AS (SELECT symbol, min("timestamp") AS f, max("timestamp") AS l FROM cc_state GROUP BY symbol)
SELECT s.symbol, c."timestamp" AS missing_timestamp
FROM spans s JOIN calendar c ON c."timestamp" > s.f AND c."timestamp" < s.l
WHERE NOT EXISTS (SELECT 1 FROM cc_state x WHERE x.symbol = s.symbol AND x."timestamp" = c."timestamp")"""

REPORT_CANDLES_52WK = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT a.symbol, a."timestamp", max(b.high) AS high_52wk, min(b.low) AS low_52wk,
       CAST(avg(CAST(b.volume AS DOUBLE)) AS FLOAT) AS volume_52wk_avg,
       a.open, a.high, a.low, a.close, a.volume, a.created, a.modified,
       CAST(count(*) AS INTEGER) AS timestamp_52wk_count
FROM cc_state a JOIN cc_state b
  ON a.symbol = b.symbol AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 31449600 SECOND AND a."timestamp"
GROUP BY ALL"""

LATEST_52WK_BY_SYMBOL = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY, PROFILE_OFFERS, PROFILE_REPLAY) + """,
latest AS (SELECT * FROM cc_state QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1)
SELECT a.symbol, a."timestamp", a.close, max(b.high) AS high_52wk, min(b.low) AS low_52wk,
       CAST(avg(CAST(b.volume AS DOUBLE)) AS FLOAT) AS volume_52wk_avg,
       CAST(count(*) AS INTEGER) AS timestamp_52wk_count, p.name, p.industry
FROM latest a JOIN cc_state b
  ON a.symbol = b.symbol AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 31449600 SECOND AND a."timestamp"
LEFT JOIN cp_state p ON p.symbol = a.symbol
GROUP BY a.symbol, a."timestamp", a.close, p.name, p.industry"""

ORPHAN_ROWS = _with(LEDGER, SYMBOL_OFFERS, SYMBOL_REPLAY, CANDLE_PAYLOADS, CANDLE_REPLAY, PROFILE_OFFERS, PROFILE_REPLAY) + """
SELECT 'candles' AS source, symbol AS reference, count(*) AS row_count FROM cc_state
WHERE symbol NOT IN (SELECT symbol FROM cs_state) GROUP BY symbol
UNION ALL
SELECT 'profiles', symbol, count(*) FROM cp_state WHERE symbol NOT IN (SELECT symbol FROM cs_state) GROUP BY symbol
UNION ALL
SELECT 'landed_symbols', CAST(job_run_id AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM landed_symbols)
WHERE job_run_id IS NOT NULL AND job_run_id NOT IN (SELECT id FROM job_runs WHERE id IS NOT NULL) GROUP BY job_run_id
UNION ALL
SELECT 'landed_candles', CAST(job_run_id AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM landed_candles)
WHERE job_run_id IS NOT NULL AND job_run_id NOT IN (SELECT id FROM job_runs WHERE id IS NOT NULL) GROUP BY job_run_id
UNION ALL
SELECT 'landed_profiles', CAST(job_run_id AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM landed_profiles)
WHERE job_run_id IS NOT NULL AND job_run_id NOT IN (SELECT id FROM job_runs WHERE id IS NOT NULL) GROUP BY job_run_id
UNION ALL
SELECT 'fetch_errors', CAST(job_run_id AS VARCHAR), count(*) FROM fetch_errors
WHERE job_run_id IS NOT NULL AND job_run_id NOT IN (SELECT id FROM job_runs WHERE id IS NOT NULL) GROUP BY job_run_id
UNION ALL
SELECT 'job_runs', CAST(job_definition_id AS VARCHAR), count(*) FROM job_runs
WHERE job_definition_id IS NOT NULL AND job_definition_id NOT IN (SELECT id FROM job_definitions WHERE id IS NOT NULL)
GROUP BY job_definition_id"""

CANDLE_CORRECTIONS_BY_RUN = _with(LEDGER, CANDLE_PAYLOADS, CANDLE_REPLAY) + """
SELECT job_run_id, symbol, count(*) AS corrected_bars,
       max(abs((CAST(close AS DOUBLE) - CAST(prev_close AS DOUBLE)) / nullif(abs(CAST(prev_close AS DOUBLE)), 0))) AS max_close_change,
       max(abs((CAST(volume AS DOUBLE) - CAST(prev_volume AS DOUBLE)) / nullif(abs(CAST(prev_volume AS DOUBLE)), 0))) AS max_volume_change,
       min("timestamp") AS earliest_corrected, max("timestamp") AS latest_corrected
FROM cc_hist WHERE action = 'updated' GROUP BY job_run_id, symbol"""
