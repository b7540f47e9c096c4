"""Expected-result SQL (DuckDB dialect) stating what jobs return, for testing them.

Each constant reads the landed tables as views named like the tables and
returns the rows of the job of the same name in ``JOB_SQL``. Jobs whose output
depends on processing time or on number-to-text layout have no entry.
"""

from __future__ import annotations

# ASCII white space around a price, and the accepted price spellings.
_WS = r"[ \t\n\x0B\f\r]*"
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Each tick record once, with its parsed price (null when it is not a price).
TICK_RECORDS = f"""
tick_rows AS (
  SELECT DISTINCT seq, key, value, ts FROM tick_log
),
tick_parsed AS (
  SELECT seq, key, value, ts,
    CASE
      WHEN regexp_full_match(value, '{_WS}{_NUM}{_WS}')
        THEN CAST(regexp_extract(value, '^{_WS}({_NUM})', 1) AS DOUBLE)
      WHEN regexp_full_match(value, '(?i){_WS}nan{_WS}') THEN CAST('NaN' AS DOUBLE)
      WHEN regexp_full_match(value, '(?i){_WS}-inf(inity)?{_WS}') THEN CAST('-Infinity' AS DOUBLE)
      WHEN regexp_full_match(value, '(?i){_WS}[+]?inf(inity)?{_WS}') THEN CAST('Infinity' AS DOUBLE)
    END AS price
  FROM tick_rows
),
ticks AS (
  SELECT key AS id, seq, price, ts FROM tick_parsed WHERE key IS NOT NULL AND price IS NOT NULL
)"""

# Each moments record once, with its validity and parsed fields.
MOMENTS_RECORDS = """
moments_rows AS (
  SELECT DISTINCT seq, key, value,
    CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      THEN value END AS doc
  FROM moments_log
),
moments_parsed AS (
  SELECT seq, key, value, doc,
    coalesce(json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract(doc, '$.count') AS BIGINT) >= 1
      AND (json_type(doc, '$.sum') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR json_type(doc, '$.sum') = 'VARCHAR'
          AND json_extract_string(doc, '$.sum') IN ('NaN', 'Infinity', '-Infinity'))
      AND (json_type(doc, '$.sumOfSquares') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR json_type(doc, '$.sumOfSquares') = 'VARCHAR'
          AND json_extract_string(doc, '$.sumOfSquares') IN ('NaN', 'Infinity', '-Infinity')), false) AS ok
  FROM moments_rows
),
snapshots AS (
  SELECT key AS id, seq,
    CAST(json_extract(good, '$.count') AS BIGINT) AS n,
    CAST(json_extract_string(good, '$.sum') AS DOUBLE) AS price_sum,
    CAST(json_extract_string(good, '$.sumOfSquares') AS DOUBLE) AS price_sum_sq
  FROM (SELECT key, seq, CASE WHEN ok THEN doc END AS good FROM moments_parsed)
  WHERE key IS NOT NULL AND good IS NOT NULL
),
latest AS (
  SELECT s.* FROM snapshots s
  JOIN (SELECT id, max(seq) AS seq FROM snapshots GROUP BY id) m USING (id, seq)
)"""

# Each volatility record once, with its validity and parsed fields.
VOLATILITY_RECORDS = """
volatility_rows AS (
  SELECT DISTINCT seq, key, value,
    CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      THEN value END AS doc
  FROM volatility_log
),
volatility_parsed AS (
  SELECT seq, key, value, doc,
    coalesce(json_type(doc, '$.id') = 'VARCHAR'
      AND (json_type(doc, '$.volatility') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR json_type(doc, '$.volatility') = 'VARCHAR'
          AND json_extract_string(doc, '$.volatility') IN ('NaN', 'Infinity', '-Infinity'))
      AND json_type(doc, '$.created') IN ('VARCHAR', 'NULL'), false) AS ok
  FROM volatility_rows
),
results AS (
  SELECT seq, key, json_extract_string(good, '$.id') AS id,
    CAST(json_extract_string(good, '$.volatility') AS DOUBLE) AS volatility,
    json_extract_string(good, '$.created') AS created
  FROM (SELECT seq, key, CASE WHEN ok THEN doc END AS good FROM volatility_parsed)
  WHERE good IS NOT NULL
),
mirror AS (
  SELECT r.id, r.created, CAST(r.volatility AS FLOAT) AS volatility FROM results r
  JOIN (SELECT id, max(seq) AS seq FROM results GROUP BY id) m USING (id, seq)
)"""

CATALOG = """
universe AS (
  SELECT DISTINCT k AS id FROM (SELECT unnest(map_keys(coins)) AS k FROM coin_listing)
),
usd_scan AS (
  SELECT history_id, symbol AS id, fetched_at, bars FROM price_history
  WHERE currency = 'USD' AND symbol IN (SELECT id FROM universe)
),
closes AS (
  SELECT history_id, id, bar_index, price FROM (
    SELECT history_id, id, CAST(generate_subscripts(bars, 1) - 1 AS INTEGER) AS bar_index,
      unnest(bars).close AS price FROM usd_scan)
  WHERE price IS NOT NULL
)"""

# Sum of squared deviations; NaN as soon as one price is NaN or infinite.
M2 = "CASE WHEN bool_and(isfinite(price)) THEN regr_sxx(price, price) ELSE CAST('NaN' AS DOUBLE) END"
M2_RUNNING = (
    "CASE WHEN bool_and(isfinite(price)) OVER w THEN regr_sxx(price, price) OVER w ELSE CAST('NaN' AS DOUBLE) END"
)

SYMBOL_UNIVERSE = f"WITH {CATALOG} SELECT id FROM universe"

DAILY_HISTORY_SCAN = f"WITH {CATALOG} SELECT history_id, id, fetched_at, bars FROM usd_scan"

CLOSE_TICKS = f"WITH {CATALOG} SELECT history_id, id, bar_index, price FROM closes"

HISTORY_VOLATILITY_BATCH = f"""WITH {CATALOG}
SELECT id, count(*) AS n, {M2} AS volatility FROM closes GROUP BY id"""

HISTORY_VOLATILITY_BY_CURRENCY = f"""
SELECT id, currency, count(*) AS n, {M2} AS volatility FROM (
  SELECT symbol AS id, currency, unnest(bars).close AS price FROM price_history)
WHERE price IS NOT NULL GROUP BY id, currency"""

CATALOG_COVERAGE = f"""WITH {CATALOG},
usd AS (
  SELECT symbol AS id, count(*) AS fetches,
    sum(coalesce(len(list_filter(bars, lambda b: b.close IS NOT NULL)), 0)) AS closes
  FROM price_history WHERE currency = 'USD' GROUP BY symbol
)
SELECT u.id, CAST(coalesce(usd.fetches, 0) AS BIGINT) AS usd_fetches,
  CAST(coalesce(usd.closes, 0) AS BIGINT) AS usd_closes
FROM universe u LEFT JOIN usd USING (id)"""

REFETCH_CLOSE_CONFLICTS = """
WITH bars AS (
  SELECT id, currency, history_id, b.time AS time, b.close AS price FROM (
    SELECT symbol AS id, currency, history_id, unnest(bars) AS b FROM price_history)
  WHERE b.close IS NOT NULL AND b.time IS NOT NULL
)
SELECT id, currency, time, count(DISTINCT history_id) AS fetches, min(price) AS min_close, max(price) AS max_close
FROM bars GROUP BY id, currency, time
HAVING count(DISTINCT history_id) >= 2 AND min(price) <> max(price)"""

TICK_LOG_READ = f"WITH {TICK_RECORDS} SELECT id, seq, price FROM ticks"

TICK_LOG_QUARANTINE = f"""WITH {TICK_RECORDS}
SELECT seq, key, value, CASE WHEN key IS NULL THEN 'null_key' ELSE 'bad_price' END AS reason
FROM tick_parsed WHERE key IS NULL OR price IS NULL"""

PRICE_MOMENTS = f"""WITH {TICK_RECORDS}
SELECT id, count(*) AS n, sum(price) AS price_sum, sum(price * price) AS price_sum_sq,
  {M2} AS m2
FROM ticks GROUP BY id"""

VOLATILITY = f"""WITH {TICK_RECORDS}
SELECT id, count(*) AS n, {M2} AS volatility FROM ticks GROUP BY id"""

INGEST_APPEND_REFRESH = f"""WITH {TICK_RECORDS}, {CATALOG},
every AS (SELECT id, price, 0 AS new FROM ticks UNION ALL SELECT id, price, 1 FROM closes)
SELECT id, count(*) FILTER (new = 0) AS logged, count(*) FILTER (new = 1) AS appended, count(*) AS n,
  {M2} AS volatility
FROM every GROUP BY id"""

SLIDING_VOLATILITY = f"""WITH {TICK_RECORDS}
SELECT t.id, t.seq, count(*) AS n,
  CASE WHEN bool_and(isfinite(w.price)) THEN regr_sxx(w.price, w.price) ELSE CAST('NaN' AS DOUBLE) END AS volatility
FROM ticks t JOIN ticks w ON w.id = t.id AND w.ts > t.ts - INTERVAL 720 HOUR AND w.ts <= t.ts
GROUP BY t.id, t.seq"""

VOLATILITY_AT_TICK = f"""WITH {TICK_RECORDS}, {VOLATILITY_RECORDS},
known AS (
  SELECT t.seq, arg_max({{'seq': r.seq, 'volatility': r.volatility}}, (l.ts, r.seq)) AS newest
  FROM ticks t JOIN results r ON r.id = t.id JOIN (SELECT DISTINCT seq, ts FROM volatility_log) l ON l.seq = r.seq
  WHERE l.ts <= t.ts GROUP BY t.seq
)
SELECT t.id, t.seq, t.price, k.newest.seq AS result_seq, k.newest.volatility AS volatility
FROM ticks t LEFT JOIN known k ON k.seq = t.seq"""

PRICE_REPAIR = f"""WITH {TICK_RECORDS},
around AS (
  SELECT id, seq, price, list_median(list_concat(list(price) OVER before, list(price) OVER after)) AS m
  FROM ticks WHERE isfinite(price)
  WINDOW before AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    after AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
),
judged AS (
  SELECT id, price, coalesce(price > 3 * m OR price < m / 3, false) AS mistyped FROM around
  UNION ALL SELECT id, price, true FROM ticks WHERE NOT isfinite(price)
)
SELECT id, count(*) FILTER (NOT mistyped) AS n, count(*) FILTER (mistyped) AS set_aside,
  regr_sxx(price, price) FILTER (NOT mistyped) AS volatility
FROM judged GROUP BY id"""

_MESSAGES = "SELECT DISTINCT '{}' AS topic, seq, log_partition AS partition, key, value FROM {}"
TOPIC_REPLAY = f"""{_MESSAGES.format("coins", "tick_log")}
UNION ALL {_MESSAGES.format("coins-price-info", "moments_log")} WHERE key IS NOT NULL
UNION ALL {_MESSAGES.format("coins-volatility", "volatility_log")} WHERE key IS NOT NULL"""

VOLATILITY_POWER_SUMS = f"""WITH {TICK_RECORDS}
SELECT id, count(*) AS n, sum(price * price) - sum(price) * sum(price) / count(*) AS volatility
FROM ticks GROUP BY id"""

VOLATILITY_RECORD = f"""WITH {TICK_RECORDS}
SELECT id, count(*) AS n, {M2} AS volatility, '1751328000000' AS created
FROM ticks GROUP BY id"""

RUNNING_MOMENTS = f"""WITH {TICK_RECORDS}
SELECT id, seq,
  count(*) OVER w AS n, sum(price) OVER w AS price_sum, sum(price * price) OVER w AS price_sum_sq,
  {M2_RUNNING} AS m2
FROM ticks
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Each landing's ticks follow those of the landings before it.
LIVE_CHAIN = f"""WITH {TICK_RECORDS.replace("FROM tick_log", "FROM tick_landings")},
landed AS (SELECT DISTINCT seq, landing FROM tick_landings),
running AS (
  SELECT id, count(*) OVER w AS n, sum(price) OVER w AS price_sum, sum(price * price) OVER w AS price_sum_sq
  FROM ticks JOIN landed USING (seq)
  WINDOW w AS (PARTITION BY id ORDER BY landing, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, n, price_sum, price_sum_sq, price_sum_sq - price_sum * price_sum / n AS volatility FROM running"""

RUNNING_VOLATILITY = f"""WITH {TICK_RECORDS}
SELECT id, seq, count(*) OVER w AS n, {M2_RUNNING} AS volatility
FROM ticks
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

DAILY_TICK_MOMENTS = f"""WITH {TICK_RECORDS}
SELECT id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n, {M2} AS volatility
FROM ticks GROUP BY id, day"""

TOP_VOLATILE_SYMBOLS = f"""WITH {TICK_RECORDS},
vol AS (SELECT id, count(*) AS n, {M2} AS volatility FROM ticks GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, id ASC) AS INTEGER) AS rank, id, n, volatility
FROM vol WHERE NOT isnan(volatility)
ORDER BY volatility DESC, id ASC LIMIT 100"""

SERVING_GAPS = f"""WITH {TICK_RECORDS}
SELECT id, count(*) AS n FROM ticks WHERE id NOT IN (SELECT id FROM serving_coins) GROUP BY id"""

SERVING_REFRESH_BATCH = f"""WITH {TICK_RECORDS},
vol AS (SELECT id, {M2} AS volatility FROM ticks GROUP BY id)
SELECT id, created, volatility FROM serving_coins WHERE id NOT IN (SELECT id FROM vol)
UNION ALL
SELECT id, '1751328000000' AS created, CAST(volatility AS FLOAT) AS volatility FROM vol"""

MOMENTS_LOG_READ = f"""WITH {MOMENTS_RECORDS}
SELECT id, seq, n, price_sum, price_sum_sq, CAST(NULL AS DOUBLE) AS m2 FROM snapshots"""

MOMENTS_LOG_QUARANTINE = f"""WITH {MOMENTS_RECORDS}
SELECT seq, key, value, CASE WHEN key IS NULL THEN 'null_key' ELSE 'bad_payload' END AS reason
FROM moments_parsed WHERE key IS NULL OR NOT ok"""

LATEST_BY_KEY = """
WITH recs AS (SELECT DISTINCT key, seq, value FROM moments_log WHERE key IS NOT NULL)
SELECT r.key, r.seq, r.value FROM recs r
JOIN (SELECT key, max(seq) AS seq FROM recs GROUP BY key) m USING (key, seq)"""

LATEST_MOMENTS = f"WITH {MOMENTS_RECORDS} SELECT id, seq, n, price_sum, price_sum_sq FROM latest"

VOLATILITY_FROM_MOMENTS_LOG = f"""WITH {MOMENTS_RECORDS}
SELECT id, n, price_sum_sq - price_sum * price_sum / n AS volatility FROM latest"""

STALE_SNAPSHOTS = f"""WITH {MOMENTS_RECORDS},
prior AS (
  SELECT id, seq, n,
    max(n) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_n
  FROM snapshots
)
SELECT id, seq, n, prior_max_n FROM prior WHERE n < prior_max_n"""

MOMENTS_STATE_MERGE = f"""WITH {MOMENTS_RECORDS}, {TICK_RECORDS},
new AS (SELECT id, count(*) AS n, sum(price) AS s, sum(price * price) AS ss FROM ticks GROUP BY id),
merged AS (
  SELECT coalesce(l.id, new.id) AS id,
    coalesce(l.n, 0) + coalesce(new.n, 0) AS n,
    coalesce(l.price_sum, 0.0) + coalesce(new.s, 0.0) AS price_sum,
    coalesce(l.price_sum_sq, 0.0) + coalesce(new.ss, 0.0) AS price_sum_sq
  FROM latest l FULL OUTER JOIN new ON l.id = new.id
)
SELECT id, n, price_sum, price_sum_sq, price_sum_sq - price_sum * price_sum / n AS volatility FROM merged"""

VOLATILITY_LOG_READ = f"WITH {VOLATILITY_RECORDS} SELECT seq, key, id, volatility, created FROM results"

SERVING_MIRROR = f"WITH {VOLATILITY_RECORDS} SELECT id, created, volatility FROM mirror"

SERVING_UPSERT = f"""WITH {VOLATILITY_RECORDS},
updates AS (
  SELECT r.key AS id, r.created, CAST(r.volatility AS FLOAT) AS volatility FROM results r
  JOIN (SELECT key, max(seq) AS seq FROM results WHERE key IS NOT NULL GROUP BY key) m USING (key, seq)
)
SELECT id, created, volatility FROM serving_coins WHERE id NOT IN (SELECT id FROM updates)
UNION ALL
SELECT id, created, volatility FROM updates"""

SERVING_MIRROR_DIFF = f"""WITH {VOLATILITY_RECORDS}
SELECT coalesce(s.id, m.id) AS id, s.created AS serving_created, s.volatility AS serving_volatility,
  m.created AS mirror_created, m.volatility AS mirror_volatility,
  CASE WHEN m.id IS NULL THEN 'serving_only' WHEN s.id IS NULL THEN 'mirror_only' ELSE 'different' END AS status
FROM serving_coins s FULL OUTER JOIN mirror m ON s.id = m.id
WHERE s.id IS NULL OR m.id IS NULL
  OR s.created IS DISTINCT FROM m.created OR s.volatility IS DISTINCT FROM m.volatility"""

SERVING_STALENESS = f"""WITH {TICK_RECORDS},
rows AS (
  SELECT id, created,
    CASE WHEN regexp_full_match(created, '[0-9]{{1,18}}')
      THEN make_timestamp(CAST(created AS BIGINT) * 1000) END AS created_at
  FROM serving_coins
),
per_id AS (
  SELECT r.id, max(t.ts) AS last_tick_at,
    CASE WHEN any_value(r.created_at) IS NULL THEN NULL
      ELSE count(*) FILTER (WHERE t.ts > r.created_at) END AS ticks_since
  FROM rows r JOIN ticks t ON t.id = r.id GROUP BY r.id
)
SELECT r.id, r.created, p.last_tick_at,
  CASE WHEN r.created_at IS NULL THEN NULL ELSE coalesce(p.ticks_since, 0) END AS ticks_since,
  CASE WHEN r.created_at IS NULL THEN NULL ELSE coalesce(p.ticks_since, 0) > 0 END AS stale
FROM rows r LEFT JOIN per_id p USING (id)"""

SERVING_SCAN = "SELECT id, created, volatility FROM serving_coins"

SERVING_KEY_COUNT = """
SELECT p.probe_id, p.id, (SELECT count(*) FROM serving_coins s WHERE s.id = p.id) AS row_count
FROM count_probes p"""


def _log_quality(table: str) -> str:
    return f"""
SELECT '{table}' AS log, sum(copies) AS rows, count(*) AS records, sum(copies) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE NOT ok) AS bad_records
FROM (SELECT seq, any_value(key) AS key, count(*) AS copies, bool_and(ok) AS ok FROM {table}_ok GROUP BY seq)"""


LOG_QUALITY_REPORT = f"""WITH {TICK_RECORDS}, {MOMENTS_RECORDS}, {VOLATILITY_RECORDS},
tick_log_ok AS (
  SELECT l.seq, l.key, (p.key IS NOT NULL AND p.price IS NOT NULL) AS ok
  FROM tick_log l JOIN tick_parsed p USING (seq)
),
moments_log_ok AS (
  SELECT l.seq, l.key, (p.key IS NOT NULL AND p.ok) AS ok FROM moments_log l JOIN moments_parsed p USING (seq)
),
volatility_log_ok AS (
  SELECT l.seq, l.key, p.ok FROM volatility_log l JOIN volatility_parsed p USING (seq)
)
{_log_quality("tick_log")}
UNION ALL {_log_quality("moments_log")}
UNION ALL {_log_quality("volatility_log")}"""

# Job name -> expected-result SQL.
JOB_SQL = {
    "sliding_volatility": SLIDING_VOLATILITY,
    "volatility_at_tick": VOLATILITY_AT_TICK,
    "price_repair_job": PRICE_REPAIR,
    "ingest_append_refresh": INGEST_APPEND_REFRESH,
    "topic_replay": TOPIC_REPLAY,
    "symbol_universe": SYMBOL_UNIVERSE,
    "daily_history_scan": DAILY_HISTORY_SCAN,
    "close_ticks": CLOSE_TICKS,
    "history_volatility_batch": HISTORY_VOLATILITY_BATCH,
    "history_volatility_by_currency": HISTORY_VOLATILITY_BY_CURRENCY,
    "catalog_coverage": CATALOG_COVERAGE,
    "refetch_close_conflicts": REFETCH_CLOSE_CONFLICTS,
    "tick_log_read": TICK_LOG_READ,
    "tick_log_quarantine": TICK_LOG_QUARANTINE,
    "price_moments": PRICE_MOMENTS,
    "volatility": VOLATILITY,
    "volatility_power_sums": VOLATILITY_POWER_SUMS,
    "volatility_record": VOLATILITY_RECORD,
    "running_moments": RUNNING_MOMENTS,
    "running_volatility": RUNNING_VOLATILITY,
    "live_chain_job": LIVE_CHAIN,
    "stream_moments": PRICE_MOMENTS,
    "stream_running_moments": RUNNING_MOMENTS,
    "stream_running_volatility": RUNNING_VOLATILITY,
    "daily_tick_moments": DAILY_TICK_MOMENTS,
    "top_volatile_symbols": TOP_VOLATILE_SYMBOLS,
    "serving_gaps": SERVING_GAPS,
    "serving_refresh_batch": SERVING_REFRESH_BATCH,
    "moments_log_read": MOMENTS_LOG_READ,
    "moments_log_quarantine": MOMENTS_LOG_QUARANTINE,
    "latest_by_key": LATEST_BY_KEY,
    "latest_moments": LATEST_MOMENTS,
    "volatility_from_moments_log": VOLATILITY_FROM_MOMENTS_LOG,
    "stale_snapshots": STALE_SNAPSHOTS,
    "moments_state_merge": MOMENTS_STATE_MERGE,
    "volatility_log_read": VOLATILITY_LOG_READ,
    "serving_mirror": SERVING_MIRROR,
    "serving_upsert": SERVING_UPSERT,
    "serving_mirror_diff": SERVING_MIRROR_DIFF,
    "serving_scan": SERVING_SCAN,
    "serving_staleness": SERVING_STALENESS,
    "serving_key_count": SERVING_KEY_COUNT,
    "log_quality_report": LOG_QUALITY_REPORT,
}


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named like the landed tables."""
    return dict(JOB_SQL)
