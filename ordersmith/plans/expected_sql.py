"""The jobs' results restated as DuckDB SQL, used by the test suite as an oracle.

Each constant is one self-contained query over views named like the tables
(``raw_customers``, ``raw_orders``, ``exchange_rates``, ``dim_customers``,
``fct_orders``, ``etl_quarantine``, ``etl_run_log``).  They restate the rules
independently of Spark: RE2 regexes, DuckDB casts and arithmetic, so a Spark
cast or regex quirk shows up as a difference.

Shared building blocks (white space, numbers, instants) are SQL fragments
spliced into the constants below.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip sees it, spelled out for RE2.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INSTANT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
_LEAD = r"^[ \t\n\r\x0c\x0b]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_LONG_RANGE = "-9223372036854775808 AND 9223372036854775807"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _double(s: str) -> str:
    """Number of an already stripped text as a finite double."""
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_NUM}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _dec(s: str) -> str:
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DECIMAL(38,18)) END)"


def _int_id(s: str) -> str:
    d = _dec(s)
    return f"(CASE WHEN {d} = floor({d}) AND {d} BETWEEN {_LONG_RANGE} THEN CAST({d} AS BIGINT) END)"


def _trunc_id(s: str) -> str:
    t = f"trunc({_dec(s)})"
    return f"(CASE WHEN {t} BETWEEN {_LONG_RANGE} THEN CAST({t} AS BIGINT) END)"


def _instant_micros(s: str) -> str:
    """Epoch microseconds of an already stripped instant text, else NULL."""
    m = f"regexp_extract({s}, '{_INSTANT}', ['y','mo','d','h','mi','se','f','z'])"
    h = f"coalesce(TRY_CAST(nullif({m}.h, '') AS BIGINT), 0)"
    mi = f"coalesce(TRY_CAST(nullif({m}.mi, '') AS BIGINT), 0)"
    se = f"coalesce(TRY_CAST(nullif({m}.se, '') AS BIGINT), 0)"
    fr = f"CAST(substr({m}.f || '000000', 1, 6) AS BIGINT)"
    z = f"{m}.z"
    oh = f"(CASE WHEN {z} IN ('', 'Z') THEN 0 ELSE CAST(substr({z}, 2, 2) AS BIGINT) END)"
    om = f"(CASE WHEN {z} IN ('', 'Z') THEN 0 ELSE CAST(substr({z}, 5, 2) AS BIGINT) END)"
    sign = f"(CASE WHEN substr({z}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    day = f"TRY_CAST({m}.y || '-' || {m}.mo || '-' || {m}.d AS DATE)"
    ok = (
        f"regexp_full_match({s}, '{_INSTANT}') AND CAST({m}.y AS INT) BETWEEN 1677 AND 2262 "
        f"AND {day} IS NOT NULL AND {h} < 24 AND {mi} < 60 AND {se} < 60 "
        f"AND {om} < 60 AND ({oh} * 60 + {om}) <= 18 * 60"
    )
    micros = (
        f"epoch_us(CAST({day} AS TIMESTAMP)) + (({h} * 60 + {mi}) * 60 + {se}) * 1000000 + {fr} "
        f"- {sign} * ({oh} * 60 + {om}) * 60000000"
    )
    return f"(CASE WHEN {ok} THEN {micros} END)"


def _day_of(micros: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({micros} / 86400000000.0) AS INTEGER))"


def _lead(x: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL THEN coalesce(TRY_CAST(regexp_extract({x}, '{_LEAD}', 1) AS DOUBLE), 0) END)"


# ---------------------------------------------------------------- building blocks
_CUSTOMERS_CTE = f"""
rc_s AS (
  SELECT *, {_strip('customer_id')} AS s_id, {_strip('signup_date')} AS s_signup FROM raw_customers
),
rc_p AS (
  SELECT *, {_trunc_id('s_id')} AS cid, {_instant_micros('s_signup')} AS signup_us FROM rc_s
),
rc_kept AS (SELECT * FROM rc_p WHERE cid IS NOT NULL AND signup_us IS NOT NULL),
rc_win AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY signup_us DESC, _src_seq DESC) AS rn FROM rc_kept
),
clean_customers AS (
  SELECT cid AS customer_id, full_name,
         coalesce(nullif(lower({_strip('email')}), ''), 'unknown@domain.com') AS email,
         nullif(regexp_replace(phone, '[^\\p{{Nd}}]', '', 'g'), '') AS phone,
         {_day_of('signup_us')} AS signup_date,
         _src_seq
  FROM rc_win WHERE rn = 1
)"""

_RATES_CTE = f"""
er_s AS (
  SELECT {_strip('date')} AS s_date, upper({_strip('currency')}) AS currency_key, {_strip('rate_to_usd')} AS s_rate
  FROM exchange_rates
),
usable_rates AS (
  SELECT {_day_of(_instant_micros('s_date'))} AS rate_date, currency_key, {_double('s_rate')} AS rate FROM er_s
),
valid_rates AS (
  SELECT * FROM usable_rates
  WHERE rate_date IS NOT NULL AND currency_key IS NOT NULL AND currency_key <> '' AND rate IS NOT NULL AND rate > 0
)"""

_ORDERS_CTE = f"""
ro_s AS (
  SELECT *, {_strip('order_id')} AS s_oid, {_strip('customer_id')} AS s_cid, {_strip('order_date')} AS s_date,
         {_strip('total_amount')} AS s_amount, upper({_strip('currency')}) AS cur
  FROM raw_orders
),
ro_p AS (
  SELECT *, {_int_id('s_oid')} AS oid, {_int_id('s_cid')} AS cid, {_day_of(_instant_micros('s_date'))} AS day,
         {_double('s_amount')} AS amount
  FROM ro_s
),
dups AS (SELECT oid, count(*) AS copies FROM ro_p WHERE oid IS NOT NULL GROUP BY oid HAVING count(*) > 1),
classified AS (
  SELECT p.*, r.rate,
    CASE
      WHEN p.order_id IS NULL THEN 'missing_order_id'
      WHEN p.oid IS NULL THEN 'invalid_order_id'
      WHEN d.oid IS NOT NULL THEN 'duplicate_order_id'
      WHEN p.cid IS NULL THEN 'missing_or_invalid_customer_id'
      WHEN k.customer_id IS NULL THEN 'customer_not_found'
      WHEN p.day IS NULL THEN 'invalid_order_date'
      WHEN p.amount IS NULL OR p.amount <= 0 THEN 'invalid_or_nonpositive_amount'
      WHEN p.cur IS NULL OR p.cur = '' THEN 'missing_currency'
      WHEN p.cur <> 'USD' AND r.rate IS NULL THEN 'missing_exchange_rate'
    END AS rejection_reason,
    d.copies
  FROM ro_p p
  LEFT JOIN dups d ON d.oid = p.oid
  LEFT JOIN clean_customers k ON k.customer_id = p.cid
  LEFT JOIN valid_rates r ON r.rate_date = p.day AND r.currency_key = p.cur
),
clean_orders AS (
  SELECT oid AS order_id, cid AS customer_id, day AS order_date, amount AS total_amount, cur AS currency, status,
         CASE WHEN cur = 'USD' THEN 1.0 ELSE rate END AS exchange_rate_used,
         round_even(amount * (CASE WHEN cur = 'USD' THEN 1.0 ELSE rate END) * 100, 0) / 100 AS usd_amount
  FROM classified WHERE rejection_reason IS NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# ---------------------------------------------------------------- cleaning
CLEAN_CUSTOMERS_SQL = _with(_CUSTOMERS_CTE) + """
SELECT customer_id, full_name, email, phone, signup_date FROM clean_customers"""

DROP_INVALID_CUSTOMERS_SQL = _with(_CUSTOMERS_CTE) + """
SELECT _src_seq, cid AS customer_id, make_timestamp(signup_us) AS signup_at FROM rc_kept"""

LATEST_CUSTOMER_SQL = _with(_CUSTOMERS_CTE) + """
SELECT customer_id, _src_seq FROM clean_customers"""

SIGNUP_COHORT_SQL = _with(_CUSTOMERS_CTE) + """
SELECT customer_id, strftime(signup_date, '%Y-%m') AS customer_cohort FROM clean_customers"""

VALID_RATES_SQL = _with(_RATES_CTE) + """
SELECT rate_date, currency_key, rate FROM valid_rates"""

RATE_KEY_GUARD_SQL = _with(_RATES_CTE) + """
SELECT rate_date, currency_key, count(*) AS n FROM valid_rates GROUP BY 1, 2 HAVING count(*) > 1"""

_ALL = (_CUSTOMERS_CTE, _RATES_CTE, _ORDERS_CTE)

CLASSIFY_ORDERS_SQL = _with(*_ALL) + """
SELECT _src_seq, rejection_reason FROM classified"""

CLEAN_ORDERS_SQL = _with(*_ALL) + """
SELECT * FROM clean_orders"""

REJECTED_ORDERS_SQL = _with(*_ALL) + """
SELECT _src_seq, order_id, customer_id, order_date, total_amount, currency, status, rejection_reason
FROM classified WHERE rejection_reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = _with(*_ALL) + """
SELECT rejection_reason, count(*) AS n FROM classified WHERE rejection_reason IS NOT NULL GROUP BY 1"""

FX_LOOKUP_SQL = _with(*_ALL) + """
SELECT _src_seq, day AS order_date, cur AS currency, rate FROM classified
WHERE rejection_reason IS NULL OR rejection_reason = 'missing_exchange_rate'"""

CONVERT_USD_SQL = _with(*_ALL) + """
SELECT order_id, exchange_rate_used, usd_amount FROM clean_orders"""

REJECT_MISSING_RATE_SQL = _with(*_ALL) + """
SELECT _src_seq, day AS order_date, cur AS currency, rejection_reason FROM classified
WHERE rejection_reason = 'missing_exchange_rate'"""

FX_RATE_GAPS_SQL = _with(*_ALL) + """
SELECT cur AS currency, day AS order_date, count(*) AS orders FROM classified
WHERE rejection_reason = 'missing_exchange_rate' GROUP BY 1, 2 ORDER BY 1, 2"""

COERCE_NUMERIC_SQL = _with(_ORDERS_CTE.split("dups AS")[0].rstrip().rstrip(",")) + """
SELECT _src_seq, oid AS order_id, cid AS customer_id, amount AS total_amount FROM ro_p"""

NORMALIZE_DATES_SQL = _with(_ORDERS_CTE.split("dups AS")[0].rstrip().rstrip(",")) + """
SELECT _src_seq, day AS order_day FROM ro_p"""

NORMALIZE_EMAIL_SQL = f"""
SELECT _src_seq, coalesce(nullif(lower({_strip('email')}), ''), 'unknown@domain.com') AS email FROM raw_customers"""

NORMALIZE_PHONE_SQL = r"""
SELECT _src_seq, nullif(regexp_replace(phone, '[^\p{Nd}]', '', 'g'), '') AS phone FROM raw_customers"""

NORMALIZE_CURRENCY_SQL = f"""
SELECT _src_seq, upper({_strip('currency')}) AS currency FROM raw_orders"""

_PARSED_ORDERS = _ORDERS_CTE.split("dups AS")[0].rstrip().rstrip(",")

REJECT_BAD_ORDER_ID_SQL = _with(_PARSED_ORDERS) + """
SELECT _src_seq, CASE WHEN order_id IS NULL THEN 'missing_order_id' ELSE 'invalid_order_id' END AS rejection_reason
FROM ro_p WHERE order_id IS NULL OR oid IS NULL"""

REJECT_BAD_CUSTOMER_ID_SQL = _with(_PARSED_ORDERS) + """
SELECT _src_seq, 'missing_or_invalid_customer_id' AS rejection_reason FROM ro_p WHERE cid IS NULL"""

REJECT_BAD_ORDER_DATE_SQL = _with(_PARSED_ORDERS) + """
SELECT _src_seq, 'invalid_order_date' AS rejection_reason FROM ro_p WHERE day IS NULL"""

REJECT_BAD_AMOUNT_SQL = _with(_PARSED_ORDERS) + """
SELECT _src_seq, 'invalid_or_nonpositive_amount' AS rejection_reason FROM ro_p WHERE amount IS NULL OR amount <= 0"""

REJECT_MISSING_CURRENCY_SQL = _with(_PARSED_ORDERS) + """
SELECT _src_seq, 'missing_currency' AS rejection_reason FROM ro_p WHERE cur IS NULL OR cur = ''"""

REJECT_DUPLICATE_ORDERS_SQL = _with(_PARSED_ORDERS) + """
SELECT _src_seq, oid AS order_id, count(*) OVER (PARTITION BY oid) AS copies FROM ro_p
WHERE oid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY oid) > 1"""

REJECT_UNKNOWN_CUSTOMER_SQL = _with(_CUSTOMERS_CTE, _PARSED_ORDERS) + """
SELECT _src_seq, cid AS customer_id FROM ro_p
WHERE cid IS NOT NULL AND cid NOT IN (SELECT customer_id FROM clean_customers)"""

DUPLICATE_ORDER_CONFLICTS_SQL = _with(_PARSED_ORDERS) + """
SELECT oid AS order_id, count(*) AS copies,
       count(DISTINCT [customer_id, order_date, total_amount, currency, status]) AS versions
FROM ro_p WHERE oid IS NOT NULL GROUP BY oid HAVING count(*) > 1"""

RECORD_JSON_SQL = _with(*_ALL) + """
SELECT _src_seq, to_json({'order_id': order_id, 'customer_id': customer_id, 'order_date': order_date,
  'total_amount': total_amount, 'currency': currency, 'status': status, 'rejection_reason': rejection_reason})::VARCHAR
  AS record_json
FROM classified WHERE rejection_reason IS NOT NULL"""

REJECT_RATE_BY_CUSTOMER_SQL = _with(*_ALL) + """
SELECT cid AS customer_id, count(*) AS received, count(rejection_reason) AS rejected,
       count(*) - count(rejection_reason) AS valid
FROM classified WHERE cid IS NOT NULL GROUP BY cid"""

REJECT_RATE_ALERT_SQL = _with(*_ALL) + """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_day, count(*) AS received,
       count(rejection_reason) AS rejected, count(rejection_reason) / count(*) AS reject_share,
       count(rejection_reason) / count(*) > 0.10 AS alert
FROM classified GROUP BY 1"""

# ---------------------------------------------------------------- reports




MONTHLY_COMPLETED_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, currency, count(*) AS orders,
       CAST(round(sum(CAST(usd_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS usd_value
FROM fct_orders WHERE status = 'COMPLETED' GROUP BY 1, 2"""

QUARANTINE_BY_RUN_SQL = "SELECT run_id, count(*) AS rejected_rows FROM etl_quarantine GROUP BY run_id"

QUARANTINE_BY_REASON_SQL = """
SELECT rejection_reason, count(*) AS n FROM etl_quarantine GROUP BY 1 ORDER BY n DESC, rejection_reason"""

QUARANTINE_TREND_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_day, rejection_reason, count(*) AS n
FROM etl_quarantine GROUP BY 1, 2"""

RUNS_BY_STATUS_SQL = "SELECT status, count(*) AS n FROM etl_run_log GROUP BY status"

RUN_HISTORY_SQL = "SELECT * FROM etl_run_log ORDER BY started_at DESC, run_id"

RECENT_RUNS_SQL = "SELECT * FROM etl_run_log ORDER BY finished_at DESC NULLS LAST, run_id LIMIT 10"

TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
  UNION ALL SELECT 'etl_quarantine', count(*) FROM etl_quarantine
  UNION ALL SELECT 'etl_run_log', count(*) FROM etl_run_log
  UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
) ORDER BY table_name"""

TABLE_PREVIEW_SQL = """
SELECT * FROM (
  SELECT 'etl_quarantine' AS table_name, CAST(quarantine_id AS VARCHAR) AS row_key,
         row_number() OVER (ORDER BY quarantine_id) AS position FROM etl_quarantine
  UNION ALL
  SELECT 'dim_customers', CAST(customer_id AS VARCHAR), row_number() OVER (ORDER BY customer_id) FROM dim_customers
  UNION ALL
  SELECT 'fct_orders', CAST(order_id AS VARCHAR), row_number() OVER (ORDER BY order_id) FROM fct_orders
) WHERE (table_name = 'etl_quarantine' AND position <= 15) OR (table_name = 'dim_customers' AND position <= 5)
     OR (table_name = 'fct_orders' AND position <= 10)"""

RUN_LOG_QUARANTINE_RECONCILE_SQL = """
WITH q AS (SELECT run_id, count(*) AS quarantined FROM etl_quarantine GROUP BY run_id),
     k AS (SELECT coalesce(l.run_id, q.run_id) AS run_id, l.status, l.rejected_orders AS logged,
                  coalesce(q.quarantined, 0) AS quarantined, l.run_id IS NOT NULL AS in_log, q.run_id IS NOT NULL AS in_q
           FROM etl_run_log l FULL OUTER JOIN q ON q.run_id = l.run_id)
SELECT run_id, status, logged, quarantined FROM k
WHERE (status = 'success' AND logged IS DISTINCT FROM quarantined)
   OR (in_q AND (NOT in_log OR status = 'failed'))"""

# ---------------------------------------------------------------- profiling
PROFILE_CUSTOMER_GAPS_SQL = """
SELECT _src_seq, customer_id, full_name, email, phone, signup_date FROM raw_customers
WHERE customer_id IS NULL OR signup_date IS NULL
   OR trim(coalesce(email, ''), ' ') = '' OR trim(coalesce(phone, ''), ' ') = ''"""

PROFILE_BAD_AMOUNTS_SQL = f"""
SELECT _src_seq, order_id, customer_id, order_date, total_amount, currency, status FROM raw_orders
WHERE total_amount IS NULL OR {_lead('total_amount')} <= 0"""

PROFILE_ORDER_GAPS_SQL = """
SELECT _src_seq, order_id, customer_id, order_date, total_amount, currency, status FROM raw_orders
WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR trim(coalesce(currency, ''), ' ') = ''"""

PROFILE_BAD_RATES_SQL = f"""
SELECT date, currency, rate_to_usd FROM exchange_rates
WHERE rate_to_usd IS NULL OR {_lead('rate_to_usd')} <= 0"""

PROFILE_ORPHAN_ORDERS_SQL = """
SELECT _src_seq, order_id, customer_id, order_date, total_amount, currency, status FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)"""

PROFILE_DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS row_count, min(signup_date) AS first_signup, max(signup_date) AS latest_signup
FROM raw_customers GROUP BY customer_id HAVING count(*) > 1"""

PROFILE_DUPLICATE_RATES_SQL = """
SELECT date, translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency_key,
       count(*) AS row_count
FROM exchange_rates GROUP BY 1, 2 HAVING count(*) > 1"""

# ---------------------------------------------------------------- audit
AUDIT_BAD_AMOUNTS_SQL = """
SELECT order_id, total_amount, usd_amount FROM fct_orders WHERE total_amount <= 0 OR usd_amount <= 0"""

AUDIT_USD_MISMATCH_SQL = """
SELECT order_id, total_amount, exchange_rate_used, usd_amount FROM fct_orders
WHERE abs(total_amount * exchange_rate_used - usd_amount) > 0.01"""

AUDIT_ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id FROM fct_orders o
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)"""

AUDIT_DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY customer_id HAVING count(*) > 1"""

AUDIT_DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*) AS n FROM fct_orders GROUP BY order_id HAVING count(*) > 1"""

FX_REVISION_AUDIT_SQL = _with(_RATES_CTE) + """
SELECT f.order_id, f.order_date, f.currency, f.exchange_rate_used AS stored_rate, r.rate AS current_rate
FROM fct_orders f LEFT JOIN valid_rates r ON r.rate_date = f.order_date AND r.currency_key = f.currency
WHERE f.currency <> 'USD' AND (r.rate IS NULL OR abs(f.exchange_rate_used - r.rate) > 1e-6 * abs(r.rate))"""

FACTS_NOT_IN_SNAPSHOT_SQL = _with(*_ALL) + """,
reasons AS (SELECT oid, min(rejection_reason) AS current_reason FROM classified WHERE oid IS NOT NULL GROUP BY oid)
SELECT DISTINCT f.order_id, r.current_reason FROM fct_orders f
LEFT JOIN reasons r ON r.oid = f.order_id
WHERE f.order_id NOT IN (SELECT order_id FROM clean_orders)"""

INCREMENTAL_EXTRACT_SQL = """
SELECT _src_seq, order_id, customer_id, order_date, total_amount, currency, status, ingested_at FROM raw_orders
WHERE ingested_at > coalesce((SELECT max(started_at) FROM etl_run_log WHERE status = 'success'), TIMESTAMPTZ '0001-01-01 00:00:00+00')"""

RATE_FRESHNESS_SQL = _with(*_ALL) + """,
needs AS (SELECT cur AS currency, max(day) AS latest_order_date FROM classified
          WHERE (rejection_reason IS NULL OR rejection_reason = 'missing_exchange_rate') AND cur <> 'USD' GROUP BY 1),
have AS (SELECT currency_key, max(rate_date) AS latest_rate_date FROM valid_rates GROUP BY 1)
SELECT n.currency, n.latest_order_date, h.latest_rate_date,
       CAST(n.latest_order_date - h.latest_rate_date AS BIGINT) AS days_behind
FROM needs n LEFT JOIN have h ON h.currency_key = n.currency"""


STREAM_ORDER_INTAKE_SQL = CLEAN_ORDERS_SQL

STREAM_REJECT_COUNTS_HOURLY_SQL = _with(*_ALL) + """
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS arrival_hour, rejection_reason, count(*) AS n
FROM classified WHERE rejection_reason IS NOT NULL GROUP BY 1, 2"""

STREAM_USD_REVENUE_DAILY_SQL = _with(*_ALL) + """
SELECT order_date, count(*) AS orders, CAST(round(sum(CAST(usd_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS usd_value
FROM clean_orders WHERE status = 'COMPLETED' GROUP BY 1"""

# ---------------------------------------------------------------- sources, guards and loads
EXTRACT_SNAPSHOT_SQL = """
SELECT 'raw_customers' AS relation, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'exchange_rates', count(*) FROM exchange_rates"""

REQUIRE_COLUMNS_SQL = """
SELECT r.relation, r.column_name FROM (VALUES
  ('raw_customers', 'customer_id'), ('raw_customers', 'full_name'), ('raw_customers', 'email'),
  ('raw_customers', 'phone'), ('raw_customers', 'signup_date'),
  ('raw_orders', 'order_id'), ('raw_orders', 'customer_id'), ('raw_orders', 'order_date'),
  ('raw_orders', 'total_amount'), ('raw_orders', 'currency'),
  ('exchange_rates', 'date'), ('exchange_rates', 'currency'), ('exchange_rates', 'rate_to_usd')
) AS r(relation, column_name)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = r.relation AND c.column_name = r.column_name)
ORDER BY 1, 2"""


def _null_counts(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}"
        for c in columns
    )


CONFORM_TO_SCHEMA_SQL = " UNION ALL ".join([
    _null_counts("dim_customers", ("customer_id",)),
    _null_counts("fct_orders", ("order_id", "customer_id", "order_date", "total_amount", "currency",
                                "exchange_rate_used", "usd_amount")),
    _null_counts("etl_quarantine", ("quarantine_id", "run_id", "record_type", "rejection_reason", "record_json",
                                    "created_at")),
    _null_counts("etl_run_log", ("run_id", "started_at", "status")),
])

_ORDERS_NO_KNOWN_CTE = _ORDERS_CTE.replace("      WHEN k.customer_id IS NULL THEN 'customer_not_found'\n", "")

LOAD_ORPHAN_GUARD_SQL = _with(_CUSTOMERS_CTE, _RATES_CTE, _ORDERS_NO_KNOWN_CTE) + """
SELECT DISTINCT customer_id FROM clean_orders
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)
  AND customer_id NOT IN (SELECT customer_id FROM clean_customers)"""

_UPSERTED_CTE = """
new_dim AS (
  SELECT customer_id, full_name, email, phone, signup_date FROM dim_customers
  WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
  UNION ALL SELECT customer_id, full_name, email, phone, signup_date FROM clean_customers
),
new_facts AS (
  SELECT order_id, customer_id, order_date, total_amount, currency, status, exchange_rate_used, usd_amount
  FROM fct_orders WHERE order_id NOT IN (SELECT order_id FROM clean_orders)
  UNION ALL SELECT * FROM clean_orders
)"""

UPSERT_CUSTOMERS_SQL = _with(*_ALL, _UPSERTED_CTE) + "\nSELECT * FROM new_dim"

UPSERT_ORDERS_SQL = _with(*_ALL, _UPSERTED_CTE) + "\nSELECT * FROM new_facts"


ATOMIC_LOAD_SQL = _with(*_ALL, _UPSERTED_CTE) + """
SELECT * FROM (
  SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM new_dim
  UNION ALL SELECT 'etl_quarantine', (SELECT count(*) FROM etl_quarantine)
                                     + (SELECT count(*) FROM classified WHERE rejection_reason IS NOT NULL)
  UNION ALL SELECT 'etl_run_log', (SELECT count(*) + 1 FROM etl_run_log)
  UNION ALL SELECT 'fct_orders', count(*) FROM new_facts
) ORDER BY table_name"""


def _change_counts(batch: str, target: str, key: str, columns: tuple[str, ...]) -> str:
    same = " AND ".join(f"t.{c} IS NOT DISTINCT FROM b.{c}" for c in columns)
    return f"""
per_key AS (
  SELECT coalesce(t.{key}, b.{key}) AS k,
         bool_or(t.{key} IS NOT NULL) AS stored, bool_or(b.{key} IS NOT NULL) AS in_batch,
         bool_or(t.{key} IS NOT NULL AND b.{key} IS NOT NULL AND NOT ({same})) AS differs
  FROM {target} t FULL OUTER JOIN {batch} b ON t.{key} = b.{key}
  GROUP BY 1
),
kinds AS (
  SELECT CASE WHEN NOT stored THEN 'insert' WHEN NOT in_batch THEN 'keep'
              WHEN differs THEN 'update' ELSE 'unchanged' END AS change_kind FROM per_key
)
SELECT v.change_kind, count(k.change_kind) AS n
FROM (VALUES ('insert', 1), ('update', 2), ('unchanged', 3), ('keep', 4)) AS v(change_kind, pos)
LEFT JOIN kinds k ON k.change_kind = v.change_kind
GROUP BY v.change_kind, v.pos ORDER BY v.pos"""


UPSERT_CUSTOMER_CHANGES_SQL = _with(_CUSTOMERS_CTE, _change_counts(
    "clean_customers", "dim_customers", "customer_id", ("full_name", "email", "phone", "signup_date")))

UPSERT_ORDER_CHANGES_SQL = _with(*_ALL, _change_counts(
    "clean_orders", "fct_orders", "order_id",
    ("customer_id", "order_date", "total_amount", "currency", "status", "exchange_rate_used", "usd_amount")))

# ---------------------------------------------------------------- summaries
PROFILE_SOURCES_SQL = f"""
SELECT 'duplicate_customers' AS check_name, (SELECT count(*) FROM ({PROFILE_DUPLICATE_CUSTOMERS_SQL})) AS findings
UNION ALL SELECT 'customer_gaps', (SELECT count(*) FROM ({PROFILE_CUSTOMER_GAPS_SQL}))
UNION ALL SELECT 'bad_amounts', (SELECT count(*) FROM ({PROFILE_BAD_AMOUNTS_SQL}))
UNION ALL SELECT 'order_gaps', (SELECT count(*) FROM ({PROFILE_ORDER_GAPS_SQL}))
UNION ALL SELECT 'orphan_orders', (SELECT count(*) FROM ({PROFILE_ORPHAN_ORDERS_SQL}))
UNION ALL SELECT 'duplicate_rates', (SELECT count(*) FROM ({PROFILE_DUPLICATE_RATES_SQL}))
UNION ALL SELECT 'bad_rates', (SELECT count(*) FROM ({PROFILE_BAD_RATES_SQL}))"""

AUDIT_SUMMARY_SQL = f"""
SELECT 'orphan_orders' AS check_name, (SELECT count(*) FROM ({AUDIT_ORPHAN_ORDERS_SQL})) AS findings
UNION ALL SELECT 'duplicate_customer_ids', (SELECT count(*) FROM ({AUDIT_DUPLICATE_CUSTOMERS_SQL}))
UNION ALL SELECT 'duplicate_order_ids', (SELECT count(*) FROM ({AUDIT_DUPLICATE_ORDERS_SQL}))
UNION ALL SELECT 'invalid_order_amounts', (SELECT count(*) FROM ({AUDIT_BAD_AMOUNTS_SQL}))
UNION ALL SELECT 'invalid_usd_calculations', (SELECT count(*) FROM ({AUDIT_USD_MISMATCH_SQL}))
UNION ALL SELECT 'quarantine_counts_by_run', (SELECT count(*) FROM ({QUARANTINE_BY_RUN_SQL}))"""


def _column_profile(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_strip(c)} = '') AS blank_count, "
        f"count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    )


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join([
    _column_profile("raw_customers", ("customer_id", "full_name", "email", "phone", "signup_date")),
    _column_profile("raw_orders", ("order_id", "customer_id", "order_date", "total_amount", "currency", "status")),
    _column_profile("exchange_rates", ("date", "currency", "rate_to_usd")),
])

HEAVY_CUSTOMERS_SQL = _with(_PARSED_ORDERS) + """
SELECT cid AS customer_id, count(*) / (SELECT count(*) FROM raw_orders) AS share
FROM ro_p WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_orders)"""

WAREHOUSE_REPAIR_SQL = """
WITH f AS (SELECT DISTINCT * REPLACE (round_even(total_amount * exchange_rate_used * 100, 0) / 100 AS usd_amount) FROM fct_orders)
SELECT * FROM f
WHERE order_id NOT IN (SELECT order_id FROM f GROUP BY order_id HAVING count(*) > 1)
  AND customer_id IN (SELECT customer_id FROM dim_customers) AND isfinite(total_amount) AND total_amount > 0"""

RESTATE_FACT_USD_SQL = _with(_RATES_CTE) + """,
f AS (SELECT f.* REPLACE (CASE WHEN f.currency = 'USD' THEN 1.0 ELSE coalesce(r.rate, f.exchange_rate_used) END AS exchange_rate_used)
      FROM fct_orders f LEFT JOIN valid_rates r ON r.rate_date = f.order_date AND r.currency_key = f.currency)
SELECT * REPLACE (round_even(total_amount * exchange_rate_used * 100, 0) / 100 AS usd_amount) FROM f"""

_HISTORY_CTE = f""",
days AS (
  SELECT cid, {_day_of('signup_us')} AS day, full_name, coalesce(nullif(lower({_strip('email')}), ''), 'unknown@domain.com') AS email,
         nullif(regexp_replace(phone, '[^\\p{{Nd}}]', '', 'g'), '') AS phone
  FROM rc_kept QUALIFY row_number() OVER (PARTITION BY cid, {_day_of('signup_us')} ORDER BY signup_us DESC, _src_seq DESC) = 1
),
steps AS (
  SELECT *, row_number() OVER w = 1 OR full_name IS DISTINCT FROM lag(full_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
            OR phone IS DISTINCT FROM lag(phone) OVER w AS is_new
  FROM days WINDOW w AS (PARTITION BY cid ORDER BY day)
),
history AS (
  SELECT cid AS customer_id, day AS valid_from, lead(day) OVER (PARTITION BY cid ORDER BY day) AS valid_to, full_name, email, phone
  FROM steps WHERE is_new
)"""

CUSTOMER_HISTORY_SQL = _with(_CUSTOMERS_CTE) + _HISTORY_CTE + "\nSELECT * FROM history"

ORDER_CUSTOMER_VERSIONS_SQL = _with(_CUSTOMERS_CTE) + _HISTORY_CTE + """,
firsts AS (SELECT customer_id, min(valid_from) AS first_day FROM history GROUP BY customer_id)
SELECT f.order_id, f.customer_id, f.order_date, h.valid_from, h.full_name, h.email, h.phone,
       CASE WHEN h.valid_from IS NOT NULL THEN h.valid_to IS NULL END AS is_current
FROM fct_orders f LEFT JOIN firsts USING (customer_id)
LEFT JOIN history h ON h.customer_id = f.customer_id AND h.valid_from <= greatest(f.order_date, first_day)
  AND (h.valid_to IS NULL OR h.valid_to > greatest(f.order_date, first_day))"""

RESENT_UNDER_NEW_ID_SQL = _with(*_ALL) + """,
arrived AS (SELECT o.*, r.ingested_at, r._src_seq FROM clean_orders o JOIN classified c ON c.oid = o.order_id AND c.rejection_reason IS NULL
            JOIN raw_orders r ON r._src_seq = c._src_seq),
pairs AS (SELECT *, lag(order_id) OVER w AS earlier_id, lag(ingested_at) OVER w AS earlier_at, lag(order_date) OVER w AS earlier_date
          FROM arrived WINDOW w AS (PARTITION BY customer_id, currency, total_amount ORDER BY ingested_at, _src_seq))
SELECT order_id, earlier_id, customer_id, usd_amount, ingested_at, earlier_at, order_date = earlier_date
FROM pairs WHERE epoch_us(ingested_at) - epoch_us(earlier_at) <= 72 * 3600000000"""
