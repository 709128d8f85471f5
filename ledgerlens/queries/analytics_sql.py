"""DuckDB reference SQL for the queries in ``analytics``."""

from itertools import product

from ledgerlens.queries.common_sql import (
    FRAUD_RATE,
    FRAUD_SUM,
    LATEST_DELIVERIES,
    ROW_DATE,
    ROW_TIMESTAMP,
    count_where,
    present,
    union_all,
)
from ledgerlens.schema import TRANSACTION_SCHEMA

_FRAUD_METRICS = (
    f"count(*) AS total, {FRAUD_SUM} AS fraud, {FRAUD_RATE} AS fraud_rate_pct"
)
_FRAUD_METRICS_WITH_NORMAL = f"count(*) AS total, {FRAUD_SUM} AS fraud, count(*) - {FRAUD_SUM} AS normal, {FRAUD_RATE} AS fraud_rate_pct"
_HOUR_BAND = """CASE WHEN transaction_hour BETWEEN 0 AND 5 THEN 'night'
    WHEN transaction_hour BETWEEN 6 AND 22 THEN 'day' WHEN transaction_hour = 23 THEN 'late' END"""
_DATED_TRANSACTIONS = f"(SELECT *, {ROW_DATE} AS day FROM bank_transactions)"

FRAUD_RATE_BY_CHANNEL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC NULLS LAST, channel NULLS LAST) AS INT) AS risk_rank
FROM (SELECT channel, count(*) AS total, {FRAUD_RATE} AS fraud_rate_pct FROM bank_transactions GROUP BY channel)
"""

FRAUD_SUMMARY = f"SELECT {_FRAUD_METRICS_WITH_NORMAL} FROM bank_transactions"

FRAUD_RATE_BY_HOUR_BAND = f"""
SELECT {_HOUR_BAND} AS hour_band, count(*) AS total, {FRAUD_SUM} AS fraud, count(is_fraud) AS labelled,
       {FRAUD_RATE} AS fraud_rate_pct
FROM bank_transactions GROUP BY 1
"""

FRAUD_ANALYSIS_REPORT = f"""
SELECT 'overall' AS section, CAST(NULL AS VARCHAR) AS bucket, {_FRAUD_METRICS_WITH_NORMAL} FROM bank_transactions
UNION ALL SELECT 'channel', channel, {_FRAUD_METRICS_WITH_NORMAL} FROM bank_transactions GROUP BY 2
UNION ALL SELECT 'hour_band', {_HOUR_BAND}, {_FRAUD_METRICS_WITH_NORMAL} FROM bank_transactions GROUP BY 2
"""

RISKIEST_SEGMENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, channel NULLS LAST, merchant_category NULLS LAST,
                               state NULLS LAST) AS INT) AS risk_rank, *
FROM (SELECT channel, merchant_category, state, count(*) AS total, count(is_fraud) AS labelled, {FRAUD_SUM} AS fraud,
             {FRAUD_RATE} AS fraud_rate_pct
      FROM bank_transactions GROUP BY 1, 2, 3 HAVING count(is_fraud) >= 20)
QUALIFY risk_rank <= 20
"""


def _subtotal(kept: tuple[bool, ...]) -> str:
    dimensions = dict(zip(("channel", "account_type", "kyc_status"), kept, strict=True))
    columns = ", ".join(
        name if grouped else f"CAST(NULL AS VARCHAR) AS {name}"
        for name, grouped in dimensions.items()
    )
    grouped_by = ",".join(name for name, grouped in dimensions.items() if grouped)
    return f"SELECT '{grouped_by}' AS grouped_by, {columns}, {_FRAUD_METRICS} FROM bank_transactions GROUP BY 2, 3, 4"


FRAUD_RATE_CUBE = union_all(map(_subtotal, product((True, False), repeat=3)))

FRAUD_RATE_WEEKDAY_HOUR = f"""
SELECT CAST(n // 24 + 1 AS INT) AS day_of_week, CAST(n % 24 AS INT) AS transaction_hour, count(day) AS total,
       {FRAUD_SUM} AS fraud, {FRAUD_RATE} AS fraud_rate_pct
FROM range(168) week(n) LEFT JOIN {_DATED_TRANSACTIONS} t ON dayofweek(day) = n // 24 AND t.transaction_hour = n % 24
GROUP BY n
"""

DAILY_FRAUD_TREND = f"""
WITH days AS (
    SELECT channel, day, {_FRAUD_METRICS}, count(is_fraud) AS labelled FROM {_DATED_TRANSACTIONS} WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT d.channel, d.day AS transaction_date, d.total, d.fraud, d.fraud_rate_pct,
       100.0 * sum(b.fraud) / nullif(sum(b.labelled), 0) AS baseline_rate_pct
FROM days d LEFT JOIN days b ON b.channel IS NOT DISTINCT FROM d.channel AND d.day - b.day BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4, 5
"""

FRAUD_RATE_BY_DECILE = union_all(
    f"""
SELECT '{name}' AS feature, decile, min(v) AS low, max(v) AS high, {_FRAUD_METRICS}
FROM (SELECT *, CASE WHEN v IS NOT NULL THEN
                CAST(1 + 10 * (rank() OVER (ORDER BY v NULLS LAST) - 1) // count(v) OVER () AS INT) END AS decile
      FROM (SELECT {present(name)} AS v, is_fraud FROM bank_transactions))
GROUP BY decile""" for name in ("transaction_amount", "account_balance", "credit_score")
)

CUSTOMER_FRAUD_PROFILE = f"""
WITH main AS (
    SELECT customer_id, channel FROM bank_transactions WHERE channel IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
)
SELECT t.customer_id, count(*) AS total, {count_where("is_fraud = 1")} AS fraud,
       {count_where("transaction_hour <= 5 OR transaction_hour >= 23")} AS off_peak,
       coalesce(sum(abs({present("transaction_amount")})) FILTER (WHERE is_fraud = 1), 0) AS fraud_amount,
       min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS active_days,
       min(main.channel) AS main_channel
FROM {_DATED_TRANSACTIONS} t LEFT JOIN main ON main.customer_id = t.customer_id
WHERE t.customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_VELOCITY = f"""
SELECT transaction_id, customer_id, moment, count(*) OVER last_day AS count_24h,
       max(amount) OVER last_day AS max_amount_24h, second - max(second) OVER ever AS seconds_since_previous
FROM (SELECT *, CAST(epoch(moment) AS BIGINT) AS second
      FROM (SELECT transaction_id, customer_id, {ROW_TIMESTAMP} AS moment, {present("transaction_amount")} AS amount
            FROM bank_transactions)
      WHERE customer_id IS NOT NULL AND moment IS NOT NULL)
WINDOW last_day AS (PARTITION BY customer_id ORDER BY second RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
       ever AS (PARTITION BY customer_id ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

MERGED_TRANSACTIONS = f"""
SELECT {", ".join(TRANSACTION_SCHEMA)}, delivery_id FROM {LATEST_DELIVERIES}
UNION ALL
SELECT *, NULL FROM bank_transactions t
WHERE NOT EXISTS (SELECT 1 FROM transaction_feed f WHERE f.transaction_id = t.transaction_id)
"""

CURRENT_CHANNEL_RATES = f"""
SELECT day AS transaction_date, channel, {_FRAUD_METRICS}
FROM (SELECT {ROW_DATE} AS day, channel, is_fraud FROM ({MERGED_TRANSACTIONS})) GROUP BY 1, 2
"""
