"""DuckDB SQL for the expected output of the ``streams`` queries once all input has been processed."""

from ledgerlens.queries.common_sql import (
    DECIDED_REQUESTS,
    EVALUABLE_SCORES,
    LATEST_DELIVERIES,
    ROW_TIMESTAMP,
    count_where,
    rule_results,
    runs,
)

_FEED_WITH_EVENT_TIME = f"""(
    SELECT *, received_at > moment + INTERVAL 24 HOUR AS is_late
    FROM (SELECT *, {ROW_TIMESTAMP} AS moment FROM transaction_feed) WHERE moment IS NOT NULL
)"""

HOURLY_CHANNEL_RATES = f"""
SELECT date_trunc('hour', moment) AS hour_start, channel, {count_where("NOT is_late")} AS total,
       CAST(coalesce(sum(is_fraud) FILTER (WHERE NOT is_late), 0) AS BIGINT) AS fraud,
       100 * avg(is_fraud) FILTER (WHERE NOT is_late) AS fraud_rate_pct, {count_where("is_late")} AS late
FROM {_FEED_WITH_EVENT_TIME} GROUP BY 1, 2
"""

HOURLY_RULE_RESULTS = f"""
WITH hourly AS (SELECT *, date_trunc('hour', received_at) AS hour_start FROM transaction_feed)
SELECT hour_start, rule_id, total, failed, passed FROM {rule_results("hourly", "hour_start")}
"""

WEEKLY_DETECTION_RATES = f"""
SELECT *, detected / nullif(fraud, 0) AS detection_rate, detected / nullif(flagged, 0) AS alert_precision
FROM (SELECT model_name, CAST(scored_at AS DATE) - CAST(days_back AS INT) AS window_start, count(*) AS total,
             {count_where("is_fraud = 1")} AS fraud, {count_where("score > 0.5")} AS flagged,
             {count_where("is_fraud = 1 AND score > 0.5")} AS detected
      FROM (SELECT *, unnest(range(7)) AS days_back FROM {EVALUABLE_SCORES}) GROUP BY 1, 2)
"""

CURRENT_VERSIONS = f"""
SELECT transaction_id, delivery_id, received_at, customer_id, transaction_amount, transaction_status, channel, is_fraud,
       deliveries, first_received_at
FROM {LATEST_DELIVERIES} newest
JOIN (SELECT transaction_id, count(*) AS deliveries, min(received_at) AS first_received_at
      FROM transaction_feed GROUP BY 1) seen USING (transaction_id)
"""

CUSTOMER_BURSTS = f"""
WITH usable AS (SELECT * FROM {_FEED_WITH_EVENT_TIME} WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND NOT is_late)
SELECT customer_id, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT transaction_id) AS transactions
FROM {runs("usable", "customer_id", "moment", 300)} GROUP BY customer_id, run HAVING count(DISTINCT transaction_id) >= 3
"""

DAILY_REQUEST_COUNTS = f"""
SELECT user_id, CAST(requested_at AS DATE) AS request_date, count(*) AS requests,
       {count_where("NOT allowed")} AS denied,
       {count_where("allowed AND operation = 'decrypt'")} AS decrypts,
       {count_where("allowed AND operation = 'export'")} AS exports
FROM {DECIDED_REQUESTS} GROUP BY 1, 2
"""

SCORE_OUTCOMES = """
WITH deciding AS (
    SELECT transaction_id, delivery_id, is_fraud AS delivered FROM transaction_feed WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT score_id, model_name, transaction_id, score, delivery_id,
       coalesce(delivered, CASE WHEN is_fraud IN (0, 1) THEN is_fraud END) AS label,
       CASE WHEN label IS NULL THEN 'open'
            WHEN score > 0.5 THEN if(label = 1, 'detected', 'false_alarm')
            ELSE if(label = 1, 'missed', 'cleared') END AS outcome
FROM score_log LEFT JOIN deciding USING (transaction_id)
WHERE score BETWEEN 0 AND 1
"""
