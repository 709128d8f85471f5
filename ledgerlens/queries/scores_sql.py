"""DuckDB SQL equivalents of the queries in ``scores``."""

from ledgerlens.queries.common_sql import EVALUABLE_SCORES, ROW_DATE, count_where

_FRAUD = count_where("is_fraud = 1")
_NORMAL = count_where("is_fraud = 0")
_VALID_SCORES = "(SELECT * FROM score_log WHERE score BETWEEN 0 AND 1 AND transaction_id IS NOT NULL)"
_LATEST_SCORES = f"""(
    SELECT * FROM {_VALID_SCORES}
    QUALIFY row_number() OVER (PARTITION BY model_name, transaction_id ORDER BY scored_at DESC, score_id DESC) = 1
)"""


def _with_placements(scores: str, group_keys: str) -> str:
    """Build SQL that adds ``placement``: the fraction of the opposite class scoring lower, counting ties as half."""

    def build_midrank(partition_keys: str) -> str:
        return f"""(rank() OVER (PARTITION BY {partition_keys} ORDER BY score)
                    + count(*) OVER (PARTITION BY {partition_keys}, score) / 2)"""

    return f"""(
    SELECT *, ({build_midrank(group_keys)} - {build_midrank(f"{group_keys}, is_fraud")})
              / nullif(count(*) OVER (PARTITION BY {group_keys}) - count(*) OVER (PARTITION BY {group_keys}, is_fraud), 0)
           AS placement
    FROM {scores}
)"""


_AUC = f"{_FRAUD} AS fraud, {_NORMAL} AS normal, avg(placement) FILTER (WHERE is_fraud = 1) AS auc"

EXACT_AUC = f"SELECT model_name, {_AUC} FROM {_with_placements(EVALUABLE_SCORES, 'model_name')} GROUP BY 1"

AUC_INTERVAL = f"""
SELECT model_name, fraud, normal, auc, CASE WHEN auc - margin < 0 THEN 0 ELSE auc - margin END AS low,
       CASE WHEN auc + margin > 1 THEN 1 ELSE auc + margin END AS high
FROM (SELECT model_name, {_AUC},
             1.96 * sqrt(var_samp(placement) FILTER (WHERE is_fraud = 1) / {_FRAUD}
                         + var_samp(placement) FILTER (WHERE is_fraud = 0) / {_NORMAL}) AS margin
      FROM {_with_placements(EVALUABLE_SCORES, "model_name")} GROUP BY 1)
"""

_CUMULATIVE_COUNTS = f"""(
    SELECT *, count(*) OVER at_or_above AS flagged, CAST(sum(is_fraud) OVER at_or_above AS BIGINT) AS detected,
           CAST(sum(is_fraud) OVER (PARTITION BY model_name) AS BIGINT) AS frauds
    FROM {EVALUABLE_SCORES} WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
)"""

AVERAGE_PRECISION = f"""
SELECT model_name, count(*) AS total, {_FRAUD} AS fraud,
       avg(detected / flagged) FILTER (WHERE is_fraud = 1) AS average_precision
FROM {_CUMULATIVE_COUNTS} GROUP BY 1
"""

THRESHOLD_FOR_RECALL = f"""
SELECT model_name, frauds AS fraud, score AS threshold, flagged, detected, detected / frauds AS detection_rate,
       detected / flagged AS alert_precision
FROM {_CUMULATIVE_COUNTS} WHERE frauds > 0 AND 100 * detected >= 94 * frauds
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY score DESC) = 1
"""

CONFUSION = f"""
SELECT *, true_positives / nullif(true_positives + false_negatives, 0) AS detection_rate,
       true_positives / nullif(true_positives + false_positives, 0) AS alert_precision
FROM (SELECT model_name, {count_where("is_fraud = 1 AND score > 0.5")} AS true_positives,
             {count_where("is_fraud = 0 AND score > 0.5")} AS false_positives,
             {count_where("is_fraud = 1 AND score <= 0.5")} AS false_negatives,
             {count_where("is_fraud = 0 AND score <= 0.5")} AS true_negatives
      FROM {EVALUABLE_SCORES} GROUP BY 1)
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_pct, true_positives, false_positives, true_positives / nullif(fraud, 0) AS detection_rate,
       false_positives / nullif(normal, 0) AS false_alarm_rate,
       true_positives / nullif(true_positives + false_positives, 0) AS alert_precision
FROM (SELECT model_name, CAST(pct AS INT) AS threshold_pct, {_FRAUD} AS fraud, {_NORMAL} AS normal,
             {count_where("is_fraud = 1 AND score > CAST(pct AS DOUBLE) / 100")} AS true_positives,
             {count_where("is_fraud = 0 AND score > CAST(pct AS DOUBLE) / 100")} AS false_positives
      FROM (SELECT *, unnest(range(101)) AS pct FROM {EVALUABLE_SCORES}) GROUP BY 1, 2)
"""

CALIBRATION = f"""
SELECT model_name, CAST(least(floor(10 * score), 9) AS INT) AS score_band, count(*) AS total, {_FRAUD} AS fraud,
       avg(score) AS mean_score, avg(is_fraud) AS fraud_share,
       avg((score - is_fraud) * (score - is_fraud)) AS brier_score
FROM {EVALUABLE_SCORES} GROUP BY 1, 2
"""

QUALITY_BY_CHANNEL = f"""
WITH with_channel AS (
    SELECT s.*, channel FROM {EVALUABLE_SCORES} s
    LEFT JOIN (SELECT transaction_id, min(channel) AS channel FROM bank_transactions GROUP BY 1) t
    ON t.transaction_id = s.transaction_id
)
SELECT model_name, channel, {_AUC},
       {count_where("is_fraud = 1 AND score > 0.5")} / nullif({_FRAUD}, 0) AS detection_rate
FROM {_with_placements("with_channel", "model_name, channel")} GROUP BY 1, 2
"""

REVIEW_QUEUE = f"""
SELECT model_name, score_date,
       CAST(row_number() OVER (PARTITION BY model_name, score_date ORDER BY score DESC, transaction_id) AS INT)
       AS queue_rank, transaction_id, customer_id, score_id, score
FROM (SELECT *, CAST(scored_at AS DATE) AS score_date FROM {_VALID_SCORES}
      QUALIFY row_number() OVER (PARTITION BY model_name, score_date, transaction_id
                                 ORDER BY score DESC, score_id DESC) = 1)
QUALIFY queue_rank <= 20
"""

DISAGREEMENT = f"""
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared,
       {count_where("a.score > 0.5 AND b.score > 0.5")} AS both_flag,
       {count_where("a.score > 0.5 AND b.score <= 0.5")} AS only_a,
       {count_where("a.score <= 0.5 AND b.score > 0.5")} AS only_b,
       {count_where("a.score <= 0.5 AND b.score <= 0.5")} AS neither, avg(abs(a.score - b.score)) AS mean_score_gap
FROM {_LATEST_SCORES} a JOIN {_LATEST_SCORES} b ON a.transaction_id = b.transaction_id AND a.model_name < b.model_name
GROUP BY 1, 2
"""

COVERAGE = f"""
WITH expected AS (
    SELECT transaction_id, day, unnest((SELECT list(DISTINCT model_name) FROM score_log)) AS model_name
    FROM (SELECT transaction_id, min({ROW_DATE}) AS day
          FROM bank_transactions WHERE transaction_id IS NOT NULL GROUP BY 1)
)
SELECT e.model_name, day AS transaction_date, count(*) AS transactions, count(s.transaction_id) AS scored,
       count(*) - count(s.transaction_id) AS unscored, 100 * count(s.transaction_id) / count(*) AS coverage_pct
FROM expected e LEFT JOIN {_LATEST_SCORES} s ON s.model_name = e.model_name AND s.transaction_id = e.transaction_id
GROUP BY 1, 2
"""

CURRENT_PREDICTIONS = f"""
SELECT model_name, transaction_id, customer_id, CAST(is_fraud AS DOUBLE) AS label,
       CAST(score > 0.5 AS DOUBLE) AS prediction, [1 - score, score] AS probability
FROM {_LATEST_SCORES}
"""

_LATEST_EVALUABLE = f"""(
    SELECT * FROM {_VALID_SCORES} WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY model_name, transaction_id ORDER BY scored_at DESC, score_id DESC) = 1
)"""

VALUE_DETECTED = f"""
SELECT *, detected_amount / nullif(fraud_amount, 0) AS value_detection_rate
FROM (SELECT model_name, {_FRAUD} AS fraud, {count_where("is_fraud = 1 AND score > 0.5")} AS detected,
             count(worth) FILTER (WHERE is_fraud = 1) AS valued,
             coalesce(sum(worth) FILTER (WHERE is_fraud = 1), 0) AS fraud_amount,
             coalesce(sum(worth) FILTER (WHERE is_fraud = 1 AND score > 0.5), 0) AS detected_amount
      FROM {_LATEST_EVALUABLE}
      LEFT JOIN (SELECT transaction_id, max(abs(transaction_amount)) AS worth FROM bank_transactions
                 WHERE isfinite(transaction_amount) GROUP BY 1) USING (transaction_id)
      GROUP BY 1)
"""
