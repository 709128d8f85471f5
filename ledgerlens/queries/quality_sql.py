"""DuckDB SQL equivalents of the queries in ``quality``."""

from ledgerlens.queries.common_sql import (
    ROW_DATE,
    count_where,
    present,
    rule_results,
    union_all,
)
from ledgerlens.schema import TRANSACTION_SCHEMA

_AMOUNT = present("transaction_amount")

RULE_SUITE = f"""
SELECT rule_id,
       CASE rule_id WHEN 'R001' THEN 'transaction_amount is present'
                    WHEN 'R002' THEN 'transaction_id is present and unique'
                    WHEN 'R003' THEN 'transaction_amount is at least -10,000,000 and at most 10,000,000'
                    WHEN 'R004' THEN 'credit_score is at least 0 and at most 850'
                    WHEN 'R005' THEN 'channel is one of: online, offline, mobile, atm, phone'
                    WHEN 'R006' THEN 'transaction_hour is at least 0 and at most 23' END AS description,
       passed, failed, missing, CAST(sum(CAST(passed AS INT)) OVER () AS INT) AS rules_passed
FROM {rule_results("bank_transactions")}
"""

DAILY_RULE_RESULTS = f"""
WITH dated AS (SELECT *, {ROW_DATE} AS day FROM bank_transactions)
SELECT day AS transaction_date, rule_id, total, failed, missing, passed FROM {rule_results("dated", "day")}
"""

# Unpivot the table to one row per cell, with the column name and its text or numeric value.
_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, {data_type == "string"} AS is_text,
               {name if data_type == "string" else "CAST(NULL AS VARCHAR)"} AS text,
               {"CAST(NULL AS DOUBLE)" if data_type == "string" else present(name)} AS number
        FROM bank_transactions""" for name, data_type in TRANSACTION_SCHEMA.items()
)
_COLUMNS = union_all(
    f"SELECT '{name}' AS column_name, {data_type == 'string'} AS is_text"
    for name, data_type in TRANSACTION_SCHEMA.items()
)
_MISSING = "count(v.column_name) - count(text) - count(number)"
_DISTINCT = "count(DISTINCT text) + count(DISTINCT number)"

CATALOG_RULE_RESULTS = f"""
WITH rules AS (
    SELECT r.*, coalesce(c.column_name IS NOT NULL AND (kind IN ('not_null', 'unique')
                OR (kind = 'in_range' AND NOT is_text) OR (kind = 'one_of' AND is_text)), false) AS runnable
    FROM quality_rules r LEFT JOIN ({_COLUMNS}) c ON c.column_name = r.column_name
),
counted AS (
    SELECT rule_id, runnable, {_MISSING} AS missing,
           CASE kind WHEN 'not_null' THEN {_MISSING}
                     WHEN 'unique' THEN count(v.column_name) - ({_DISTINCT})
                     WHEN 'in_range' THEN {count_where(f"number < {present('low')} OR number > {present('high')}")}
                     ELSE {count_where("text IS NOT NULL AND NOT coalesce(list_contains(allowed, text), false)")}
           END AS failed
    FROM rules r LEFT JOIN ({_VALUES}) v ON v.column_name = r.column_name GROUP BY rule_id, runnable, kind
)
SELECT rule_id, runnable, CASE WHEN runnable THEN missing END AS missing, CASE WHEN runnable THEN failed END AS failed,
       CASE WHEN runnable THEN failed = 0 AND missing = 0 END AS passed
FROM counted
"""

QUARANTINED_ROWS = f"""
SELECT * FROM (
    SELECT transaction_id, customer_id, transaction_amount, credit_score, channel, transaction_hour,
           list_filter([
               CASE WHEN {_AMOUNT} IS NULL THEN 'R001' END,
               CASE WHEN transaction_id IS NULL OR copies > 1 THEN 'R002' END,
               CASE WHEN abs({_AMOUNT}) <= 10000000 THEN NULL ELSE 'R003' END,
               CASE WHEN credit_score BETWEEN 0 AND 850 THEN NULL ELSE 'R004' END,
               CASE WHEN channel IN ('online', 'offline', 'mobile', 'atm', 'phone') THEN NULL ELSE 'R005' END,
               CASE WHEN transaction_hour BETWEEN 0 AND 23 THEN NULL ELSE 'R006' END
           ], lambda rule_id: rule_id IS NOT NULL) AS failed_rules
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM bank_transactions)
) WHERE len(failed_rules) > 0
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) + max(CAST({name} IS NULL AS INT)) > 1 THEN '{name}' END"
    for name in TRANSACTION_SCHEMA
)

DUPLICATE_IDS = f"""
SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions,
       list_filter([{_DIFFERING_COLUMNS}], lambda name: name IS NOT NULL) AS differing_columns
FROM (SELECT *, count(*) AS copies FROM bank_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL) versions
GROUP BY transaction_id HAVING sum(versions.copies) > 1
"""

COLUMN_PROFILE = f"""
SELECT c.column_name, count(v.column_name) AS total, {_MISSING} AS missing, {_DISTINCT} AS distinct_values,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       CAST(max(length(text)) AS INT) AS max_length
FROM ({_COLUMNS}) c LEFT JOIN ({_VALUES}) v ON v.column_name = c.column_name GROUP BY 1
"""
