"""DuckDB SQL equivalents of the queries in ``features``."""

from ledgerlens.functions.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from ledgerlens.queries.common_sql import (
    FRAUD_RATE,
    FRAUD_SUM,
    IS_TEST_ROW,
    count_where,
    present,
    union_all,
    with_category_indexes,
    with_features,
)

_LABELLED = f"labelled AS (SELECT * FROM {with_features('bank_transactions')} WHERE is_fraud IN (0, 1))"

TRANSACTION_FEATURES = f"""
SELECT transaction_id, customer_id, day AS transaction_date, day_of_week, month, amount_balance_ratio, log_amount,
       is_off_peak, label
FROM {with_features("bank_transactions")}
"""

LABEL_CORRELATIONS = f"WITH {_LABELLED} " + union_all(
    f"""SELECT '{name}' AS feature, count(*) AS rows_used, avg(v) FILTER (WHERE label = 1) AS mean_fraud,
               avg(v) FILTER (WHERE label = 0) AS mean_normal,
               CASE WHEN min(v) < max(v) AND min(label) < max(label) THEN corr(v, label) END AS correlation
        FROM (SELECT {present(name)} AS v, label FROM labelled) WHERE v IS NOT NULL"""
    for name in NUMERIC_FEATURES
)


def _psi(name: str) -> str:
    bin_expr = name
    if name not in CATEGORICAL_FEATURES:
        bin_edges = f"""(SELECT list(v) FROM (
            SELECT v, row_number() OVER (ORDER BY v) AS position, count(*) OVER () AS n
            FROM (SELECT {present(name)} AS v FROM bank_transactions) WHERE v IS NOT NULL
        ) JOIN range(1, 10) tenths(i) ON position = (i * n + 9) // 10)"""
        bin_index = f"coalesce(len(list_filter(cuts, lambda cut: cut < {name})), 0)"
        bin_expr = f"CASE WHEN {present(name)} IS NOT NULL THEN {bin_index} END"
    else:
        bin_edges = "NULL"
    return f"""
SELECT '{name}' AS feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS psi
FROM (SELECT CASE WHEN p < 0.0001 THEN 0.0001 ELSE p END AS p, CASE WHEN q < 0.0001 THEN 0.0001 ELSE q END AS q
      FROM (SELECT {count_where("NOT recent")} / nullif((SELECT count(*) FROM bank_transactions), 0) AS p,
                   {count_where("recent")} / nullif((SELECT count(*) FROM transaction_feed), 0) AS q
            FROM (SELECT *, {bin_edges} AS cuts FROM (SELECT {name}, false AS recent FROM bank_transactions
                                                 UNION ALL SELECT {name}, true FROM transaction_feed))
            GROUP BY {bin_expr}))"""


POPULATION_STABILITY = union_all(
    map(
        _psi,
        (
            *CATEGORICAL_FEATURES,
            "transaction_amount",
            "account_balance",
            "credit_score",
        ),
    )
)

SPLIT_ASSIGNMENTS = f"""
SELECT transaction_id, customer_id, is_fraud, CASE WHEN {IS_TEST_ROW} THEN 'test' ELSE 'train' END AS split
FROM bank_transactions
"""

SPLIT_SIZES = f"""
SELECT split, count(*) AS total, {FRAUD_SUM} AS fraud, count(is_fraud) AS labelled, {FRAUD_RATE} AS fraud_rate_pct
FROM ({SPLIT_ASSIGNMENTS}) GROUP BY 1
"""

CATEGORY_INDEXES = f"""
WITH both_tables AS (
    SELECT {", ".join(CATEGORICAL_FEATURES)}, false AS recent FROM bank_transactions
    UNION ALL SELECT {", ".join(CATEGORICAL_FEATURES)}, true FROM transaction_feed
),
indexed AS {with_category_indexes("both_tables", "bank_transactions")}
""" + union_all(
    f"""SELECT '{name}' AS feature, {name} AS value, CAST({name}_idx AS INT) AS category_index,
               {count_where("NOT recent")} AS history_rows, {count_where("recent")} AS feed_rows
        FROM indexed GROUP BY 2, 3"""
    for name in CATEGORICAL_FEATURES
)

_RAW_SLOTS = [
    f"coalesce(CAST({name} AS DOUBLE), CAST('NaN' AS DOUBLE))"
    for name in NUMERIC_FEATURES
] + [f"CAST({name}_idx AS DOUBLE)" for name in CATEGORICAL_FEATURES]

RAW_FEATURE_VECTORS = f"""
SELECT delivery_id, [{", ".join(_RAW_SLOTS)}] AS features_raw
FROM {with_category_indexes(with_features("transaction_feed"), "bank_transactions")}
"""


def _standardise(value: str, reference_table: str) -> str:
    return f"""CASE WHEN {value} IS NULL THEN NULL
        WHEN (SELECT min({value}) < max({value}) FROM {reference_table})
        THEN ({value} - (SELECT avg({value}) FROM {reference_table})) / (SELECT stddev_samp({value}) FROM {reference_table})
        ELSE 0 END"""


_SCALED_COLUMNS = (
    "transaction_amount",
    "account_balance",
    "credit_score",
    "emi_amount",
    "transaction_hour",
    "has_loan",
)

STANDARDISED_FEED = f"""
SELECT delivery_id, {", ".join(f"{_standardise(present(name), 'bank_transactions')} AS {name}" for name in _SCALED_COLUMNS)}
FROM transaction_feed
"""

_IMPUTED_COLUMNS = [
    f"coalesce({present(name)}, (SELECT quantile_disc({present(name)}, 0.5) FROM train), 0) AS {name}"
    for name in NUMERIC_FEATURES
] + [f"CAST({name}_idx AS DOUBLE) AS {name}" for name in CATEGORICAL_FEATURES]

PREPARED_VECTORS = f"""
WITH {_LABELLED},
train AS MATERIALIZED (SELECT * FROM labelled WHERE NOT {IS_TEST_ROW}),
filled AS MATERIALIZED (
    SELECT transaction_id, CASE WHEN {IS_TEST_ROW} THEN 'test' ELSE 'train' END AS split, label, {", ".join(_IMPUTED_COLUMNS)}
    FROM {with_category_indexes("labelled", "train")}
),
filled_train AS MATERIALIZED (SELECT * FROM filled WHERE split = 'train')
SELECT transaction_id, split, label, [{", ".join(_standardise(name, "filled_train") for name in FEATURES)}] AS features
FROM filled
"""

CLASS_WEIGHTS = f"""
WITH train AS (
    SELECT transaction_id, CAST(is_fraud AS DOUBLE) AS label FROM bank_transactions
    WHERE is_fraud IN (0, 1) AND NOT {IS_TEST_ROW}
)
SELECT *, count(*) OVER () / ((SELECT count(DISTINCT label) FROM train) * count(*) OVER (PARTITION BY label)) AS weight
FROM train
"""
