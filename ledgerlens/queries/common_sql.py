"""DuckDB SQL fragments shared by the reference queries.

The SQL is written for readability rather than performance: joins and sorts follow each definition directly.
"""

from ledgerlens.functions.features import CATEGORICAL_FEATURES

_YEAR, _MONTH, _DAY = (
    f"regexp_extract(transaction_date, '([0-9]+)(?:-([0-9]+))?(?:-([0-9]+))?', {group})"
    for group in (1, 2, 3)
)

ROW_DATE = rf"""
CASE WHEN regexp_full_match(
    transaction_date, '(?s)[\x09-\x0D ]*[0-9]{{4}}(-[0-9][0-9]?(-[0-9][0-9]?([ T].*)?)?)?[\x09-\x0D ]*')
THEN try_cast({_YEAR} || '-' || coalesce(nullif({_MONTH}, ''), '1') || '-' || coalesce(nullif({_DAY}, ''), '1') AS DATE)
END"""

ROW_TIMESTAMP = f"""
CASE WHEN regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
THEN try_cast(CAST({ROW_DATE} AS VARCHAR) || ' ' || transaction_time AS TIMESTAMP) END"""

IS_TEST_ROW = "coalesce(CAST('0x' || substr(md5('42:' || transaction_id), 1, 8) AS BIGINT) % 10000 >= 8000, false)"

FRAUD_SUM = "CAST(coalesce(sum(is_fraud), 0) AS BIGINT)"
FRAUD_RATE = "100 * avg(is_fraud)"

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

EVALUABLE_SCORES = (
    "(SELECT * FROM score_log WHERE score BETWEEN 0 AND 1 AND is_fraud IN (0, 1))"
)

DECIDED_REQUESTS = """(
    SELECT r.*, g.role_name IS NOT NULL AS known_role,
           coalesce(list_contains(g.permissions, r.operation), false) AS allowed
    FROM (SELECT DISTINCT * FROM access_requests) r LEFT JOIN role_grants g ON g.role_name = r.role_name
)"""

LATEST_DELIVERIES = """(
    SELECT * FROM transaction_feed WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
)"""


def present(column: str) -> str:
    return f"(CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def with_features(table: str) -> str:
    return f"""(
    SELECT *, CAST(dayofweek(day) + 1 AS INT) AS day_of_week, CAST(month(day) AS INT) AS month,
           transaction_amount / nullif(account_balance + 1, 0) AS amount_balance_ratio,
           CASE WHEN transaction_amount > -1 THEN ln(1 + transaction_amount) END AS log_amount,
           CASE WHEN transaction_hour <= 5 OR transaction_hour >= 23 THEN 1 ELSE 0 END AS is_off_peak,
           CAST(is_fraud AS DOUBLE) AS label
    FROM (SELECT *, {ROW_DATE} AS day FROM {table})
)"""


def with_category_indexes(table: str, fit_table: str) -> str:
    """Return SQL that adds ``<feature>_idx`` to ``table``, indexed by descending frequency in ``fit_table``."""
    indexes = ", ".join(
        f"coalesce({name}_numbers.n, (SELECT count(DISTINCT {name}) FROM {fit_table})) AS {name}_idx"
        for name in CATEGORICAL_FEATURES
    )
    joins = "\n".join(
        f"""LEFT JOIN (SELECT {name} AS v, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS n
                       FROM {fit_table} WHERE {name} IS NOT NULL GROUP BY {name}) {name}_numbers
            ON {name}_numbers.v = r.{name}"""
        for name in CATEGORICAL_FEATURES
    )
    return f"(SELECT r.*, {indexes} FROM {table} r {joins})"


def rule_results(table: str, group_by: str = "") -> str:
    """Return SQL for ``total``, ``failed``, ``missing`` and ``passed`` per standard ``rule_id`` and ``group_by``."""
    amount = present("transaction_amount")
    rules = {
        "R001": (amount, f"count(*) - count({amount})"),
        "R002": ("transaction_id", "count(*) - count(DISTINCT transaction_id)"),
        "R003": (amount, count_where(f"abs({amount}) > 10000000")),
        "R004": ("credit_score", count_where("credit_score NOT BETWEEN 0 AND 850")),
        "R005": (
            "channel",
            count_where(
                "channel NOT IN ('online', 'offline', 'mobile', 'atm', 'phone')"
            ),
        ),
        "R006": (
            "transaction_hour",
            count_where("transaction_hour NOT BETWEEN 0 AND 23"),
        ),
    }
    counts_sql = union_all(
        f"""SELECT {group_by and group_by + ","} '{rule_id}' AS rule_id, count(*) AS total, {failed_count} AS failed,
                   count(*) - count({value}) AS missing
            FROM {table} {group_by and "GROUP BY " + group_by}"""
        for rule_id, (value, failed_count) in rules.items()
    )
    return f"(SELECT *, failed = 0 AND missing = 0 AS passed FROM ({counts_sql}))"


def runs(events: str, key: str, time_col: str, gap_seconds: int) -> str:
    """Return SQL that sessionizes ``events`` per key by inactivity gap, adding the session number as ``run``."""
    return f"""(
    SELECT *, sum(opens) OVER (PARTITION BY {key} ORDER BY {time_col}) AS run
    FROM (SELECT *, CASE WHEN {time_col} <= lag({time_col}) OVER (PARTITION BY {key} ORDER BY {time_col})
                                       + INTERVAL {gap_seconds} SECOND THEN 0 ELSE 1 END AS opens
          FROM {events})
)"""
