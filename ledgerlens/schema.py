"""Table schemas, defined as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Column order matches the incoming CSV files.
TRANSACTION_SCHEMA: Columns = {
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_date": "string",
    "transaction_time": "string",
    "account_type": "string",
    "transaction_type": "string",
    "transaction_amount": "double",
    "transaction_direction": "string",
    "account_balance": "double",
    "merchant_category": "string",
    "state": "string",
    "credit_score": "int",
    "has_loan": "int",
    "loan_type": "string",
    "emi_amount": "double",
    "transaction_status": "string",
    "channel": "string",
    "kyc_status": "string",
    "is_fraud": "int",
    "transaction_hour": "int",
}

# Columns encrypted at rest, with their plaintext types.
SENSITIVE_COLUMNS: Columns = {
    "transaction_amount": "double",
    "credit_score": "int",
    "account_balance": "double",
}

ENCRYPTED_CELL_TYPE = "struct<ciphertext:string,iv:string>"
ENCRYPTED_COLUMNS: Columns = dict.fromkeys(SENSITIVE_COLUMNS, ENCRYPTED_CELL_TYPE)
# Names of the encrypted columns in tables that also contain the plaintext columns.
ENCRYPTED_COLUMN_NAMES = {
    "transaction_amount": "amount_cell",
    "credit_score": "credit_score_cell",
    "account_balance": "balance_cell",
}

DELIVERY_SCHEMA: Columns = {
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
    **TRANSACTION_SCHEMA,
}

LANDED_RECORD_SCHEMA: Columns = {"file_name": "string", **TRANSACTION_SCHEMA}

CSV_LINE_SCHEMA: Columns = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}

SCORE_LOG_SCHEMA: Columns = {
    "score_id": "bigint",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    "transaction_id": "string",
    "customer_id": "string",
    "score": "double",
    "is_fraud": "int",
}

ARCHIVED_RECORD_SCHEMA: Columns = {
    "record_id": "bigint",
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_date": "string",
    "channel": "string",
    "is_fraud": "int",
    "key_version": "int",
    **ENCRYPTED_COLUMNS,
}

ACCESS_REQUEST_SCHEMA: Columns = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "user_id": "bigint",
    "role_name": "string",
    "operation": "string",
    "record_id": "bigint",
    "reason": "string",
}

ROLE_ASSIGNMENT_SCHEMA: Columns = {
    "assignment_id": "bigint",
    "user_id": "bigint",
    "role_name": "string",
    "valid_from": "timestamp_ntz",
}

ROLE_GRANT_SCHEMA: Columns = {"role_name": "string", "permissions": "array<string>"}

QUALITY_RULE_SCHEMA: Columns = {
    "rule_id": "string",
    "kind": "string",
    "column_name": "string",
    "low": "double",
    "high": "double",
    "allowed": "array<string>",
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "bank_transactions": TRANSACTION_SCHEMA,
    "export_lines": CSV_LINE_SCHEMA,
    "transaction_feed": DELIVERY_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "encrypted_archive": ARCHIVED_RECORD_SCHEMA,
    "access_requests": ACCESS_REQUEST_SCHEMA,
    "role_assignments": ROLE_ASSIGNMENT_SCHEMA,
    "role_grants": ROLE_GRANT_SCHEMA,
    "external_grants": ROLE_GRANT_SCHEMA,
    "quality_rules": QUALITY_RULE_SCHEMA,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
