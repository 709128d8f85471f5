"""DuckDB reference SQL for the queries in ``access``."""

from ledgerlens.queries.common_sql import DECIDED_REQUESTS, count_where, runs

AUTHORIZED_REQUESTS = f"""
SELECT request_id, user_id, role_name, operation, allowed,
       CASE WHEN allowed THEN 'granted' WHEN known_role THEN 'not_permitted' ELSE 'unknown_role' END AS verdict
FROM {DECIDED_REQUESTS}
"""

AUDIT_SUMMARY = f"""
SELECT CAST(requested_at AS DATE) AS request_date, role_name, operation, allowed, count(*) AS requests,
       count(DISTINCT user_id) AS users
FROM {DECIDED_REQUESTS} GROUP BY 1, 2, 3, 4
"""

# Read request outcomes. Decrypted values are omitted because DuckDB SQL has no decryption function.
READ_OUTCOMES = f"""
SELECT request_id,
       CASE WHEN NOT allowed THEN 'denied' WHEN a.record_id IS NULL THEN 'not_found' ELSE 'served' END AS outcome,
       transaction_id, customer_id
FROM {DECIDED_REQUESTS} r LEFT JOIN encrypted_archive a ON r.allowed AND a.record_id = r.record_id
WHERE operation IN ('read', 'decrypt')
"""

HELD_ROLES = """
SELECT request_id, user_id, presented_role, held_role, coalesce(presented_role = held_role, false) AS role_matches,
       coalesce(list_contains(g.permissions, operation), false) AS allowed
FROM (SELECT request_id, r.user_id, operation, r.role_name AS presented_role, a.role_name AS held_role
      FROM (SELECT DISTINCT * FROM access_requests) r
      LEFT JOIN role_assignments a ON a.user_id = r.user_id AND a.valid_from <= r.requested_at
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY valid_from DESC, assignment_id DESC) = 1)
LEFT JOIN role_grants g ON g.role_name = held_role
"""

DENIAL_BURSTS = f"""
WITH refused AS (
    SELECT * FROM {DECIDED_REQUESTS} WHERE NOT allowed AND user_id IS NOT NULL AND requested_at IS NOT NULL
)
SELECT user_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS denied,
       count(DISTINCT record_id) AS records
FROM {runs("refused", "user_id", "requested_at", 600)} GROUP BY user_id, run HAVING count(*) >= 5
"""

PERMISSION_USAGE = """
WITH current_roles AS (
    SELECT * FROM role_assignments
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC, assignment_id DESC) = 1
),
held AS (
    SELECT DISTINCT user_id, role_name, unnest(permissions) AS permission
    FROM current_roles JOIN role_grants USING (role_name)
)
SELECT h.user_id, permission, h.role_name, count(DISTINCT request_id) AS uses, max(requested_at) AS last_used_at
FROM held h
LEFT JOIN access_requests r ON r.user_id = h.user_id AND r.role_name = h.role_name AND r.operation = permission
WHERE permission IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_ACCESS = f"""
SELECT customer_id, {count_where("allowed AND operation = 'read'")} AS reads,
       {count_where("allowed AND operation = 'decrypt'")} AS decrypts,
       {count_where("allowed AND operation = 'export'")} AS exports, {count_where("NOT allowed")} AS denied,
       count(DISTINCT user_id) FILTER (WHERE allowed) AS users,
       max(requested_at) FILTER (WHERE allowed) AS last_allowed_at
FROM {DECIDED_REQUESTS} r JOIN encrypted_archive a ON a.record_id = r.record_id
WHERE customer_id IS NOT NULL GROUP BY 1
"""
