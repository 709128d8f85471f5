"""DuckDB SQL equivalent of the query in ``protection`` that needs no encryption key."""

from ledgerlens.queries.common_sql import count_where, union_all
from ledgerlens.schema import SENSITIVE_COLUMNS

_BASE64_PATTERN = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def _decoded_length(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_BASE64_PATTERN}') THEN length(rtrim({column}, '=')) * 6 // 8 END"


_CELLS = union_all(
    f"""SELECT key_version, '{name}' AS column_name, {name} IS NULL AS is_null, {name}.iv AS iv,
               {_decoded_length(f"{name}.iv")} AS iv_bytes, {_decoded_length(f"{name}.ciphertext")} AS text_bytes
        FROM encrypted_archive"""
    for name in SENSITIVE_COLUMNS
)

CELL_AUDIT = f"""
SELECT key_version, column_name, count(*) AS records, {count_where("is_null")} AS null_cells,
       {count_where("sound")} AS well_formed, {count_where("NOT sound AND NOT is_null")} AS malformed,
       {count_where("sound AND sharing > 1")} AS reused_iv
FROM (SELECT *, count(*) OVER (PARTITION BY key_version, iv, sound) AS sharing
      FROM (SELECT *, coalesce(iv_bytes = 16 AND text_bytes > 0 AND text_bytes % 16 = 0, false) AS sound
            FROM ({_CELLS})))
GROUP BY 1, 2
"""
