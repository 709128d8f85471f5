"""DuckDB SQL equivalents of the queries in ``deliveries``."""

from ledgerlens.queries.common_sql import DECIMAL_PATTERN, count_where
from ledgerlens.schema import TRANSACTION_SCHEMA

_CELLS = """list_transform(
    regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
    lambda cell: nullif(regexp_replace(cell, '^"(.*)"$', '\\1', 's'), ''))"""

_LINES = rf"""
lines AS (
    SELECT file_name, line_no, {_CELLS} AS cells, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM export_lines WHERE NOT regexp_full_match(line, '[\x09-\x0D ]*')
),
headers AS (SELECT file_name, cells AS header FROM lines WHERE is_header),
records AS (SELECT * FROM lines WHERE NOT is_header)"""


def _cast_cell(position: int, data_type: str) -> str:
    cell = f"cells[{position}]"
    if data_type == "string":
        return cell
    pattern = "[+-]?[0-9]+" if data_type == "int" else f"{DECIMAL_PATTERN}|NaN"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({cell} AS {data_type}) END"


_COLUMN_POSITIONS = list(enumerate(TRANSACTION_SCHEMA.items(), start=1))

TYPED_RECORDS = f"""
WITH {_LINES}
SELECT string_split(file_name, '/')[-1] AS file_name,
       {", ".join(f"{_cast_cell(position, data_type)} AS {name}" for position, (name, data_type) in _COLUMN_POSITIONS)}
FROM records
"""

_MALFORMED = " OR ".join(
    ["len(cells) <> 20"]
    + [
        f"(cells[{pos}] IS NOT NULL AND ({_cast_cell(pos, data_type)}) IS NULL)"
        for pos, (_, data_type) in _COLUMN_POSITIONS
    ]
)

STRICT_FILE_RESULTS = f"""
WITH {_LINES}
SELECT *, header_ok AND malformed = 0 AS accepted
FROM (SELECT f.file_name, header IS NOT DISTINCT FROM {list(TRANSACTION_SCHEMA)} AS header_ok, count(line_no) AS records,
             {count_where(_MALFORMED)} AS malformed, min(line_no) FILTER (WHERE {_MALFORMED}) AS first_malformed_line
      FROM (SELECT DISTINCT file_name FROM export_lines) f
      LEFT JOIN headers h ON h.file_name = f.file_name LEFT JOIN records r ON r.file_name = f.file_name
      GROUP BY 1, 2)
"""

INFERRED_SCHEMAS = f"""
WITH {_LINES},
columns AS (
    SELECT file_name, unnest(range(1, len(header) + 1)) AS position, unnest(header) AS column_name FROM headers
),
cell_values AS (
    SELECT c.*, line_no, CASE WHEN cells[position] NOT IN ('NA', 'N/A', 'null', 'NaN') THEN cells[position] END AS v
    FROM columns c LEFT JOIN records r ON r.file_name = c.file_name
)
SELECT file_name, CAST(position AS INT) AS position, column_name,
       CASE WHEN count(v) = 0 THEN NULL
            WHEN count(v) = {count_where("regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL")}
                THEN 'bigint'
            WHEN count(v) = {count_where(f"regexp_full_match(v, '{DECIMAL_PATTERN}')")} THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS records, count(line_no) - count(v) AS missing
FROM cell_values GROUP BY 1, 2, 3
"""


def _numeric_cell_by_name(name: str) -> str:
    cell = f"cells[list_position(header, '{name}')]"
    return f"CASE WHEN regexp_full_match({cell}, '{DECIMAL_PATTERN}') THEN try_cast({cell} AS DOUBLE) END"


# Monitoring report metrics, excluding the timestamp and roles.
MONITORING_METRICS = f"""
WITH {_LINES},
named AS (
    SELECT cells[list_position(header, 'transaction_id')] AS id, {_numeric_cell_by_name("transaction_amount")} AS amount,
           {_numeric_cell_by_name("is_fraud")} AS is_fraud
    FROM records JOIN headers USING (file_name)
)
SELECT count(*) - count(amount) AS missing_amounts,
       count(*) - count(DISTINCT id) FILTER (WHERE id NOT IN ('NA', 'N/A', 'null', 'NaN')) AS repeated_ids,
       {count_where("abs(amount) > 10000000")} AS amounts_out_of_range,
       count(*) AS total, try_cast(trunc(coalesce(sum(is_fraud), 0)) AS BIGINT) AS fraud,
       100 * avg(is_fraud) AS fraud_rate_pct
FROM named
"""
