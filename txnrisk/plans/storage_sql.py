"""DuckDB reference queries for ``plans.storage``."""

from txnrisk.plans.features_sql import CLEAN_TRANSACTIONS
from txnrisk.sources.tables import TRANSACTIONS

_TYPES = {field.name: field.dataType.simpleString() for field in TRANSACTIONS.schema}
_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(_TYPES))


def _unquote_sql(name: str) -> str:
    unquoted = f"""replace({name}[2:-2], '""', '"')"""
    return f"""nullif(if({name} LIKE '"%', {unquoted}, {name}), '') AS {name}"""


def _type_check_sql(name: str, dtype: str) -> str:
    pattern = r"-?\d+(\.\d+)?([eE][-+]?\d+)?" if dtype == "double" else r"-?\d+"
    in_range = f"isfinite(TRY_CAST({name} AS {dtype})::DOUBLE)"
    return f"({name} IS NULL OR regexp_full_match({name}, '{pattern}') AND {in_range})"


FEED_RECORDS = f"""
WITH fields AS (
    SELECT line_id, unnest(regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', {list(_TYPES)}))
    FROM feed_lines WHERE lower(file_name) LIKE '%.csv' AND line_no <> 1
), texts AS (
    SELECT line_id, {", ".join(map(_unquote_sql, _TYPES))} FROM fields
)
SELECT line_id,
       {", ".join(f"TRY_CAST({name} AS {dtype}) AS {name}" for name, dtype in _TYPES.items())}
FROM texts
WHERE txn_id IS NOT NULL
  AND {" AND ".join(_type_check_sql(name, dtype) for name, dtype in _TYPES.items() if dtype != "string")}
"""

MERGED_TRANSACTIONS = f"""
WITH latest AS (
    SELECT * EXCLUDE (line_id) FROM ({FEED_RECORDS})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY txn_id)
)
SELECT *,
       if(txn_id IN (SELECT txn_id FROM card_transactions), 'updated', 'inserted') AS merge_action
FROM latest
UNION ALL
SELECT *, 'kept' FROM ({CLEAN_TRANSACTIONS}) WHERE txn_id NOT IN (SELECT txn_id FROM latest)
"""

EXPORTED_TRANSACTIONS = f"""
SELECT 'parquet' AS file_format, * FROM ({CLEAN_TRANSACTIONS})
UNION ALL
SELECT 'csv', * REPLACE (nullif(merchant, '') AS merchant) FROM ({CLEAN_TRANSACTIONS})
"""
