"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from ledgerfold.plans.expected_sql_parts import (
    ALL_VALID_ROWS,
    CONTROL_TOTALS,
    FULL_REFRESH_ROWS,
    WEEK_START,
    first_per_party,
    upsert_merchants,
    summarise_by_attributes,
)
from ledgerfold.plans.loads.expected_sql import PARSED_LINES

STREAM_MERCHANT_REFRESH = (
    f"FROM {first_per_party(summarise_by_attributes(FULL_REFRESH_ROWS))}"
)

STREAM_WINDOW_TOTALS = f"""
SELECT {WEEK_START} AS win_start, merchant_sic_cde, win_start + 7 AS win_end, {CONTROL_TOTALS},
       count(*) FILTER (record_load_date > transaction_posted_dt + 3) AS late_rows
FROM {ALL_VALID_ROWS}
WHERE transaction_posted_dt IS NOT NULL
GROUP BY win_start, merchant_sic_cde
"""

STREAM_NEW_PARTIES = f"""
SELECT party_id, min(record_load_date) AS first_load_date, {CONTROL_TOTALS}
FROM {ALL_VALID_ROWS} ANTI JOIN card_merchants USING (party_id)
GROUP BY party_id
"""

STREAM_DEDUP_INGEST = (
    f"SELECT DISTINCT * EXCLUDE (record_load_date) FROM {ALL_VALID_ROWS}"
)

_NEWEST_LOADS = first_per_party(
    "merchant_loads", "record_load_date DESC, load_seq DESC"
)
STREAM_REPLACE_UPSERT = (
    f"SELECT * EXCLUDE (load_seq) FROM {upsert_merchants(_NEWEST_LOADS)}"
)

STREAM_LINE_INGEST = f"""
WITH parsed AS MATERIALIZED {PARSED_LINES}
SELECT line_id, 'accepted' AS verdict, * EXCLUDE (line_id, is_well_formed)
FROM parsed WHERE party_id IS NOT NULL
UNION ALL BY NAME
SELECT line_id, if(is_well_formed, 'null_key', 'malformed') AS verdict
FROM parsed WHERE party_id IS NULL
"""
