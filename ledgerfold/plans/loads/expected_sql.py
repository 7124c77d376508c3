"""Expected results of the load and export jobs, in DuckDB SQL."""

from collections.abc import Sequence

from ledgerfold.plans.expected_sql_parts import (
    METRIC_AGGREGATES,
    FULL_REFRESH_ROWS,
    METRIC_LIST,
    USD_TOTAL,
    WEEK_START,
    first_per_party,
    upsert_merchants,
    rollup_in_target_schema,
    select_valid_transactions,
)
from ledgerfold.schemas import (
    ATTRIBUTES,
    MERCHANTS_SCHEMA,
    SUMMARY_SCHEMA,
    TRANSACTIONS_SCHEMA,
)

_FIELD = r'("(?:[^"]|"")*"|[^,"\r\n]*)'
_RECORD = "^" + ",".join([_FIELD] * len(SUMMARY_SCHEMA)) + "$"

# One row per line_id, with an is_well_formed flag and typed fields for well-formed records.
PARSED_LINES = rf"""(
    WITH written AS (
        SELECT line_id, unnest(regexp_extract(line, '{_RECORD}', {SUMMARY_SCHEMA.names}))
        FROM merchant_lines WHERE regexp_matches(line, '{_RECORD}')
    ),
    texts AS (
        SELECT line_id, list_transform([COLUMNS(* EXCLUDE line_id)], lambda field:
            if(field ^@ '"', replace(field[2:-2], '""', '"'), nullif(field, '\N')))[1] AS '\0'
        FROM written
    ),
    typed AS (
        SELECT true AS is_well_formed, * REPLACE (
            try_cast(counter_party_cnt AS BIGINT) AS counter_party_cnt,
            try_cast(total_usd_amount AS DECIMAL(28, 2)) AS total_usd_amount,
            try_cast(total_tnx_count AS BIGINT) AS total_tnx_count,
            try_cast(last_tnx_date AS DATE) AS last_tnx_date,
            try_cast(record_load_date AS DATE) AS record_load_date,
            try_cast(first_occur_date AS DATE) AS first_occur_date)
        FROM texts
        WHERE list_bool_and([
            counter_party_cnt SIMILAR TO '[0-9]{{1,18}}',
            total_tnx_count SIMILAR TO '[0-9]{{1,18}}',
            total_usd_amount SIMILAR TO '-?[0-9]{{1,26}}(\.[0-9][0-9]?)?'
        ] || list_transform([last_tnx_date, record_load_date, first_occur_date], lambda day:
            day IS NULL OR (day SIMILAR TO '\d\d\d\d-\d\d-\d\d' AND day >= '0001'
                            AND try_cast(day AS DATE) IS NOT NULL)))
    )
    FROM (SELECT line_id FROM merchant_lines) LEFT JOIN typed USING (line_id))"""


def _record(
    columns: Sequence[str], delimiter: str, null_token: str, escape: str
) -> str:
    fields = (rf"""CASE WHEN {name} IS NULL THEN '{null_token}'
                  WHEN regexp_matches({name}::VARCHAR, '[{delimiter}"\r\n]')
                      THEN '"' || replace({name}::VARCHAR, '"', '{escape}"') || '"'
                  ELSE {name}::VARCHAR END""" for name in columns)
    return f"concat_ws('{delimiter}', {', '.join(fields)})"


REPLACE_UPSERT_LOAD = f"""
SELECT * EXCLUDE (load_seq)
FROM {upsert_merchants(first_per_party("merchant_loads", "load_seq DESC"))}
"""

DELIMITED_REPLACE_LOAD = f"""
SELECT * EXCLUDE (line_id, is_well_formed)
FROM {upsert_merchants(first_per_party(PARSED_LINES, "line_id DESC"))}
"""

APPEND_LOAD = """
FROM card_merchants UNION ALL BY NAME SELECT * EXCLUDE (load_seq) FROM merchant_loads
"""

_GOOD_BATCHES = "(FROM merchant_loads WHERE record_load_date <= '2026-11-30')"

LOAD_ROLLBACK = f"""
SELECT * EXCLUDE (load_seq)
FROM {upsert_merchants(first_per_party(_GOOD_BATCHES, "record_load_date DESC, load_seq DESC"))}
"""

GATED_BATCH_LOAD = """
WITH batches AS (
    SELECT record_load_date,
           count(*) AS row_count,
           count(*) FILTER (party_id IS NULL) AS null_keys,
           count(*) FILTER (counter_party_cnt > total_tnx_count) AS bad_counts,
           count(*) FILTER (first_occur_date > last_tnx_date) AS bad_dates,
           null_keys = 0 AND bad_counts = 0 AND bad_dates = 0 AS published
    FROM merchant_loads
    GROUP BY record_load_date
),
inserted AS (
    SELECT party_id, record_load_date
    FROM merchant_loads JOIN batches USING (record_load_date)
    WHERE published AND party_id NOT IN (SELECT party_id FROM card_merchants)
)
SELECT *,
       (SELECT count(*) FROM card_merchants)
       + (SELECT count(DISTINCT party_id) FROM inserted
          WHERE inserted.record_load_date <= batches.record_load_date) AS target_rows
FROM batches
"""

LOAD_VERSION_HISTORY = f"""
WITH openings AS (
    FROM merchant_loads
    WHERE party_id IS NOT NULL
    QUALIFY row({METRIC_LIST})::VARCHAR IS DISTINCT FROM lag(row({METRIC_LIST})::VARCHAR)
        OVER (PARTITION BY party_id ORDER BY record_load_date, load_seq)
)
SELECT party_id,
       (row_number() OVER in_order)::INT AS version_no,
       record_load_date AS valid_from,
       lead(record_load_date) OVER in_order AS valid_to,
       counter_party_cnt::BIGINT AS counter_party_cnt,
       total_usd_amount::DECIMAL(28, 2) AS total_usd_amount,
       total_tnx_count::BIGINT AS total_tnx_count,
       first_occur_date,
       last_tnx_date
FROM openings
WINDOW in_order AS (PARTITION BY party_id ORDER BY record_load_date, load_seq)
"""

TEMPLATED_QUERY_LOAD = """
SELECT o_custkey,
       count(DISTINCT l_suppkey) AS supplier_cnt,
       count(*) AS line_count,
       min(l_shipdate::DATE) AS first_ship_date,
       max(l_shipdate::DATE) AS last_ship_date,
       range_start
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN (VALUES (DATE '1970-01-01'), (DATE '2001-07-01')) runs (range_start)
    ON l_shipdate >= range_start
WHERE o_custkey IS NOT NULL AND l_shipdate < '2100-01-01'
GROUP BY o_custkey, range_start
QUALIFY range_start = max(range_start) OVER (PARTITION BY o_custkey)
"""

_DEFAULT_RECORD = _record(MERCHANTS_SCHEMA.names, ",", r"\N", '"')
MERCHANT_ROLLUP_EXPORT = f"SELECT {_DEFAULT_RECORD} AS line FROM {rollup_in_target_schema(FULL_REFRESH_ROWS)}"

_STAGING_RECORD = _record(TRANSACTIONS_SCHEMA.names, "|", "NULL", "\\")
CUSTOM_DIALECT_EXPORT = f"SELECT trans_id, {_STAGING_RECORD} AS line FROM card_trans"

TEXT_EXPORT_ROUND_TRIP = r"""
SELECT doc_id, nullif(text, '\N') AS text, nullif(lang, '\N') AS lang,
       nullif(source, '\N') AS source, n_chars
FROM documents
"""

_WHOLE_WEEKS = select_valid_transactions("1970-01-01", "2100-01-07")
_WEEKLY_ROWS = f"(SELECT *, {WEEK_START} AS win_start FROM {_WHOLE_WEEKS})"

WINDOWED_EXPORT = f"""
SELECT win_start, {_DEFAULT_RECORD} AS line FROM {rollup_in_target_schema(_WEEKLY_ROWS, "win_start")}
"""

_AS_READ_BACK = ", ".join(rf"nullif({name}, '\N') AS {name}" for name in ATTRIBUTES)
_LOADED_RECORDS = f"(SELECT * REPLACE ({_AS_READ_BACK}) FROM {rollup_in_target_schema(FULL_REFRESH_ROWS)})"
_GREATEST_RECORD_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in MERCHANTS_SCHEMA.names
)

EXPORTED_FILES_LOAD = f"""
FROM {upsert_merchants(first_per_party(_LOADED_RECORDS, _GREATEST_RECORD_FIRST))}
"""

WINDOWED_QUERY_LOAD = f"""
WITH weeks AS (
    SELECT business_card_account_nbr, merchant_sic_cde, {WEEK_START} AS win_start,
           count(*) AS total_tnx_count, {USD_TOTAL} AS total_usd_amount
    FROM card_trans
    WHERE transaction_posted_dt >= '2025-11-20' AND transaction_posted_dt < '2027-01-14'
      AND business_card_account_nbr IS NOT NULL AND merchant_sic_cde IS NOT NULL
    GROUP BY ALL
)
SELECT business_card_account_nbr, merchant_sic_cde, win_start, win_start + 7 AS win_end,
       total_tnx_count, total_usd_amount,
       sum(total_tnx_count) OVER (PARTITION BY business_card_account_nbr, win_start)::BIGINT
           AS account_tnx_count
FROM weeks
QUALIFY win_start = max(win_start) OVER (PARTITION BY business_card_account_nbr, merchant_sic_cde)
"""

DEPENDENT_SQL_RUN = f"""
SELECT duns_number, count(DISTINCT party_id) AS party_cnt, {METRIC_AGGREGATES}
FROM {select_valid_transactions("1970-01-01", "2100-01-01")}
JOIN (SELECT party_id, duns_number FROM card_merchants) USING (party_id)
WHERE business_card_account_nbr IS NOT NULL AND duns_number IS NOT NULL
GROUP BY duns_number
"""
