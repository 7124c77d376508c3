"""DuckDB SQL queries for the expected results of the refresh jobs."""

from ledgerfold.plans.expected_sql_parts import (
    ALL_VALID_ROWS,
    ATTRIBUTE_LIST,
    METRIC_AGGREGATES,
    FULL_REFRESH_ROWS,
    ATTRIBUTES_DESC,
    IS_VALID,
    METRIC_LIST,
    REPORTING_WEEK_ROWS,
    RUN_DATE,
    USD_TOTAL,
    WEEK_START,
    first_per_party,
    upsert_merchants,
    rollup_in_target_schema,
    refreshed_merchants,
    with_load_date,
    summarise_by_attributes,
    mismatched_columns,
    select_valid_transactions,
)
from ledgerfold.schemas import (
    ENRICHMENT_COLUMNS,
    MERCHANTS_SCHEMA,
    SUMMARY_SCHEMA,
    TRANSACTIONS_SCHEMA,
)

_WINNERS = first_per_party(summarise_by_attributes(FULL_REFRESH_ROWS))


def _latest_week(rows: str) -> str:
    weekly_summaries = summarise_by_attributes(
        rows, "((transaction_posted_dt - DATE '2026-01-01') // 7)::INT AS week"
    )
    return first_per_party(weekly_summaries, f"week DESC, {ATTRIBUTES_DESC}")


MERCHANT_ROLLUP = f"FROM {rollup_in_target_schema(select_valid_transactions('1970-01-01', '2100-01-01'))}"

MERCHANT_FULL_REFRESH = f"FROM {refreshed_merchants('1900-01-01', '2100-01-01')}"

_STORED_KEY_ROWS = f"""(
    FROM card_trans_keyed
    WHERE {IS_VALID} AND transaction_posted_dt BETWEEN '1900-01-01' AND '2099-12-31')"""

STORED_KEY_REFRESH = f"""
FROM {upsert_merchants(with_load_date(first_per_party(summarise_by_attributes(_STORED_KEY_ROWS))))}
"""

_WINNERS_WITH_ENRICHMENT = f"""(
    SELECT winners.*, {", ".join(ENRICHMENT_COLUMNS)}
    FROM {with_load_date(_WINNERS)} winners LEFT JOIN card_merchants USING (party_id))"""

REFRESH_KEEP_ENRICHMENT = f"FROM {upsert_merchants(_WINNERS_WITH_ENRICHMENT)}"

REFRESH_RETIRE_VANISHED = f"""
WITH winners AS (FROM {_WINNERS})
SELECT party_id,
       if(party_id IN (SELECT party_id FROM card_merchants), 'replaced', 'inserted') AS action,
       {METRIC_LIST}
FROM winners
UNION ALL
SELECT party_id, 'retired', {METRIC_LIST} FROM card_merchants ANTI JOIN winners USING (party_id)
"""

WINDOWED_REFRESH_LAST_WINS = f"""
SELECT * EXCLUDE (week) FROM {upsert_merchants(with_load_date(_latest_week(REPORTING_WEEK_ROWS)))}
"""

WINDOWED_REFRESH_STAGED_MERGE = (
    f"FROM {refreshed_merchants('2026-01-01', '2027-01-07')}"
)

WINDOWED_APPEND_LOAD = f"""
FROM {summarise_by_attributes(select_valid_transactions("2026-01-01", "2027-01-01"), "transaction_posted_dt AS win_start")}
"""

WINDOWED_REFRESH_RESUME = f"""
SELECT 1 AS run_no, party_id, week AS window_id, {METRIC_LIST}
FROM {_latest_week(select_valid_transactions("2026-01-01", "2026-05-21"))}
UNION ALL
SELECT 2, party_id, week, {METRIC_LIST} FROM {_latest_week(REPORTING_WEEK_ROWS)}
"""

LATE_WINDOW_RESTATEMENT = f"""
SELECT win_start, party_id,
       count(*) FILTER (on_time) AS old_tnx_count,
       count(*) AS new_tnx_count,
       count(DISTINCT business_card_account_nbr) FILTER (on_time) AS old_counter_party_cnt,
       count(DISTINCT business_card_account_nbr) AS new_counter_party_cnt,
       (sum(usd_amt) FILTER (on_time))::DECIMAL(28, 2) AS old_usd_amount,
       {USD_TOTAL} AS new_usd_amount
FROM (
    SELECT *, {WEEK_START} AS win_start, record_load_date < '2026-10-01' AS on_time
    FROM {ALL_VALID_ROWS})
WHERE win_start < '2026-10-01'
GROUP BY win_start, party_id
HAVING new_tnx_count > old_tnx_count
"""

_FRESH_ROWS = f"""(
    FROM {ALL_VALID_ROWS}
    WHERE record_load_date NOT IN (SELECT record_load_date FROM card_merchants))"""

LEGACY_INCREMENTAL_REFRESH = f"""
WITH with_inserts AS (
    FROM card_merchants
    UNION ALL BY NAME
    SELECT party_id, {ATTRIBUTE_LIST}, {RUN_DATE} AS record_load_date
    FROM {first_per_party(_FRESH_ROWS)} ANTI JOIN card_merchants USING (party_id)
),
pooled AS (SELECT party_id, {METRIC_AGGREGATES} FROM {ALL_VALID_ROWS} GROUP BY party_id)
SELECT with_inserts.* REPLACE (
    pooled.counter_party_cnt AS counter_party_cnt,
    pooled.total_usd_amount AS total_usd_amount,
    pooled.total_tnx_count AS total_tnx_count,
    pooled.last_tnx_date AS last_tnx_date,
    coalesce(with_inserts.first_occur_date, pooled.first_occur_date) AS first_occur_date)
FROM with_inserts JOIN pooled USING (party_id)
UNION ALL
FROM with_inserts ANTI JOIN pooled USING (party_id)
"""

TOUCHED_PARTY_REFRESH = f"""
SELECT party_id, party_id NOT IN (SELECT party_id FROM card_merchants) AS is_new, {METRIC_LIST}
FROM {_WINNERS}
WHERE party_id IN (
    SELECT party_id FROM {FULL_REFRESH_ROWS}
    WHERE coalesce(record_load_date > (SELECT max(record_load_date) FROM card_merchants), true))
"""

CHANGED_PARTY_REFRESH = f"""
SELECT party_id, stored.party_id IS NULL AS is_new,
       if(is_new, NULL, {mismatched_columns("stored", "winners", SUMMARY_SCHEMA.names)}) AS changed_columns
FROM {_WINNERS} winners LEFT JOIN card_merchants stored USING (party_id)
WHERE is_new OR changed_columns != ''
"""

SANDBOX_SNAPSHOT = " UNION ALL ".join(
    f"""
    SELECT '{copy_name}' AS copy_name, '{column}' AS column_name, {ordinal} AS ordinal,
           count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}"""
    for copy_name, table, schema in [
        ("staging", "card_trans", TRANSACTIONS_SCHEMA),
        ("baseline", "card_merchants", MERCHANTS_SCHEMA),
        ("working", "card_merchants", MERCHANTS_SCHEMA),
    ]
    for ordinal, column in enumerate(schema.names, start=1)
)

SANDBOX_REFRESH = f"""
SELECT party_id,
       CASE WHEN baseline.party_id IS NULL THEN 'inserted'
            WHEN party_id IN (SELECT party_id FROM {select_valid_transactions("1970-01-01", "2100-01-01")})
                THEN 'replaced'
            ELSE 'untouched' END AS outcome,
       working.total_tnx_count, working.total_usd_amount, working.duns_number,
       baseline.total_tnx_count AS baseline_tnx_count,
       baseline.total_usd_amount AS baseline_usd_amount,
       baseline.duns_number AS baseline_duns_number
FROM {refreshed_merchants("1970-01-01", "2100-01-01")} working
LEFT JOIN card_merchants baseline USING (party_id)
"""

_ROWS_BEFORE_LAST_DAY = f"""(
    FROM {ALL_VALID_ROWS} QUALIFY transaction_posted_dt < max(transaction_posted_dt) OVER ())"""

CHECKLIST_CUTOVER_RUN = f"""
FROM (
    SELECT min(transaction_posted_dt) AS min_dt, max(transaction_posted_dt) AS max_dt,
           count(*) - (SELECT count(*) FROM {_ROWS_BEFORE_LAST_DAY}) AS skipped_rows
    FROM {ALL_VALID_ROWS})
POSITIONAL JOIN (
    SELECT count(*) AS tgt_rows, sum(total_usd_amount) AS tgt_total_usd,
           sum(total_tnx_count)::BIGINT AS tgt_total_tnx
    FROM {upsert_merchants(first_per_party(summarise_by_attributes(_ROWS_BEFORE_LAST_DAY)))})
POSITIONAL JOIN (
    SELECT count(DISTINCT party_id) AS expected_rows, sum(usd_amt) AS expected_total_usd,
           count(*) AS expected_total_tnx
    FROM {ALL_VALID_ROWS})
"""
