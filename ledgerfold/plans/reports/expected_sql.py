"""DuckDB SQL queries for the expected results of the exact reports."""

from ledgerfold.plans.expected_sql_parts import (
    ALL_VALID_ROWS,
    ATTRIBUTE_LIST,
    CONTROL_TOTALS,
    METRIC_AGGREGATES,
    FULL_REFRESH_ROWS,
    ATTRIBUTES_DESC,
    IS_VALID,
    METRIC_LIST,
    PARTY_KEY,
    REPORTING_WEEK_ROWS,
    WEEK_START,
    summarise_by_attributes,
    mismatched_columns,
)
from ledgerfold.plans.refresh.expected_sql import (
    LEGACY_INCREMENTAL_REFRESH,
    MERCHANT_FULL_REFRESH,
)
from ledgerfold.schemas import ACCOUNT, ATTRIBUTES, ENRICHMENT_COLUMNS, MERCHANTS_SCHEMA

POST_RUN_VALIDATION = f"""
SELECT *,
       tgt_rows - expected_rows AS delta_rows,
       coalesce(tgt_total_usd, 0) - coalesce(expected_total_usd, 0) AS delta_usd,
       coalesce(tgt_total_tnx, 0) - expected_total_tnx AS delta_tnx,
       delta_rows = 0 AND delta_usd = 0 AND delta_tnx = 0 AS passed
FROM (
    SELECT count(*) AS tgt_rows, sum(total_usd_amount) AS tgt_total_usd,
           sum(total_tnx_count)::BIGINT AS tgt_total_tnx,
           min(first_occur_date) AS min_first_occur, max(last_tnx_date) AS max_last_tnx
    FROM card_merchants)
POSITIONAL JOIN (
    SELECT count(DISTINCT party_id) AS expected_rows, sum(usd_amt) AS expected_total_usd,
           count(*) AS expected_total_tnx
    FROM {ALL_VALID_ROWS})
"""

PARTY_RECONCILE = f"""
SELECT party_id,
       CASE WHEN tgt.party_id IS NULL THEN 'missing'
            WHEN staged.party_id IS NULL THEN 'orphan'
            WHEN staged.counter_party_cnt = tgt.counter_party_cnt
                 AND staged.total_tnx_count = tgt.total_tnx_count
                 AND staged.total_usd_amount IS NOT DISTINCT FROM tgt.total_usd_amount THEN 'match'
            ELSE 'differs' END AS status,
       staged.counter_party_cnt AS expected_counter_party_cnt,
       staged.total_usd_amount AS expected_usd_amount,
       staged.total_tnx_count AS expected_tnx_count,
       tgt.counter_party_cnt AS tgt_counter_party_cnt,
       tgt.total_usd_amount AS tgt_usd_amount,
       tgt.total_tnx_count AS tgt_tnx_count
FROM (SELECT party_id, {METRIC_AGGREGATES} FROM {ALL_VALID_ROWS} GROUP BY party_id) staged
FULL JOIN card_merchants tgt USING (party_id)
"""

TARGET_INTEGRITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{violation}' AS fault, count(*) AS party_count, min(party_id) AS example_party_id
    FROM card_merchants WHERE {condition}"""
    for violation, condition in [
        ("outdated_key", f"party_id != {PARTY_KEY}"),
        ("invalid_merchant", f"({IS_VALID}) IS NOT TRUE"),
        ("missing_count", "counter_party_cnt IS NULL OR total_tnx_count IS NULL"),
        ("missing_date", "first_occur_date IS NULL OR last_tnx_date IS NULL"),
        ("impossible_count", "counter_party_cnt < 0 OR total_tnx_count <= 0"),
        ("more_accounts_than_transactions", "total_tnx_count < counter_party_cnt"),
        ("dates_reversed", "last_tnx_date < first_occur_date"),
        ("posted_after_load", "record_load_date < last_tnx_date"),
    ]
)

LOAD_LAG_PROFILE = f"""
SELECT (record_load_date - transaction_posted_dt)::INT AS lag_days, {CONTROL_TOTALS},
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS share_loaded
FROM {ALL_VALID_ROWS}
WHERE transaction_posted_dt IS NOT NULL
GROUP BY lag_days
"""

STAGING_COLUMN_PROFILE = " UNION ALL ".join(rf"""
    SELECT '{name}' AS column_name,
           count(*) FILTER ({name} IS NULL) AS null_count,
           count(*) FILTER ({name} = '') AS empty_count,
           count(DISTINCT {name}) AS distinct_count,
           max(length({name}))::INT AS max_length,
           count(*) FILTER ({name} != trim({name}, ' ')) AS padded_count,
           count(*) FILTER (contains({name}, '|')) AS separator_count,
           count(*) FILTER (regexp_matches({name}, '[,"\r\n]')) AS quoted_count,
           count(*) FILTER ({name} = '\N') AS null_token_count
    FROM card_trans""" for name in (*ATTRIBUTES, ACCOUNT))

PARTY_KEY_COLLISIONS = f"""
SELECT party_id, max(place) AS tuple_count, count(*) AS total_rows,
       count(*) FILTER (place > 1) AS lost_rows,
       (sum(usd_amt) FILTER (place > 1))::DECIMAL(28, 2) AS lost_usd_amount
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY party_id ORDER BY {ATTRIBUTES_DESC}) AS place
    FROM {FULL_REFRESH_ROWS})
GROUP BY party_id
HAVING tuple_count > 1
"""

BATCHING_LOSS_REPORT = f"""
SELECT party_id,
       count(DISTINCT week) AS window_count,
       count(*) AS true_tnx_count,
       count(*) FILTER (week = last_week) AS kept_tnx_count,
       (sum(usd_amt) FILTER (week < last_week))::DECIMAL(28, 2) AS lost_usd_amount,
       count(DISTINCT {ACCOUNT}) AS true_counter_party_cnt,
       count(DISTINCT week || {ACCOUNT}) AS summed_counter_party_cnt
FROM (
    SELECT *, {WEEK_START} AS week, max(week) OVER (PARTITION BY party_id) AS last_week
    FROM {REPORTING_WEEK_ROWS})
GROUP BY party_id
"""

ENRICHMENT_LOSS_REPORT = f"""
WITH marked AS MATERIALIZED (
    SELECT *, party_id IN (SELECT party_id FROM {FULL_REFRESH_ROWS}) AS replaced FROM card_merchants
)""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count({name}) AS filled_before,
           count({name}) FILTER (replaced) AS wiped,
           count({name}) FILTER (NOT replaced) AS filled_after
    FROM marked""" for name in ENRICHMENT_COLUMNS
)

LEGACY_PARITY_REPORT = f"""
SELECT party_id,
       coalesce(one_sided, if(unequal = '', 'same', 'differs')) AS status,
       if(one_sided IS NULL, unequal, NULL) AS differing_columns
FROM (
    SELECT party_id,
           CASE WHEN refreshed.party_id IS NULL THEN 'legacy_only'
                WHEN legacy.party_id IS NULL THEN 'full_only' END AS one_sided,
           {mismatched_columns("legacy", "refreshed", MERCHANTS_SCHEMA.names)} AS unequal
    FROM ({LEGACY_INCREMENTAL_REFRESH}) legacy
    FULL JOIN ({MERCHANT_FULL_REFRESH}) refreshed USING (party_id))
"""

UNPROCESSED_LOAD_BACKLOG = f"""
WITH marked AS (
    SELECT record_load_date, party_id,
           coalesce(record_load_date NOT IN (SELECT record_load_date FROM card_merchants), false)
               AS is_pending,
           party_id NOT IN (SELECT party_id FROM card_merchants) AS is_new
    FROM {ALL_VALID_ROWS}
)
SELECT record_load_date, is_pending, count(*) AS valid_rows,
       count(DISTINCT party_id) FILTER (is_new) AS new_parties,
       count(DISTINCT party_id) FILTER (
           is_new AND party_id NOT IN (SELECT party_id FROM marked WHERE is_pending)
       ) AS stranded_parties
FROM marked
GROUP BY record_load_date, is_pending
"""

COLLISION_FREE_ROLLUP = rf"""
SELECT array_to_string(list_transform([{ATTRIBUTE_LIST}], lambda value:
           coalesce(regexp_replace(value, '([\\|])', '\\\1', 'g'), '\N')), '|') AS safe_party_id,
       party_id, {METRIC_LIST}
FROM {summarise_by_attributes(FULL_REFRESH_ROWS)}
"""

# DuckDB's upper() maps characters one-to-one, so expand the German sharp s (U+00DF) explicitly.
NORMALIZED_PARTY_ROLLUP = rf"""
SELECT array_to_string(list_filter(list_transform([{ATTRIBUTE_LIST}], lambda value:
           nfc_normalize(upper(replace(
               trim(regexp_replace(value, '[ \t\r\n]+', ' ', 'g'), ' '), 'ß', 'ss')))),
           lambda value: value != ''), '|') AS normal_party_id,
       count(DISTINCT row({ATTRIBUTE_LIST})) AS spelling_count,
       {METRIC_AGGREGATES}
FROM {ALL_VALID_ROWS}
GROUP BY normal_party_id
"""

HOT_PARTY_REPORT = f"""
SELECT party_id,
       (row_number() OVER by_size)::INT AS party_rank,
       count(*) AS row_count,
       count(DISTINCT {ACCOUNT}) AS counter_party_cnt,
       count(*) / sum(count(*)) OVER () AS row_share,
       sum(count(*)) OVER by_size / sum(count(*)) OVER () AS cumulative_share
FROM {ALL_VALID_ROWS}
GROUP BY party_id
WINDOW by_size AS (ORDER BY count(*) DESC, party_id)
QUALIFY party_rank <= 100
"""

PARTY_MONTH_HISTORY = f"""
WITH dated AS (
    SELECT *, date_trunc('month', transaction_posted_dt)::DATE AS month FROM {ALL_VALID_ROWS}
),
months AS (SELECT DISTINCT party_id, month AS posted_month FROM dated)
SELECT party_id, posted_month,
       count(*) FILTER (month = posted_month) AS month_tnx_count,
       count(DISTINCT {ACCOUNT}) - count(DISTINCT {ACCOUNT}) FILTER (month < posted_month)
           AS new_counter_parties,
       {METRIC_AGGREGATES}
FROM months JOIN dated USING (party_id)
WHERE month <= posted_month
GROUP BY party_id, posted_month
"""

CATEGORY_SUBTOTALS = f"""
SELECT CASE grouping(merchant_country_cde, merchant_sic_cde)
           WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' WHEN 2 THEN 'category' ELSE 'all'
       END AS grain,
       merchant_country_cde, merchant_sic_cde,
       count(DISTINCT party_id) AS party_cnt,
       count(DISTINCT {ACCOUNT}) AS counter_party_cnt,
       {CONTROL_TOTALS}
FROM {ALL_VALID_ROWS}
GROUP BY CUBE (merchant_country_cde, merchant_sic_cde)
"""
