"""DuckDB SQL queries that define the expected output of the staging jobs."""

from ledgerfold.plans.expected_sql_parts import (
    ALL_VALID_ROWS,
    ATTRIBUTE_LIST,
    CONTROL_TOTALS,
    ATTRIBUTES_DESC,
    PARTY_KEY,
    USD_TOTAL,
)

_DAYS = f"""(
    SELECT transaction_posted_dt AS day, count(*) AS day_rows
    FROM {ALL_VALID_ROWS} WHERE day IS NOT NULL GROUP BY day)"""

PARTY_KEY_BACKFILL = f"SELECT *, {PARTY_KEY} AS party_id FROM card_trans"

STORED_KEY_REPAIR = f"""
SELECT trans_id, record_load_date, party_id AS old_party_id, {PARTY_KEY} AS new_party_id,
       if(party_id IS NULL, 'missing', 'stale') AS defect
FROM card_trans_keyed
WHERE party_id IS NULL OR party_id != new_party_id
"""

LEGACY_KEY_MIGRATION = f"""
SELECT party_id AS old_party_id,
       {PARTY_KEY} AS new_party_id,
       CASE party_id WHEN new_party_id THEN 'current'
                     WHEN concat({ATTRIBUTE_LIST}) THEN 'legacy'
                     ELSE 'other' END AS key_style,
       row_number() OVER (
           PARTITION BY new_party_id ORDER BY record_load_date DESC NULLS LAST, party_id
       ) = 1 AS survives
FROM card_merchants
"""

REDELIVERY_DEDUP = f"""
SELECT *, count(*) OVER (PARTITION BY trans_id) AS deliveries
FROM card_trans
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY record_load_date DESC, {ATTRIBUTES_DESC},
             business_card_account_nbr DESC NULLS LAST, usd_amt DESC NULLS LAST,
             transaction_posted_dt DESC NULLS LAST) = 1
"""

STAGING_REJECT_SPLIT = f"""
SELECT record_load_date,
       CASE WHEN merchant_nbr IS NULL THEN 'null_merchant'
            WHEN merchant_nbr = '000000000000000' THEN 'zero_merchant'
            WHEN merchant_sic_cde IS NULL THEN 'null_category'
            WHEN merchant_sic_cde = '0000' THEN 'zero_category'
            WHEN transaction_posted_dt IS NULL THEN 'null_date'
            WHEN year(transaction_posted_dt) NOT BETWEEN 1970 AND 2099 THEN 'out_of_range'
            ELSE 'accepted' END AS verdict,
       {CONTROL_TOTALS}
FROM card_trans
GROUP BY ALL
"""

DATE_LAYOUT_WRITE = f"""
SELECT transaction_posted_dt, date_trunc('month', transaction_posted_dt)::DATE AS posted_month,
       {CONTROL_TOTALS}
FROM card_trans
GROUP BY ALL
"""

PARTY_LAYOUT_LOOKUP = """
SELECT party_id, trans_id, business_card_account_nbr, usd_amt, transaction_posted_dt,
       record_load_date
FROM card_trans_keyed
WHERE party_id IN (SELECT party_id FROM merchant_loads)
"""

POSTED_DATE_BOUNDS = f"""
WITH valid AS (SELECT transaction_posted_dt AS day FROM {ALL_VALID_ROWS})
SELECT min(day) AS min_dt, max(day) AS max_dt, count(*) AS valid_rows,
       count(*) FILTER (day IS NULL) AS undated_rows,
       count(*) FILTER (day = (SELECT max(day) FROM valid)) AS rows_on_max_dt
FROM valid
"""

MONTH_HISTOGRAM = f"""
SELECT date_trunc('month', transaction_posted_dt)::DATE AS posted_month, count(*) AS row_count
FROM {ALL_VALID_ROWS}
GROUP BY posted_month
ORDER BY posted_month NULLS LAST
"""

DATE_SLICED_SCAN = f"""
WITH slices AS (
    SELECT range::INT AS slice_id,
           DATE '2026-01-01' + 6 * slice_id AS slice_start,
           least(slice_start + 6, DATE '2026-12-31') AS slice_end
    FROM range(61)
)
SELECT slices.*, count(trans_id) AS row_count, {USD_TOTAL} AS total_usd_amount
FROM slices
LEFT JOIN card_trans ON transaction_posted_dt >= slice_start AND transaction_posted_dt < slice_end
GROUP BY ALL
"""

NUMERIC_SLICED_SCAN = f"""
WITH bounds AS (
    SELECT min(trans_id)::HUGEINT AS low, max(trans_id)::HUGEINT AS high
    FROM card_trans WHERE year(record_load_date) = 2026
)
SELECT if(high > low, least(greatest((trans_id - low) * 64 // (high - low), 0), 63), 0)::INT
           AS slice_id,
       min(trans_id) AS min_trans_id, max(trans_id) AS max_trans_id, {CONTROL_TOTALS}
FROM card_trans, bounds
GROUP BY slice_id
"""

BALANCED_DATE_SLICES = f"""
WITH placed AS (
    SELECT *, (64 * (sum(day_rows) OVER (ORDER BY day) - day_rows) // sum(day_rows) OVER ())::INT
                  AS slice_id
    FROM {_DAYS}
)
SELECT slice_id, min(day) AS slice_start,
       coalesce(lead(min(day)) OVER (ORDER BY slice_id), max(day) + 1) AS slice_end,
       sum(day_rows)::BIGINT AS row_count
FROM placed
GROUP BY slice_id
"""

CUT_POINT_SLICED_SCAN = f"""
WITH starts AS (
    SELECT slice_start FROM ({BALANCED_DATE_SLICES}) WHERE slice_id > 0 UNION ALL SELECT NULL
),
slices AS (
    SELECT (row_number() OVER in_order - 1)::INT AS slice_id, slice_start,
           lead(slice_start) OVER in_order AS slice_end
    FROM starts
    WINDOW in_order AS (ORDER BY slice_start NULLS FIRST)
)
SELECT slices.*, count(trans_id) AS row_count,
       count(trans_id) - count(transaction_posted_dt) AS undated_rows,
       sum(usd_amt)::DECIMAL(28, 2) AS total_usd_amount
FROM slices
LEFT JOIN card_trans
    ON (slice_start IS NULL OR transaction_posted_dt >= slice_start)
   AND (transaction_posted_dt >= slice_end) IS NOT TRUE
GROUP BY ALL
"""

ADAPTIVE_SLICE_SPLIT = f"""
WITH RECURSIVE days AS MATERIALIZED (FROM {_DAYS}),
slices (slice_start, slice_end, depth, row_count) AS (
    SELECT min(day), max(day) + 1, 0, sum(day_rows)::BIGINT FROM days HAVING count(*) > 0
    UNION ALL
    SELECT half_start, half_end, depth + 1,
           (SELECT coalesce(sum(day_rows), 0) FROM days WHERE day >= half_start AND day < half_end)
    FROM (
        SELECT depth, slice_start + ((slice_end - slice_start) // 2)::INT AS middle,
               unnest([slice_start, middle]) AS half_start, unnest([middle, slice_end]) AS half_end
        FROM slices
        WHERE slice_end - slice_start > 1 AND row_count * 64 > (SELECT sum(day_rows) FROM days))
)
FROM slices
WHERE slice_end - slice_start = 1 OR row_count * 64 <= (SELECT sum(day_rows) FROM days)
"""
