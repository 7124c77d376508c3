"""DuckDB reference queries for the expected results of the catalogue jobs."""

from ledgerfold.plans.expected_sql_parts import ALL_VALID_ROWS, METRIC_AGGREGATES
from ledgerfold.schemas import ACCOUNT, ATTRIBUTES

_TEXT_COLUMNS = [*ATTRIBUTES, ACCOUNT]
_KEY_VALUE = " ".join(f"WHEN '{name}' THEN {name}" for name in _TEXT_COLUMNS)

_JOBS = """(
    SELECT * REPLACE (coalesce(start_date, '1970-01-01') AS start_date,
                      coalesce(end_date, '2100-01-01') AS end_date,
                      if(window_days >= 1, window_days, 1) AS window_days)
    FROM job_specs)"""


def _parse_iso_date(text: str) -> str:
    is_iso = rf"{text} SIMILAR TO '\d\d\d\d-\d\d-\d\d' AND {text} >= '0001'"
    return f"if({is_iso}, try_cast({text} AS DATE), NULL)"


MULTI_JOB_RUN = f"""
SELECT job_name, CASE key_column {_KEY_VALUE} END AS key_value, 'SUCCESS' AS run_status,
       {METRIC_AGGREGATES}
FROM {_JOBS} JOIN {ALL_VALID_ROWS}
    ON transaction_posted_dt >= start_date AND transaction_posted_dt < end_date
WHERE key_value IS NOT NULL
GROUP BY job_name, key_value
UNION ALL BY NAME
SELECT job_name, 'FAILED' AS run_status
FROM job_specs
WHERE key_column IS NULL OR key_column NOT IN {_TEXT_COLUMNS}
"""

JOB_WINDOW_PLAN = f"""
WITH windows AS (
    SELECT job_name, end_date, (days_in // window_days)::INT AS window_id,
           start_date + days_in::INT AS win_start, win_start + window_days AS win_end
    FROM (SELECT *, unnest(range(0, end_date - start_date, window_days)) AS days_in FROM {_JOBS})
    WHERE batch_enabled AND (coalesce(max_batches, 0) <= 0 OR window_id < max_batches)
)
SELECT job_name, window_id, win_start, win_end, count(trans_id) AS valid_rows,
       count(*) FILTER (transaction_posted_dt >= end_date) AS rows_past_end
FROM windows LEFT JOIN {ALL_VALID_ROWS}
    ON transaction_posted_dt >= win_start AND transaction_posted_dt < win_end
GROUP BY job_name, window_id, win_start, win_end
"""

JOB_SLICE_COVERAGE = rf"""
WITH jobs AS (
    SELECT job_name,
           trim(partition_column, ' ') AS sliced,
           trim(partition_lower, ' ') AS low,
           trim(partition_upper, ' ') AS high,
           {_parse_iso_date("low")} AS low_day,
           {_parse_iso_date("high")} AS high_day,
           CASE WHEN (sliced != '' AND low != '' AND high != '' AND partition_num > 1) IS NOT TRUE
                    THEN 'off'
                WHEN low SIMILAR TO '-?\d+' AND high SIMILAR TO '-?\d+'
                     AND sliced IN ('trans_id', 'usd_amt') THEN 'numeric'
                WHEN low_day IS NOT NULL AND high_day IS NOT NULL
                     AND sliced IN ('transaction_posted_dt', 'record_load_date') THEN 'date'
                ELSE 'invalid' END AS slice_mode
    FROM job_specs
),
reads AS (
    SELECT job_name, slice_mode, low_day, high_day, trans_id,
           if(sliced = 'record_load_date', record_load_date, transaction_posted_dt) AS day
    FROM jobs LEFT JOIN card_trans ON true
    WHERE slice_mode = 'date'
)
SELECT job_name, slice_mode,
       count(trans_id) FILTER (day >= low_day AND day < high_day) AS rows_read,
       count(trans_id) FILTER (day IS NULL) AS lost_null,
       count(trans_id) FILTER (day < low_day) AS lost_below,
       count(trans_id) - rows_read - lost_null - lost_below AS lost_above
FROM reads
GROUP BY job_name, slice_mode
UNION ALL
SELECT job_name, slice_mode, (SELECT count(*) FROM card_trans), 0, 0, 0
FROM jobs WHERE slice_mode IN ('off', 'numeric')
UNION ALL
SELECT job_name, slice_mode, NULL, NULL, NULL, NULL FROM jobs WHERE slice_mode = 'invalid'
"""

FAILED_JOB_BACKLOG = f"""
WITH jobs AS (
    SELECT *, (SELECT max(initial_ts) FROM job_audit
               WHERE job_name = specs.job_name AND run_status = 'SUCCESS') AS success
    FROM {_JOBS} specs
)
SELECT job_name,
       success::DATE AS last_success_date,
       (SELECT count(DISTINCT initial_ts) FROM job_audit
        WHERE job_name = jobs.job_name AND run_status != 'SUCCESS'
          AND (success IS NULL OR initial_ts > success)) AS failures_since,
       (SELECT count(*) FROM {ALL_VALID_ROWS}
        WHERE transaction_posted_dt >= start_date AND transaction_posted_dt < end_date
          AND (success IS NULL OR record_load_date >= success::DATE)) AS backlog_rows,
       success IS NULL OR EXISTS (
           FROM job_audit WHERE job_name = jobs.job_name AND initial_ts > success) AS needs_restart
FROM jobs
"""
