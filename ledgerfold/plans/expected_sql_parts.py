"""Subqueries shared by the ``expected_sql`` modules.

Those modules define each job's expected output for its default arguments, as DuckDB SQL over views
named after the input tables. The queries are run only by tests, never by the jobs.
"""

from ledgerfold.schemas import ATTRIBUTES, LOAD_DATE, METRICS

RUN_DATE = "DATE '2027-01-15'"
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
METRIC_LIST = ", ".join(METRICS)
PARTY_KEY = f"concat_ws('|', {ATTRIBUTE_LIST})"
ATTRIBUTES_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in ATTRIBUTES)
IS_VALID = "merchant_nbr != '000000000000000' AND merchant_sic_cde != '0000'"
WEEK_START = "transaction_posted_dt - (((transaction_posted_dt - DATE '2026-01-01') % 7 + 7) % 7)::INT"
USD_TOTAL = "sum(usd_amt)::DECIMAL(28, 2)"
CONTROL_TOTALS = f"count(*) AS row_count, {USD_TOTAL} AS total_usd_amount"
METRIC_AGGREGATES = f"""
    count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
    {USD_TOTAL} AS total_usd_amount,
    count(*) AS total_tnx_count,
    min(transaction_posted_dt) AS first_occur_date,
    max(transaction_posted_dt) AS last_tnx_date"""


def select_valid_transactions(start: str | None = None, end: str | None = None) -> str:
    """Select valid transactions with ``party_id``, optionally those posted in ``[start, end)``."""
    date_filter = (
        f"transaction_posted_dt >= '{start}' AND transaction_posted_dt < '{end}'"
    )
    condition = f"{IS_VALID} AND {date_filter}" if start else IS_VALID
    return f"(SELECT *, {PARTY_KEY} AS party_id FROM card_trans WHERE {condition})"


ALL_VALID_ROWS = select_valid_transactions()
FULL_REFRESH_ROWS = select_valid_transactions("1900-01-01", "2100-01-01")
REPORTING_WEEK_ROWS = select_valid_transactions("2026-01-01", "2027-01-07")


def summarise_by_attributes(relation: str, *extra_keys: str) -> str:
    """Aggregate the five metrics by ``extra_keys``, ``party_id`` and attributes."""
    keys = ", ".join([*extra_keys, "party_id", ATTRIBUTE_LIST])
    return f"(SELECT {keys}, {METRIC_AGGREGATES} FROM {relation} GROUP BY ALL)"


def first_per_party(relation: str, order_by: str = ATTRIBUTES_DESC) -> str:
    """Deduplicate to the first row for each non-null ``party_id``."""
    return f"""(
        FROM {relation} WHERE party_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY {order_by}) = 1)"""


def with_load_date(relation: str) -> str:
    """Add the run date as ``record_load_date``."""
    return f"(SELECT *, {RUN_DATE} AS record_load_date FROM {relation})"


def rollup_in_target_schema(relation: str, *extra_keys: str) -> str:
    """Aggregate ``relation``, add the load date and align the result with the target schema."""
    summaries = with_load_date(summarise_by_attributes(relation, *extra_keys))
    return f"((FROM card_merchants LIMIT 0) UNION ALL BY NAME FROM {summaries})"


def upsert_merchants(relation: str) -> str:
    """Select the result of upserting ``relation`` into the target on ``party_id``."""
    return f"""(
        WITH incoming AS (FROM {relation})
        SELECT * FROM card_merchants WHERE party_id NOT IN (SELECT party_id FROM incoming)
        UNION ALL BY NAME SELECT * FROM incoming)"""


def refreshed_merchants(start: str, end: str) -> str:
    """Select the target after a full refresh of transactions posted in ``[start, end)``."""
    return upsert_merchants(
        with_load_date(
            first_per_party(
                summarise_by_attributes(select_valid_transactions(start, end))
            )
        )
    )


def mismatched_columns(left: str, right: str, columns: list[str]) -> str:
    """Build an expression listing the columns that differ, comma-separated, ignoring load date."""
    comparisons = (
        f"if({left}.{name} IS DISTINCT FROM {right}.{name}, '{name}', NULL)"
        for name in columns
        if name != LOAD_DATE
    )
    return f"concat_ws(',', {', '.join(comparisons)})"
