-- One row per stored key and attribute tuple among the valid transactions of a date range.
-- The stored key counts as it is, even if stale; rows that have none yet are left out.
SELECT
    party_id,
    acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm, merchant_city_nm,
    merchant_state_nm, merchant_postal_cde, merchant_country_cde, merchant_sic_cde,
    count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
    sum(usd_amt) AS total_usd_amount,
    count(*) AS total_tnx_count,
    min(transaction_posted_dt) AS first_occur_date,
    max(transaction_posted_dt) AS last_tnx_date,
    DATE '{{run_date}}' AS record_load_date
FROM card_trans_keyed
WHERE party_id IS NOT NULL
  AND transaction_posted_dt >= DATE '{{start_date}}'
  AND transaction_posted_dt < DATE '{{end_date}}'
  -- The feed's placeholders for an unknown merchant and category; nulls fail these tests too.
  AND merchant_nbr != '000000000000000'
  AND merchant_sic_cde != '0000'
GROUP BY ALL;
