-- What each account has paid each party. Accounts are kept, so that they can be counted later.
SELECT
    concat_ws('|', acquirer_member_id, merchant_ica_nbr, mvv_id, merchant_nbr, merchant_nm,
              merchant_city_nm, merchant_state_nm, merchant_postal_cde, merchant_country_cde,
              merchant_sic_cde) AS party_id,
    business_card_account_nbr,
    sum(usd_amt) AS total_usd_amount,
    count(*) AS total_tnx_count,
    min(transaction_posted_dt) AS first_occur_date,
    max(transaction_posted_dt) AS last_tnx_date
FROM card_trans
WHERE transaction_posted_dt >= DATE '{{start_date}}'
  AND transaction_posted_dt < DATE '{{end_date}}'
  AND business_card_account_nbr IS NOT NULL
  -- The feed's placeholders for an unknown merchant and category; nulls fail these tests too.
  AND merchant_nbr != '000000000000000'
  AND merchant_sic_cde != '0000'
GROUP BY ALL;
