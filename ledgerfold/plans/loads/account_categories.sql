-- Each account's spending by merchant category in one date window.
SELECT
    business_card_account_nbr,
    merchant_sic_cde,
    DATE '{{start_date}}' AS win_start,
    DATE '{{end_date}}' AS win_end,
    count(*) AS total_tnx_count,
    sum(usd_amt) AS total_usd_amount,
    sum(count(*)) OVER (PARTITION BY business_card_account_nbr) AS account_tnx_count
FROM card_trans
WHERE transaction_posted_dt >= DATE '{{start_date}}'
  AND transaction_posted_dt < DATE '{{end_date}}'
  AND business_card_account_nbr IS NOT NULL
  AND merchant_sic_cde IS NOT NULL
GROUP BY business_card_account_nbr, merchant_sic_cde;
