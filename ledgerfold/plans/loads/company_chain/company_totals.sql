-- The metrics of each company, over all its parties.
SELECT
    duns_number,
    count(DISTINCT party_id) AS party_cnt,
    count(DISTINCT business_card_account_nbr) AS counter_party_cnt,
    CAST(sum(total_usd_amount) AS DECIMAL(28, 2)) AS total_usd_amount,
    sum(total_tnx_count) AS total_tnx_count,
    min(first_occur_date) AS first_occur_date,
    max(last_tnx_date) AS last_tnx_date
FROM party_accounts
JOIN party_companies USING (party_id)
GROUP BY duns_number;
