-- The registered company of each party that has one.
SELECT party_id, duns_number
FROM card_merchants
WHERE duns_number IS NOT NULL;
