"""Expected results of the entity resolution jobs, in DuckDB SQL using brute-force self-joins."""


def _links(*columns: str) -> str:
    pair_queries = (
        f"""
        SELECT one.party_id AS party, other.party_id AS neighbour
        FROM card_merchants one JOIN card_merchants other USING ({column})
        WHERE {column} != '' AND ('{column}', {column}) != ('merchant_nbr', '000000000000000')"""
        for column in columns
    )
    return f"({' UNION '.join(pair_queries)})"


MERCHANT_ENTITY_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED {_links("merchant_nbr", "phone_number", "duns_number")},
reachable (party_id, member) AS (
    SELECT party_id, party_id FROM card_merchants
    UNION
    SELECT party_id, neighbour FROM reachable JOIN links ON party = member
)
SELECT reachable.party_id, min(member) AS entity_id, count(*) AS entity_size,
       sum(total_usd_amount) AS entity_usd_amount
FROM reachable JOIN card_merchants ON card_merchants.party_id = member
GROUP BY reachable.party_id
"""

REGISTRY_NUMBER_PROPAGATION = f"""
WITH RECURSIVE links AS MATERIALIZED {_links("merchant_nbr", "phone_number")},
reached (party_id, source, hops) USING KEY (party_id) AS (
    SELECT party_id, [duns_number, party_id], 0 FROM card_merchants WHERE duns_number != ''
    UNION ALL
    SELECT neighbour, min(source), min(hops) + 1
    FROM reached JOIN links ON party = party_id
    WHERE neighbour NOT IN (SELECT party_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT party_id, source[1] AS duns_number, source[2] AS source_party_id, hops
FROM card_merchants LEFT JOIN reached USING (party_id)
"""
