-- Shipments per customer in a date range. An example of a load that is not about merchants.
SELECT
    orders.o_custkey,
    count(DISTINCT lineitem.l_suppkey) AS supplier_cnt,
    count(*) AS line_count,
    CAST(min(lineitem.l_shipdate) AS DATE) AS first_ship_date,
    CAST(max(lineitem.l_shipdate) AS DATE) AS last_ship_date,
    DATE '{{start_date}}' AS range_start
FROM lineitem
JOIN orders ON orders.o_orderkey = lineitem.l_orderkey
WHERE orders.o_custkey IS NOT NULL
  AND lineitem.l_shipdate >= DATE '{{start_date}}'
  AND lineitem.l_shipdate < DATE '{{end_date}}'
GROUP BY orders.o_custkey;
