-- Ten rank steps over the customer-to-bulk-part graph.
WITH RECURSIVE
e AS (
  SELECT CAST(o_custkey AS VARCHAR) AS src, CAST(l_partkey AS VARCHAR) AS dst
  FROM orders JOIN lineitem ON o_orderkey = l_orderkey
  WHERE l_quantity >= 47 AND l_partkey IS NOT NULL AND o_custkey IN (SELECT c_custkey FROM customer)),
d AS (SELECT DISTINCT CAST(c_custkey AS VARCHAR) AS page FROM customer WHERE c_custkey IS NOT NULL),
v AS (SELECT page FROM d UNION SELECT dst FROM e),
w AS (
  SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e
  UNION ALL SELECT page, page, NULL FROM v),
r(i, page, rank) AS (
  SELECT 0, page, CAST(1 AS DOUBLE) FROM v
  UNION ALL
  SELECT i + 1, dst, CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM d)
                   + CAST(0.85 AS DOUBLE) * coalesce(sum(rank / deg), 0)
  FROM r JOIN w ON page = src WHERE i < 10 GROUP BY i, dst)
SELECT page, rank FROM r WHERE i = 10
