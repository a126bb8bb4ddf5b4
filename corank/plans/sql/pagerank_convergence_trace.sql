-- Per step: pages, total rank and largest change.
WITH RECURSIVE l AS (SELECT DISTINCT line_id, file_path, line FROM adjacency_lines),
c AS (SELECT line_id, file_path, line, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM l),
ok AS (
  SELECT line_id, f[1] AS page, f[2:] AS links FROM c
  WHERE line IS NOT NULL AND len(f) > 0 AND NOT regexp_matches(line, '^[ \t\n\r\x0B\f]')),
adj AS (SELECT page, flatten(list(links ORDER BY line_id)) AS links FROM ok GROUP BY page),
e AS (SELECT page AS src, unnest(links) AS dst FROM ok),
d AS (SELECT page FROM adj),
v AS (SELECT page FROM d UNION SELECT dst FROM e),
w AS (
  SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e
  UNION ALL SELECT page, page, NULL FROM v),
r(i, page, rank) AS (
  SELECT 0, page, CAST(1 AS DOUBLE) FROM v
  UNION ALL
  SELECT i + 1, dst, CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM d)
                   + CAST(0.85 AS DOUBLE) * coalesce(sum(rank / deg), 0)
  FROM r JOIN w ON page = src WHERE i < 10 GROUP BY i, dst),
h AS (
  SELECT 0 AS step, page, CAST(1 AS DOUBLE) AS rank FROM d
  UNION ALL SELECT i, page, rank FROM r WHERE i >= 1)
SELECT CAST(cur.step AS INTEGER) AS step, count(*) AS pages, sum(cur.rank) AS total_rank,
       max(abs(cur.rank - coalesce(prev.rank, 0))) AS max_change
FROM h cur LEFT JOIN h prev ON prev.step = cur.step - 1 AND prev.page = cur.page
WHERE cur.step >= 1 GROUP BY cur.step ORDER BY step
