-- One row per declared page with its links in line order.
WITH l AS (SELECT DISTINCT line_id, file_path, line FROM adjacency_lines),
c AS (SELECT line_id, file_path, line, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM l),
ok AS (
  SELECT line_id, f[1] AS page, f[2:] AS links FROM c
  WHERE line IS NOT NULL AND len(f) > 0 AND NOT regexp_matches(line, '^[ \t\n\r\x0B\f]')),
adj AS (SELECT page, flatten(list(links ORDER BY line_id)) AS links FROM ok GROUP BY page)
SELECT page, links, CAST(len(links) AS BIGINT) AS n_links FROM adj
