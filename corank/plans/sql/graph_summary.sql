-- One-row profile of the adjacency input.
WITH l AS (SELECT DISTINCT line_id, file_path, line FROM adjacency_lines),
c AS (SELECT line_id, file_path, line, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM l),
ok AS (
  SELECT line_id, f[1] AS page, f[2:] AS links FROM c
  WHERE line IS NOT NULL AND len(f) > 0 AND NOT regexp_matches(line, '^[ \t\n\r\x0B\f]')),
adj AS (SELECT page, flatten(list(links ORDER BY line_id)) AS links FROM ok GROUP BY page),
e AS (SELECT page AS src, unnest(links) AS dst FROM ok),
stats AS (SELECT dst AS page, count(*) AS in_links, count(DISTINCT src) AS in_sources FROM e GROUP BY dst),
pl AS (SELECT page, count(*) AS n_lines, sum(len(links)) AS n_links FROM ok GROUP BY page),
pairs AS (SELECT src, dst, count(*) AS n FROM e GROUP BY src, dst)
SELECT
  (SELECT count(*) FROM c) AS lines,
  (SELECT count(*) FROM c WHERE line IS NULL OR len(f) = 0) AS skipped_lines,
  (SELECT count(*) FROM c WHERE line IS NOT NULL AND len(f) > 0 AND regexp_matches(line, '^[ \t\n\r\x0B\f]')) AS malformed_lines,
  (SELECT count(*) FROM pl) AS n_pages,
  (SELECT count(*) FROM pl WHERE n_lines > 1) AS repeat_declared,
  (SELECT coalesce(sum(n_links), 0) FROM pl) AS links,
  (SELECT count(*) FROM pl WHERE n_links = 0) AS dangling,
  (SELECT count(*) FROM (SELECT DISTINCT dst FROM e) t WHERE dst NOT IN (SELECT page FROM adj)) AS target_only,
  (SELECT coalesce(sum(n), 0) FROM pairs WHERE src = dst) AS self_links,
  (SELECT coalesce(sum(n - 1), 0) FROM pairs) AS repeated_links
