-- In-link occurrences and distinct linking pages of every page.
WITH l AS (SELECT DISTINCT line_id, file_path, line FROM adjacency_lines),
c AS (SELECT line_id, file_path, line, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM l),
ok AS (
  SELECT line_id, f[1] AS page, f[2:] AS links FROM c
  WHERE line IS NOT NULL AND len(f) > 0 AND NOT regexp_matches(line, '^[ \t\n\r\x0B\f]')),
adj AS (SELECT page, flatten(list(links ORDER BY line_id)) AS links FROM ok GROUP BY page),
e AS (SELECT page AS src, unnest(links) AS dst FROM ok),
stats AS (SELECT dst AS page, count(*) AS in_links, count(DISTINCT src) AS in_sources FROM e GROUP BY dst)
SELECT coalesce(a.page, s.page) AS page, a.page IS NOT NULL AS declared,
       coalesce(s.in_links, 0) AS in_links, coalesce(s.in_sources, 0) AS in_sources
FROM adj a FULL OUTER JOIN stats s ON a.page = s.page
