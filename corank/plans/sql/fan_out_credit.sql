-- One credit row per link occurrence from the initial state.
WITH l AS (SELECT DISTINCT line_id, file_path, line FROM adjacency_lines),
c AS (SELECT line_id, file_path, line, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM l),
ok AS (
  SELECT line_id, f[1] AS page, f[2:] AS links FROM c
  WHERE line IS NOT NULL AND len(f) > 0 AND NOT regexp_matches(line, '^[ \t\n\r\x0B\f]')),
adj AS (SELECT page, flatten(list(links ORDER BY line_id)) AS links FROM ok GROUP BY page),
fan AS (
  SELECT page AS source, CAST(generate_subscripts(links, 1) AS INTEGER) AS link_index,
         unnest(links) AS target, CAST(1 AS DOUBLE) / len(links) AS credit
  FROM adj),
inb AS (SELECT target AS page, sum(credit) AS credit_sum FROM fan GROUP BY target)
SELECT source, link_index, target, credit FROM fan
