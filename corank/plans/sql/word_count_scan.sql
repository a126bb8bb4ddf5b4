-- Valid word<TAB>count lines parsed.
WITH cl AS (
  SELECT line_id, line, strpos(line, chr(9)) AS tab FROM count_lines),
parts AS (
  SELECT line_id, substr(line, 1, tab - 1) AS word, substr(line, tab + 1) AS rest FROM cl WHERE tab > 0),
valid AS (
  SELECT line_id, word, TRY_CAST(rest AS BIGINT) AS count FROM parts
  WHERE word <> '' AND regexp_matches(rest, '^[+-]?[0-9]+$') AND TRY_CAST(rest AS BIGINT) IS NOT NULL)
SELECT line_id, word, count FROM valid
