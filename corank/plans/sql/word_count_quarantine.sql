-- Word-count lines that do not parse, with the reason.
WITH cl AS (SELECT line_id, line, strpos(line, chr(9)) AS tab FROM count_lines),
parts AS (
  SELECT line_id, line, tab,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS word,
         CASE WHEN tab > 0 THEN substr(line, tab + 1) END AS rest
  FROM cl),
why AS (
  SELECT line_id, line,
         CASE WHEN line IS NULL OR tab = 0 THEN 'no_tab'
              WHEN word = '' THEN 'empty_word'
              WHEN NOT regexp_matches(rest, '^[+-]?[0-9]+$') THEN 'bad_count'
              WHEN TRY_CAST(rest AS BIGINT) IS NULL THEN 'count_out_of_range' END AS reason
  FROM parts)
SELECT line_id, line, reason FROM why WHERE reason IS NOT NULL
