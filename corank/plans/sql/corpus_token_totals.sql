-- Per-corpus line, token and distinct-word totals before and after sw4 removal.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (
  SELECT line_id, corpus, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
sw AS (SELECT DISTINCT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT word FROM sw)),
lt AS (
  SELECT corpus, count(*) AS lines,
         count(*) FILTER (WHERE text IS NULL OR len(regexp_extract_all(text, '[^ \t\n\r\f]+')) = 0) AS blank_lines
  FROM lines GROUP BY corpus),
tt AS (
  SELECT corpus, count(*) AS tokens, count(DISTINCT token) AS distinct_words FROM toks GROUP BY corpus),
kt AS (
  SELECT corpus, count(*) AS tokens_kept, count(DISTINCT token) AS distinct_kept FROM kept GROUP BY corpus)
SELECT lt.corpus, lt.lines, lt.blank_lines,
       coalesce(tt.tokens, 0) AS tokens, coalesce(tt.distinct_words, 0) AS distinct_words,
       coalesce(kt.tokens_kept, 0) AS tokens_kept, coalesce(kt.distinct_kept, 0) AS distinct_kept
FROM lt LEFT JOIN tt USING (corpus) LEFT JOIN kt USING (corpus)
