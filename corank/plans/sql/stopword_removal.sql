-- Tokens that are not sw4 entries.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (
  SELECT line_id, corpus, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
sw AS (SELECT DISTINCT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT word FROM sw))
SELECT line_id, corpus, position, token FROM kept
