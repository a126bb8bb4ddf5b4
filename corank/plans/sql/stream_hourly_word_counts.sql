-- Occurrences per corpus, hour of writing and word.
WITH lines AS (SELECT DISTINCT line_id, corpus, text, written_at FROM corpus_lines WHERE written_at IS NOT NULL),
toks AS (
  SELECT line_id, corpus, written_at, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, written_at, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
sw AS (SELECT DISTINCT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT word FROM sw))
SELECT corpus, date_trunc('hour', written_at) AS hour, token AS word, count(*) AS occurrences
FROM kept GROUP BY ALL
