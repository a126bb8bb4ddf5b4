-- Common-word counts for every pair of distinct corpora.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (
  SELECT line_id, corpus, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
sw AS (SELECT DISTINCT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT word FROM sw)),
cnt AS (SELECT corpus, token AS word, count(*) AS n FROM kept GROUP BY corpus, token)
SELECT a.corpus AS left_corpus, b.corpus AS right_corpus, a.word, least(a.n, b.n) AS common_count
FROM cnt a JOIN cnt b ON a.word = b.word AND a.corpus < b.corpus
