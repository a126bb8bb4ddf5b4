-- Token occurrences each sw4 entry removes per corpus.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (
  SELECT line_id, corpus, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
sw AS (SELECT DISTINCT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT word FROM sw)),
corpora AS (SELECT DISTINCT corpus FROM corpus_lines),
hits AS (SELECT corpus, token AS word, count(*) AS removed FROM toks WHERE token IN (SELECT word FROM sw) GROUP BY corpus, token)
SELECT c.corpus, s.word, coalesce(h.removed, 0) AS removed
FROM corpora c CROSS JOIN sw s LEFT JOIN hits h ON h.corpus = c.corpus AND h.word = s.word
