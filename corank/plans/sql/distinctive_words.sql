-- Words more frequent in a corpus than in all others together, by log-likelihood ratio.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (SELECT corpus, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines),
counts AS (
  SELECT corpus, word, count(*)::DOUBLE AS a FROM toks
  WHERE word NOT IN (SELECT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL)
  GROUP BY corpus, word),
sides AS (
  SELECT corpus, word, a, sum(a) OVER (PARTITION BY word) - a AS b,
    sum(a) OVER (PARTITION BY corpus) AS big_a, sum(a) OVER () - sum(a) OVER (PARTITION BY corpus) AS big_b
  FROM counts),
expected AS (
  SELECT *, big_a * (a + b) / (big_a + big_b) AS e1, big_b * (a + b) / (big_a + big_b) AS e2
  FROM sides WHERE big_b > 0),
scored AS (
  SELECT *, 2 * (a * ln(a / e1) + CASE WHEN b > 0 THEN b * ln(b / e2) ELSE 0 END) AS score
  FROM expected WHERE a > e1)
SELECT corpus, word, a::BIGINT AS occurrences, b::BIGINT AS elsewhere, score FROM scored WHERE score >= 10.83
