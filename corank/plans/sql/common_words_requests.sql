-- Common words of every runnable comparison request.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (
  SELECT line_id, corpus, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
swl AS (SELECT DISTINCT list_name, word FROM stopword_lines WHERE word IS NOT NULL),
req AS (
  SELECT * FROM compare_requests
  WHERE stopword_list IS NULL OR stopword_list IN (SELECT list_name FROM stopword_lines)),
cnt AS (SELECT corpus, token AS word, count(*) AS n FROM toks GROUP BY corpus, token),
lft AS (SELECT r.request_id, r.stopword_list, c.word, c.n AS c1 FROM req r JOIN cnt c ON c.corpus = r.left_corpus),
rgt AS (SELECT r.request_id, c.word, c.n AS c2 FROM req r JOIN cnt c ON c.corpus = r.right_corpus)
SELECT lft.request_id, lft.word, least(c1, c2) AS common_count
FROM lft JOIN rgt ON lft.request_id = rgt.request_id AND lft.word = rgt.word
WHERE NOT EXISTS (SELECT 1 FROM swl WHERE swl.list_name = lft.stopword_list AND swl.word = lft.word)
