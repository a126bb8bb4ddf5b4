-- Ranked common words of web_crawl and forum_posts under sw4.
WITH lines AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines),
toks AS (
  SELECT line_id, corpus, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)),
sw AS (SELECT DISTINCT word FROM stopword_lines WHERE list_name = 'sw4' AND word IS NOT NULL),
kept AS (SELECT * FROM toks WHERE token NOT IN (SELECT word FROM sw)),
freq AS (
  SELECT token AS word,
         count(*) FILTER (WHERE corpus = 'web_crawl') AS count1,
         count(*) FILTER (WHERE corpus = 'forum_posts') AS count2
  FROM kept WHERE corpus IN ('web_crawl', 'forum_posts') GROUP BY token),
common AS (SELECT word, least(count1, count2) AS common_count FROM freq WHERE count1 > 0 AND count2 > 0)
SELECT common_count, word FROM common ORDER BY common_count DESC, word
