-- Common words of even against odd doc_id documents, ten fixed stopwords.
WITH t AS (
  SELECT doc_id % 2 AS side, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents),
c AS (
  SELECT word, count(*) FILTER (WHERE side = 0) AS c1, count(*) FILTER (WHERE side = 1) AS c2
  FROM t
  WHERE word NOT IN ('the', 'of', 'and', 'to', 'a', 'in', 'is', 'that', 'for', 'it')
  GROUP BY word)
SELECT least(c1, c2) AS common_count, word FROM c WHERE c1 > 0 AND c2 > 0
ORDER BY common_count DESC, word
