-- Comparison requests naming a stopword list that has no rows.
SELECT request_id, 'unknown_stopword_list' AS reason
FROM compare_requests
WHERE stopword_list IS NOT NULL AND stopword_list NOT IN (SELECT list_name FROM stopword_lines)
