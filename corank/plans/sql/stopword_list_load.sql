-- Exact stopword entries per list.
SELECT DISTINCT list_name, word FROM stopword_lines WHERE word IS NOT NULL
