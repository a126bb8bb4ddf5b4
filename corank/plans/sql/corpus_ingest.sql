-- The deduplicated corpus line table.
SELECT DISTINCT line_id, corpus, file_path, line_no, text, written_at, arrived_at FROM corpus_lines
