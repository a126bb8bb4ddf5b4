-- Stopped rank runs whose last complete state cannot be resumed.
WITH s AS (SELECT DISTINCT line_id, run_id, step, line FROM rank_snapshots),
p AS (
  SELECT line_id, run_id, step, f[1] AS page, TRY_CAST(f[2] AS DOUBLE) AS rank
  FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM s) WHERE len(f) >= 2),
st AS (
  SELECT p.run_id, p.line_id, p.page FROM p
  JOIN rank_runs r ON p.run_id = r.run_id AND p.step = r.completed_steps
  WHERE p.rank IS NOT NULL),
per_run AS (SELECT run_id, count(*) AS n_lines, count(DISTINCT page) AS n_pages FROM st GROUP BY run_id)
SELECT r.run_id,
       CASE WHEN coalesce(pr.n_lines, 0) = 0 THEN 'no_valid_state_lines' ELSE 'page_on_two_lines' END AS reason
FROM rank_runs r LEFT JOIN per_run pr ON r.run_id = pr.run_id
WHERE coalesce(pr.n_lines, 0) = 0 OR pr.n_lines > pr.n_pages
