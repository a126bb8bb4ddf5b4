-- Valid rank-state lines parsed.
WITH s AS (SELECT DISTINCT line_id, run_id, step, line FROM rank_snapshots),
p AS (
  SELECT line_id, run_id, step, f[1] AS page, TRY_CAST(f[2] AS DOUBLE) AS rank, f[3:] AS links
  FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM s) WHERE len(f) >= 2),
valid AS (SELECT * FROM p WHERE rank IS NOT NULL),
st AS (
  SELECT v.run_id, v.line_id, v.page, v.rank, v.links FROM valid v
  JOIN rank_runs r ON v.run_id = r.run_id AND v.step = r.completed_steps)
SELECT line_id, run_id, step, page, rank, links FROM valid
