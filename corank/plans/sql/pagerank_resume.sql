-- Every resumable stopped run finished from its last complete state.
WITH RECURSIVE s AS (SELECT DISTINCT line_id, run_id, step, line FROM rank_snapshots),
p AS (
  SELECT line_id, run_id, step, f[1] AS page, TRY_CAST(f[2] AS DOUBLE) AS rank, f[3:] AS links
  FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM s) WHERE len(f) >= 2),
valid AS (SELECT * FROM p WHERE rank IS NOT NULL),
st AS (
  SELECT v.run_id, v.line_id, v.page, v.rank, v.links FROM valid v
  JOIN rank_runs r ON v.run_id = r.run_id AND v.step = r.completed_steps),
bad AS (SELECT run_id FROM st GROUP BY run_id HAVING count(*) > count(DISTINCT page)),
ok_runs AS (
  SELECT run_id, n_pages, iterations - completed_steps AS remaining FROM rank_runs
  WHERE run_id IN (SELECT run_id FROM st) AND run_id NOT IN (SELECT run_id FROM bad)),
s2 AS (SELECT * FROM st WHERE run_id IN (SELECT run_id FROM ok_runs)),
e AS (SELECT run_id, page AS src, unnest(links) AS dst FROM s2),
v AS (SELECT run_id, page FROM s2 UNION SELECT run_id, dst FROM e),
w AS (
  SELECT run_id, src, dst, count(*) OVER (PARTITION BY run_id, src) AS deg FROM e
  UNION ALL SELECT run_id, page, page, NULL FROM v),
start AS (
  SELECT run_id, page, rank FROM s2
  UNION ALL
  SELECT run_id, page, CAST(0 AS DOUBLE) FROM v WHERE (run_id, page) NOT IN (SELECT run_id, page FROM s2)),
r(i, run_id, page, rank) AS (
  SELECT 0, run_id, page, rank FROM start
  UNION ALL
  SELECT r.i + 1, w.run_id, w.dst,
         CAST(0.15 AS DOUBLE) / o.n_pages + CAST(0.85 AS DOUBLE) * coalesce(sum(r.rank / w.deg), 0)
  FROM r JOIN w ON r.run_id = w.run_id AND r.page = w.src JOIN ok_runs o ON o.run_id = r.run_id
  WHERE r.i < o.remaining GROUP BY r.i, w.run_id, w.dst, o.n_pages)
SELECT s2.run_id, s2.page, s2.rank FROM s2 JOIN ok_runs o ON s2.run_id = o.run_id WHERE o.remaining <= 0
UNION ALL
SELECT r.run_id, r.page, r.rank FROM r JOIN ok_runs o ON r.run_id = o.run_id WHERE o.remaining > 0 AND r.i = o.remaining
