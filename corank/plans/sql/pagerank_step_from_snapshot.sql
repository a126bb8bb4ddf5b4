-- One rank step from the last complete state of every unfinished run.
WITH s AS (SELECT DISTINCT line_id, run_id, step, line FROM rank_snapshots),
p AS (
  SELECT line_id, run_id, step, f[1] AS page, TRY_CAST(f[2] AS DOUBLE) AS rank, f[3:] AS links
  FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM s) WHERE len(f) >= 2),
valid AS (SELECT * FROM p WHERE rank IS NOT NULL),
st AS (
  SELECT v.run_id, v.line_id, v.page, v.rank, v.links FROM valid v
  JOIN rank_runs r ON v.run_id = r.run_id AND v.step = r.completed_steps),
bad AS (SELECT run_id FROM st GROUP BY run_id HAVING count(*) > count(DISTINCT page)),
runs AS (
  SELECT run_id, n_pages, completed_steps FROM rank_runs
  WHERE completed_steps < iterations AND run_id NOT IN (SELECT run_id FROM bad)),
s2 AS (SELECT st.* FROM st JOIN runs USING (run_id)),
fan AS (SELECT run_id, page AS src, rank / len(links) AS credit, unnest(links) AS target FROM s2),
sums AS (SELECT run_id, target AS page, sum(credit) AS credit_sum FROM fan GROUP BY run_id, target),
pages AS (SELECT run_id, page FROM s2 UNION SELECT run_id, page FROM sums)
SELECT p.run_id, CAST(r.completed_steps + 1 AS INTEGER) AS step, p.page,
       CAST(0.15 AS DOUBLE) / r.n_pages + CAST(0.85 AS DOUBLE) * coalesce(s.credit_sum, 0) AS rank,
       coalesce(s2.links, CAST([] AS VARCHAR[])) AS links
FROM pages p JOIN runs r ON p.run_id = r.run_id
LEFT JOIN sums s ON s.run_id = p.run_id AND s.page = p.page
LEFT JOIN s2 ON s2.run_id = p.run_id AND s2.page = p.page
