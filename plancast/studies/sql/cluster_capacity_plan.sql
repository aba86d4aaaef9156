-- uses: server_cpu_grid
WITH ctx AS (
  SELECT server_id, cpu_pct AS y, 1 - row_number() OVER (PARTITION BY server_id ORDER BY ts DESC) AS step,
         max(ts) OVER (PARTITION BY server_id) AS anchor
  FROM server_cpu_grid
),
c AS (SELECT * FROM ctx WHERE step > -576),
n AS (SELECT server_id, count(*) AS n_ctx FROM c GROUP BY server_id),
fc AS (
  SELECT c.server_id, h.step,
         max(CASE WHEN c.step = CASE WHEN n.n_ctx < 288 THEN 0 ELSE h.step - 288 END THEN c.y END) AS point,
         max(CASE WHEN (n.n_ctx < 288 AND c.step = 0) OR (n.n_ctx >= 288 AND c.step IN (h.step - 288, h.step - 576)) THEN c.y END) AS q90
  FROM c JOIN n ON c.server_id = n.server_id, range(1, 289) AS h(step)
  GROUP BY c.server_id, h.step
),
k AS (SELECT count(DISTINCT server_id) AS servers, min(anchor) + INTERVAL 5 MINUTE AS t0 FROM ctx),
per AS (SELECT step, avg(point) AS mean_point, avg(q90) AS mean_q90 FROM fc GROUP BY step),
p AS (
  SELECT CAST(per.step AS INTEGER) AS step, k.t0 + to_minutes(CAST(5 * (per.step - 1) AS BIGINT)) AS ts, k.servers,
         per.mean_point, per.mean_q90,
         CAST(greatest(ceil((k.servers * per.mean_q90 / 100) / 0.60), 1) AS INTEGER) AS instances
  FROM per, k
)
SELECT step, ts, servers, mean_point, mean_q90, instances, least(mean_q90 * servers / instances, 100) AS scaled_q90 FROM p
