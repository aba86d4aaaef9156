-- uses: server_cpu_clean
WITH f AS (SELECT server_id, min(ts) AS first_ts, max(ts) AS last_ts FROM server_cpu_clean GROUP BY server_id),
obs AS (
  SELECT c.server_id, (epoch_us(c.ts) - epoch_us(f.first_ts)) // 300000000 AS pos, c.cpu_pct AS v
  FROM server_cpu_clean c JOIN f ON c.server_id = f.server_id
  WHERE (epoch_us(c.ts) - epoch_us(f.first_ts)) % 300000000 = 0
),
grid AS (SELECT server_id, first_ts, unnest(range(0, (epoch_us(last_ts) - epoch_us(first_ts)) // 300000000 + 1)) AS pos FROM f),
j AS (SELECT g.server_id, g.first_ts, g.pos, o.v FROM grid g LEFT JOIN obs o ON o.server_id = g.server_id AND o.pos = g.pos),
w AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp, last_value(v IGNORE NULLS) OVER fw AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np, first_value(v IGNORE NULLS) OVER bw AS nv
  FROM j
  WINDOW fw AS (PARTITION BY server_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY server_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
x AS (
  SELECT server_id, first_ts + to_minutes(CAST(5 * pos AS BIGINT)) AS ts,
         coalesce(v, CASE WHEN pp IS NOT NULL AND np IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp) END, pv, nv) AS y,
         v IS NULL AS filled
  FROM w
)
SELECT server_id, ts, CASE WHEN y < 0 THEN 0.0 WHEN y > 100 THEN 100.0 ELSE y END AS cpu_pct, filled FROM x
