-- uses: backtest_windows
-- Trend plus weekly intercepts fitted to each window's context (weekly phases when the context
-- holds at least two weeks, else one phase), residual deciles widened by sqrt(1 + h/n), deciles
-- sorted and floored at 0 (with the mean) when the context is non-negative; point = q50.
WITH ctx AS (
  SELECT atm_id, anchor_date, CAST(step AS DOUBLE) AS t, y FROM backtest_windows WHERE step <= 0 AND y IS NOT NULL
),
n AS (
  SELECT atm_id, anchor_date, count(*) AS n, CASE WHEN count(*) >= 14 THEN 7 ELSE 1 END AS m, min(y) AS ymin
  FROM ctx GROUP BY atm_id, anchor_date
),
c AS (
  SELECT ctx.*, n.n, n.m, ((CAST(ctx.t AS BIGINT) % n.m) + n.m) % n.m AS phase
  FROM ctx JOIN n ON n.atm_id = ctx.atm_id AND n.anchor_date = ctx.anchor_date
),
ph AS (SELECT atm_id, anchor_date, phase, avg(t) AS tbar, avg(y) AS ybar FROM c GROUP BY atm_id, anchor_date, phase),
cp AS (
  SELECT c.*, ph.tbar, ph.ybar FROM c JOIN ph ON ph.atm_id = c.atm_id AND ph.anchor_date = c.anchor_date AND ph.phase = c.phase
),
sl AS (
  SELECT atm_id, anchor_date,
         CASE WHEN sum((t - tbar) * (t - tbar)) > 0 THEN sum((t - tbar) * (y - ybar)) / sum((t - tbar) * (t - tbar)) ELSE 0 END AS b
  FROM cp GROUP BY atm_id, anchor_date
),
pc AS (
  SELECT cp.atm_id, cp.anchor_date,
         quantile_cont(cp.y - (cp.ybar + sl.b * (cp.t - cp.tbar)), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS pct
  FROM cp JOIN sl ON sl.atm_id = cp.atm_id AND sl.anchor_date = cp.anchor_date
  GROUP BY cp.atm_id, cp.anchor_date
),
f AS (
  SELECT n.atm_id, n.anchor_date, s.step, n.ymin,
         ph.ybar + sl.b * (s.step - ph.tbar) AS fit,
         sqrt(1 + CAST(s.step AS DOUBLE) / n.n) AS widen, pc.pct
  FROM n CROSS JOIN range(1, 31) AS s(step)
  JOIN sl ON sl.atm_id = n.atm_id AND sl.anchor_date = n.anchor_date
  JOIN pc ON pc.atm_id = n.atm_id AND pc.anchor_date = n.anchor_date
  LEFT JOIN ph ON ph.atm_id = n.atm_id AND ph.anchor_date = n.anchor_date AND ph.phase = s.step % n.m
),
q AS (SELECT *, list_sort(list_transform(range(1, 10), lambda i: fit + pct[i] * widen)) AS qs FROM f)
SELECT atm_id, anchor_date, CAST(step AS INTEGER) AS step, CAST(anchor_date + CAST(step AS INTEGER) AS DATE) AS date,
       CASE WHEN ymin >= 0 THEN greatest(qs[5], 0.0) ELSE qs[5] END AS point,
       CASE WHEN ymin >= 0 THEN greatest(fit, 0.0) ELSE fit END AS mean,
       CASE WHEN ymin >= 0 THEN greatest(qs[1], 0.0) ELSE qs[1] END AS q10,
       CASE WHEN ymin >= 0 THEN greatest(qs[2], 0.0) ELSE qs[2] END AS q20,
       CASE WHEN ymin >= 0 THEN greatest(qs[3], 0.0) ELSE qs[3] END AS q30,
       CASE WHEN ymin >= 0 THEN greatest(qs[4], 0.0) ELSE qs[4] END AS q40,
       CASE WHEN ymin >= 0 THEN greatest(qs[5], 0.0) ELSE qs[5] END AS q50,
       CASE WHEN ymin >= 0 THEN greatest(qs[6], 0.0) ELSE qs[6] END AS q60,
       CASE WHEN ymin >= 0 THEN greatest(qs[7], 0.0) ELSE qs[7] END AS q70,
       CASE WHEN ymin >= 0 THEN greatest(qs[8], 0.0) ELSE qs[8] END AS q80,
       CASE WHEN ymin >= 0 THEN greatest(qs[9], 0.0) ELSE qs[9] END AS q90
FROM q
