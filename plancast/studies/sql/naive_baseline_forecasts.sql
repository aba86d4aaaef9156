-- uses: backtest_windows
WITH ctx AS (SELECT atm_id, anchor_date, count(*) AS n_ctx FROM backtest_windows WHERE step <= 0 GROUP BY atm_id, anchor_date),
h AS (SELECT c.atm_id, c.anchor_date, c.n_ctx, s.step FROM ctx c, range(1, 31) AS s(step)),
nv AS (
  SELECT h.atm_id, 'naive' AS model, h.anchor_date, h.step, w.y AS point
  FROM h JOIN backtest_windows w ON w.atm_id = h.atm_id AND w.anchor_date = h.anchor_date AND w.step = 0
),
sn AS (
  SELECT h.atm_id, 'seasonal_naive' AS model, h.anchor_date, h.step, w.y AS point
  FROM h JOIN backtest_windows w ON w.atm_id = h.atm_id AND w.anchor_date = h.anchor_date
   AND w.step = CASE WHEN h.n_ctx < 7 THEN 0 ELSE ((h.step - 1) % 7) - 7 + 1 END
)
SELECT atm_id, model, anchor_date, CAST(step AS INTEGER) AS step, CAST(anchor_date + CAST(step AS INTEGER) AS DATE) AS date, point,
       CAST(NULL AS DOUBLE) AS q10, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q90
FROM (SELECT * FROM nv UNION ALL SELECT * FROM sn)
