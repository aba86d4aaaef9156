-- uses: warehouse_trim_censored
WITH ctx AS (SELECT day, CAST(orders AS DOUBLE) AS y, row_number() OVER (ORDER BY day DESC) AS rn, max(day) OVER () AS anchor FROM warehouse_trim_censored),
c AS (SELECT *, 1 - rn AS step FROM ctx WHERE rn <= 28),
n AS (SELECT count(*) AS n_ctx FROM c),
fc AS (
  SELECT c.anchor, h.step,
         max(CASE WHEN c.step = CASE WHEN n.n_ctx < 7 THEN 0 ELSE ((h.step - 1) % 7) - 6 END THEN c.y END) AS point,
         max(CASE WHEN (n.n_ctx < 7 AND c.step = 0) OR (n.n_ctx >= 7 AND (c.step - ((h.step - 1) % 7) + 6) % 7 = 0) THEN c.y END) AS q90
  FROM c, n, range(1, 31) AS h(step)
  GROUP BY c.anchor, h.step
)
SELECT CAST(anchor + CAST(step AS INTEGER) AS DATE) AS date, point, q90,
       0.045 * q90 AS labour_hours, CAST(ceil(0.045 * q90 / 7.5) AS INTEGER) AS staff,
       CAST(ceil(q90 / 14) AS INTEGER) AS picker_hours, CAST(ceil(q90 / 180) AS INTEGER) AS stations,
       8 * 7.5 / 0.045 - q90 AS capacity_gap,
       CASE WHEN 8 * 7.5 / 0.045 - q90 < 0 THEN 'high' ELSE 'normal' END AS delay_risk
FROM fc
