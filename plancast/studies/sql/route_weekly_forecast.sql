-- uses: route_daily_grid_top30
WITH ctx AS (
  SELECT route, CAST(legs AS DOUBLE) AS y, 1 - row_number() OVER (PARTITION BY route ORDER BY booking_day DESC) AS step,
         max(booking_day) OVER (PARTITION BY route) AS anchor
  FROM route_daily_grid_top30
),
c AS (SELECT * FROM ctx WHERE step > -21),
n AS (SELECT route, count(*) AS n_ctx, avg(CASE WHEN step > -7 THEN y END) AS mean7 FROM c GROUP BY route)
SELECT c.route, c.anchor, h.step, CAST(c.anchor + CAST(h.step AS INTEGER) AS DATE) AS date, n.mean7,
       max(CASE WHEN c.step = CASE WHEN n.n_ctx < 7 THEN 0 ELSE ((h.step - 1) % 7) - 6 END THEN c.y END) AS point,
       min(CASE WHEN (n.n_ctx < 7 AND c.step = 0) OR (n.n_ctx >= 7 AND (c.step - ((h.step - 1) % 7) + 6) % 7 = 0) THEN c.y END) AS q10,
       max(CASE WHEN (n.n_ctx < 7 AND c.step = 0) OR (n.n_ctx >= 7 AND (c.step - ((h.step - 1) % 7) + 6) % 7 = 0) THEN c.y END) AS q90
FROM c JOIN n ON c.route = n.route, range(1, 15) AS h(step)
GROUP BY c.route, c.anchor, h.step, n.mean7
