-- uses: route_daily_grid_top30
WITH ctx AS (
  SELECT route, CAST(legs AS DOUBLE) AS y, 1 - row_number() OVER (PARTITION BY route ORDER BY booking_day DESC) AS step
  FROM route_daily_grid_top30
),
c AS (SELECT * FROM ctx WHERE step > -21),
e AS (SELECT route, max_by(y, step) AS y0, min_by(y, step) AS yf, min(step) AS s0,
             sum(CASE WHEN step > -7 THEN y END) / 7 AS recent_avg FROM c GROUP BY route),
f AS (
  SELECT route, recent_avg,
         sum(greatest(y0 + h.step * CASE WHEN s0 < 0 THEN (y0 - yf) / (-s0) ELSE 0 END, 0)) / 14 AS forecast_avg
  FROM e, range(1, 15) AS h(step) GROUP BY route, recent_avg
)
SELECT route, recent_avg, forecast_avg, (forecast_avg - recent_avg) / (recent_avg + 1e-6) AS growth,
       CASE WHEN (forecast_avg - recent_avg) / (recent_avg + 1e-6) >= 0.12 THEN 'expand_capacity'
            WHEN (forecast_avg - recent_avg) / (recent_avg + 1e-6) <= -0.12 THEN 'monitor_decline' ELSE 'maintain' END AS priority
FROM f
