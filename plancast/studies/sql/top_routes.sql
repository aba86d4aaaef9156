-- uses: route_daily_demand
SELECT route, total_legs, CAST(rk AS INTEGER) AS rank FROM (
  SELECT route, sum(legs) AS total_legs, row_number() OVER (ORDER BY sum(legs) DESC, route) AS rk
  FROM route_daily_demand GROUP BY route
) WHERE rk <= 30
