-- uses: route_daily_grid_top30
WITH e AS (SELECT route, count(*) AS n, min(booking_day) AS first_day FROM route_daily_grid_top30 GROUP BY route)
SELECT route, CAST(i AS INTEGER) AS i, CAST(n - 21 - 14 - i * 7 AS INTEGER) AS context_start,
       CAST(n - 21 - 14 - i * 7 + 20 AS INTEGER) AS anchor_pos,
       CAST(first_day + CAST(n - 21 - 14 - i * 7 + 20 AS INTEGER) AS DATE) AS anchor_date
FROM e, range(0, 6) AS r(i)
WHERE n - 21 - 14 - i * 7 >= 0
