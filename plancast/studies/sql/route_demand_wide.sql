-- uses: route_daily_grid_top30
-- Days x top routes of daily legs, one column per route.
PIVOT (SELECT booking_day, route, legs FROM route_daily_grid_top30) ON route USING first(legs) GROUP BY booking_day
