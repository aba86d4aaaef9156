-- uses: retail_daily_grid
SELECT g.* FROM retail_daily_grid g
JOIN (SELECT DISTINCT store_nbr, item_nbr FROM retail_daily_grid ORDER BY store_nbr, item_nbr LIMIT 100) k
  ON k.store_nbr = g.store_nbr AND k.item_nbr = g.item_nbr
