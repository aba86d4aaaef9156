-- uses: retail_daily_grid
SELECT store_nbr, item_nbr, CAST(count(*) AS INTEGER) AS n, min(date) AS first_date, max(date) AS last_date,
       list(date ORDER BY date) AS dates, list(y ORDER BY date) AS y, list(promo ORDER BY date) AS promo
FROM retail_daily_grid GROUP BY store_nbr, item_nbr
