-- uses: retail_daily_grid
SELECT store_nbr, item_nbr, max(date) AS last_date,
       avg(CASE WHEN rn <= 14 THEN y END) AS mean14, sum(CASE WHEN rn <= 7 THEN y END) AS sum7,
       max(CASE WHEN rn <= 7 THEN y END) AS max7, max(CASE WHEN rn = 1 THEN y END) AS last_value, median(y) AS median_all
FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr, item_nbr ORDER BY date DESC) AS rn FROM retail_daily_grid)
GROUP BY store_nbr, item_nbr
