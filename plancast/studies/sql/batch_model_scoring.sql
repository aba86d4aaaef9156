-- uses: retail_daily_grid
-- The packaged stand-in model over each series' last 256 days: for step s, the mean and deciles of
-- the same-phase values among the last four seasons (weekly phases when the context holds a week,
-- else one phase).  Scoring z-scored contexts and rescaling gives the same values, since means and
-- interpolated quantiles follow an affine change of scale.
WITH g AS (
  SELECT store_nbr, item_nbr, date, y,
         row_number() OVER (PARTITION BY store_nbr, item_nbr ORDER BY date DESC) AS rn
  FROM retail_daily_grid
),
ctx AS (SELECT * FROM g WHERE rn <= 256),
lens AS (
  SELECT store_nbr, item_nbr, max(date) AS anchor, CASE WHEN count(*) >= 7 THEN 7 ELSE 1 END AS m
  FROM ctx GROUP BY store_nbr, item_nbr
),
tail AS (
  SELECT c.store_nbr, c.item_nbr, c.y, l.m, l.anchor, (l.m - c.rn % l.m) % l.m AS phase
  FROM ctx c JOIN lens l ON l.store_nbr = c.store_nbr AND l.item_nbr = c.item_nbr
  WHERE c.rn <= l.m * 4
),
phases AS (
  SELECT store_nbr, item_nbr, phase, avg(y) AS mean,
         quantile_cont(y, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
  FROM tail GROUP BY store_nbr, item_nbr, phase
),
steps AS (
  SELECT l.store_nbr, l.item_nbr, l.anchor, s.step, p.mean, p.q
  FROM lens l CROSS JOIN range(1, 31) AS s(step)
  JOIN phases p ON p.store_nbr = l.store_nbr AND p.item_nbr = l.item_nbr AND p.phase = (s.step - 1) % l.m
)
SELECT store_nbr, item_nbr, anchor,
       list(mean ORDER BY step) AS point,
       list(list_concat([mean], q) ORDER BY step) AS quantiles
FROM steps GROUP BY store_nbr, item_nbr, anchor
