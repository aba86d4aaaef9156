-- uses: retail_stage_refresh, retail_trailing_stats
WITH a AS (SELECT max(date) AS anchor FROM retail_stage_refresh),
fi AS (SELECT store_nbr, item_nbr, min(date) AS f FROM retail_stage_refresh GROUP BY 1, 2),
ctx AS (
  SELECT fi.store_nbr, fi.item_nbr, CAST(d.day AS DATE) - a.anchor AS step, coalesce(s.unit_sales, 0.0) AS y
  FROM fi CROSS JOIN a,
       LATERAL (SELECT unnest(generate_series(greatest(fi.f, a.anchor - 27), a.anchor, INTERVAL 1 DAY)) AS day) d
  LEFT JOIN retail_stage_refresh s ON s.store_nbr = fi.store_nbr AND s.item_nbr = fi.item_nbr AND s.date = CAST(d.day AS DATE)
),
n AS (SELECT store_nbr, item_nbr, count(*) AS n_ctx FROM ctx GROUP BY 1, 2),
fc AS (
  SELECT c.store_nbr, c.item_nbr, h.step,
         max(CASE WHEN c.step = CASE WHEN n.n_ctx < 7 THEN 0 ELSE ((h.step - 1) % 7) - 6 END THEN c.y END) AS point,
         max(CASE WHEN (n.n_ctx < 7 AND c.step = 0) OR (n.n_ctx >= 7 AND (c.step - ((h.step - 1) % 7) + 6) % 7 = 0) THEN c.y END) AS q90
  FROM ctx c JOIN n ON n.store_nbr = c.store_nbr AND n.item_nbr = c.item_nbr, range(1, 31) AS h(step)
  GROUP BY c.store_nbr, c.item_nbr, h.step
),
s AS (
  SELECT store_nbr, item_nbr, sum(CASE WHEN step <= 7 THEN point END) AS s50, sum(CASE WHEN step <= 7 THEN q90 END) AS s90,
         sum(point) AS point_30
  FROM fc GROUP BY 1, 2
),
p AS (
  SELECT s.*, greatest(s.s90 - s.s50, 0) AS safety, t.mean14 * 7 * 0.6 AS on_hand,
         s.s50 + 1.64 * greatest(s.s90 - s.s50, 0) AS reorder_point
  FROM s LEFT JOIN retail_trailing_stats t ON t.store_nbr = s.store_nbr AND t.item_nbr = s.item_nbr
)
SELECT p.store_nbr, p.item_nbr, coalesce(i.family, 'unknown') AS family,
       CASE WHEN i.perishable = 1 THEN 1.25 ELSE 1.0 END AS weight,
       printf('WH_%02d', ((coalesce(st.cluster, -1) % 5) + 5) % 5) AS warehouse,
       p.point_30, p.safety, p.on_hand, p.reorder_point, greatest(p.reorder_point - p.on_hand, 0) AS order_qty
FROM p LEFT JOIN item_master i ON i.item_nbr = p.item_nbr LEFT JOIN store_master st ON st.store_nbr = p.store_nbr
