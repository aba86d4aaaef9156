-- uses: retail_stage_refresh
WITH a AS (SELECT max(date) - 30 AS anchor FROM retail_stage_refresh),
started AS (SELECT store_nbr, item_nbr FROM retail_stage_refresh, a GROUP BY store_nbr, item_nbr, a.anchor HAVING min(date) <= a.anchor),
act AS (
  SELECT s.store_nbr, s.item_nbr, s.date - a.anchor AS step, s.unit_sales AS actual, a.anchor
  FROM retail_stage_refresh s CROSS JOIN a
  JOIN started k ON k.store_nbr = s.store_nbr AND k.item_nbr = s.item_nbr
  WHERE s.date > a.anchor AND s.date <= a.anchor + 30
),
p AS (
  SELECT act.*,
         coalesce((SELECT unit_sales FROM retail_stage_refresh d WHERE d.store_nbr = act.store_nbr AND d.item_nbr = act.item_nbr AND d.date = act.anchor), 0.0) AS naive,
         coalesce((SELECT unit_sales FROM retail_stage_refresh d WHERE d.store_nbr = act.store_nbr AND d.item_nbr = act.item_nbr
                   AND d.date = act.anchor - 6 + CAST((act.step - 1) % 7 AS INTEGER)), 0.0) AS seasonal
  FROM act
),
rows AS (
  SELECT p.*, CASE WHEN i.perishable = 1 THEN 1.25 ELSE 1.0 END AS w, m.model,
         CASE WHEN m.model = 'naive' THEN p.naive ELSE p.seasonal END AS point
  FROM p LEFT JOIN item_master i ON i.item_nbr = p.item_nbr, (VALUES ('naive'), ('seasonal_naive')) AS m(model)
)
SELECT model, CAST(h.horizon AS INTEGER) AS horizon, count(*) AS rows,
       sqrt(sum(w * power(ln(1 + greatest(point, 0)) - ln(1 + greatest(actual, 0)), 2)) / sum(w)) AS nwrmsle,
       CASE WHEN sum(abs(actual)) <> 0 THEN sum(abs(point - actual)) / sum(abs(actual)) END AS wmape
FROM rows, (VALUES (7), (14), (30)) AS h(horizon)
WHERE step <= h.horizon
GROUP BY model, h.horizon
