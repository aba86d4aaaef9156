-- uses: atm_daily_clean, atm_weekday_median_fill, backtest_anchors_offset
-- Seasonal-naive (m = 7, H = 30) error with gaps filled from the whole series against
-- gaps filled from observed days up to the anchor, scored on observed future days.
WITH a AS (SELECT atm_id, anchor_date FROM backtest_anchors_offset WHERE valid),
seen AS (
  SELECT a.atm_id, a.anchor_date, c.date, c.withdrawals
  FROM a JOIN atm_daily_clean c ON c.atm_id = a.atm_id AND c.date <= a.anchor_date
  WHERE c.withdrawals IS NOT NULL
),
mwd AS (SELECT atm_id, anchor_date, isodow(date) AS wd, median(withdrawals) AS mwd FROM seen GROUP BY atm_id, anchor_date, isodow(date)),
mall AS (SELECT atm_id, anchor_date, median(withdrawals) AS m FROM seen GROUP BY atm_id, anchor_date),
ctx AS (
  SELECT a.atm_id, a.anchor_date, CAST(f.date - a.anchor_date AS INTEGER) AS step, f.withdrawals AS y_whole,
         CASE WHEN f.filled THEN coalesce(mwd.mwd, mall.m) ELSE f.withdrawals END AS y_context
  FROM a JOIN atm_weekday_median_fill f ON f.atm_id = a.atm_id AND f.date BETWEEN a.anchor_date - 6 AND a.anchor_date
  LEFT JOIN mwd ON mwd.atm_id = a.atm_id AND mwd.anchor_date = a.anchor_date AND mwd.wd = isodow(f.date)
  LEFT JOIN mall ON mall.atm_id = a.atm_id AND mall.anchor_date = a.anchor_date
),
fut AS (
  SELECT a.atm_id, a.anchor_date, CAST(f.date - a.anchor_date AS INTEGER) AS step, f.withdrawals AS actual
  FROM a JOIN atm_weekday_median_fill f ON f.atm_id = a.atm_id AND f.date BETWEEN a.anchor_date + 1 AND a.anchor_date + 30
  WHERE NOT f.filled
)
SELECT fut.atm_id, fut.anchor_date, count(*) AS rows,
       avg(abs(c.y_whole - fut.actual)) AS mae_whole,
       avg(abs(c.y_context - fut.actual)) AS mae_context,
       avg(abs(c.y_context - fut.actual)) - avg(abs(c.y_whole - fut.actual)) AS gap
FROM fut JOIN ctx c ON c.atm_id = fut.atm_id AND c.anchor_date = fut.anchor_date AND c.step = ((fut.step - 1) % 7) - 6
GROUP BY fut.atm_id, fut.anchor_date
