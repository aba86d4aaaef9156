-- uses: atm_weekday_median_fill, backtest_anchors_offset
SELECT f.atm_id, a.anchor_date, CAST(f.date - a.anchor_date AS INTEGER) AS step, f.date, f.withdrawals AS y
FROM atm_weekday_median_fill f
JOIN backtest_anchors_offset a ON f.atm_id = a.atm_id AND a.valid
WHERE f.date BETWEEN a.anchor_date - 119 AND a.anchor_date + 30
