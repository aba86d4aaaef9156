-- uses: events_hourly_total
SELECT ts AS hour, transactions, flagged, flagged / greatest(transactions, 1) AS rate FROM events_hourly_total
