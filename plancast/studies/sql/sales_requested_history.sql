SELECT * FROM sales_history h
WHERE EXISTS (SELECT 1 FROM sales_requests r WHERE r.store_nbr = h.store_nbr AND r.item_nbr = h.item_nbr)
