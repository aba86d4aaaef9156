-- uses: inventory_policy
SELECT warehouse, count(*) AS stores, sum(demand) AS assigned, sum(demand) * 1.10 AS capacity
FROM (SELECT store_nbr, any_value(warehouse) AS warehouse, sum(order_qty) AS demand FROM inventory_policy GROUP BY store_nbr)
GROUP BY warehouse
