-- uses: cluster_capacity_plan
SELECT max(servers) AS servers, max(servers) * 0.096 * 24 AS static_cost, sum(instances) * 0.096 * 5 / 60 AS scaled_cost,
       max(servers) * 0.096 * 24 - sum(instances) * 0.096 * 5 / 60 AS savings,
       count(CASE WHEN mean_q90 > 85 THEN 1 END) AS hot_before, count(CASE WHEN scaled_q90 > 85 THEN 1 END) AS hot_after
FROM cluster_capacity_plan WHERE step <= 288
