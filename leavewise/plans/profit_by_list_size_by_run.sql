-- Profit of the k = floor(pct * n / 100) highest scores, pct = 1..100, per run and scenario.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
), g AS (SELECT DISTINCT batch_id, model_name, n FROM r),
sizes AS (SELECT g.*, CAST(pct AS INTEGER) AS pct, (pct * n) // 100 AS k FROM g, range(1, 101) t(pct))
SELECT sizes.batch_id, sizes.model_name, c.scenario, sizes.pct, CAST(sizes.k AS BIGINT) AS k,
       coalesce(sum(r.churn_proba * c.save_rate * c.customer_value - c.contact_cost), 0) AS profit
FROM sizes CROSS JOIN campaign_scenarios c
LEFT JOIN r ON r.batch_id = sizes.batch_id AND r.model_name = sizes.model_name AND r.rk <= sizes.k
GROUP BY ALL
