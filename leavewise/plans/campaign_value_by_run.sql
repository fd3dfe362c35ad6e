-- Expected saved, revenue, cost and profit of each run's top 10% under every scenario.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
)
SELECT batch_id, model_name, c.scenario,
       CAST(count(*) FILTER (WHERE rk <= floor(n * CAST(0.1 AS DOUBLE))) AS BIGINT) AS targeted,
       coalesce(sum(churn_proba * c.save_rate) FILTER (WHERE rk <= floor(n * CAST(0.1 AS DOUBLE))), 0) AS expected_saved,
       coalesce(sum(churn_proba * c.save_rate) FILTER (WHERE rk <= floor(n * CAST(0.1 AS DOUBLE))), 0) * c.customer_value AS expected_revenue,
       count(*) FILTER (WHERE rk <= floor(n * CAST(0.1 AS DOUBLE))) * c.contact_cost AS cost,
       coalesce(sum(churn_proba * c.save_rate * c.customer_value - c.contact_cost)
                FILTER (WHERE rk <= floor(n * CAST(0.1 AS DOUBLE))), 0) AS profit
FROM r, campaign_scenarios c
GROUP BY batch_id, model_name, c.scenario, c.customer_value, c.contact_cost
