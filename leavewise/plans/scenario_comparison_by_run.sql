-- Profit per run, scenario and policy: top 5/10/20%, capacity 1,000 and threshold 0.5.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
), p AS (
  SELECT r.*, pol.policy,
         CASE pol.policy
           WHEN 'top_05' THEN rk <= floor(n * CAST(0.05 AS DOUBLE))
           WHEN 'top_10' THEN rk <= floor(n * CAST(0.1 AS DOUBLE))
           WHEN 'top_20' THEN rk <= floor(n * CAST(0.2 AS DOUBLE))
           WHEN 'capacity_1000' THEN rk <= 1000
           ELSE churn_proba > 0.5 END AS picked
  FROM r, (VALUES ('top_05'), ('top_10'), ('top_20'), ('capacity_1000'), ('threshold_0_5')) pol(policy)
)
SELECT batch_id, model_name, c.scenario, policy,
       CAST(count(*) FILTER (WHERE picked) AS BIGINT) AS targeted,
       coalesce(sum(churn_proba * c.save_rate * c.customer_value - c.contact_cost) FILTER (WHERE picked), 0) AS profit
FROM p, campaign_scenarios c
GROUP BY batch_id, model_name, c.scenario, policy
