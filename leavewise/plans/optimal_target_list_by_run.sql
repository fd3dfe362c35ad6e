-- Every score with p * s * V > C, per run and scenario: the most profitable list.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
)
SELECT batch_id, model_name, c.scenario,
       CAST(count(*) FILTER (WHERE churn_proba * c.save_rate * c.customer_value > c.contact_cost) AS BIGINT) AS targeted,
       coalesce(sum(churn_proba * c.save_rate * c.customer_value - c.contact_cost)
                FILTER (WHERE churn_proba * c.save_rate * c.customer_value > c.contact_cost), 0) AS profit
FROM r, campaign_scenarios c
GROUP BY batch_id, model_name, c.scenario
