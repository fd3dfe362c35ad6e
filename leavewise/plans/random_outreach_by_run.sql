-- Random-list profit k * (mean(p) * s * V - C) against the profit of the k highest scores.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
), f AS (SELECT * FROM (VALUES (CAST(0.05 AS DOUBLE)), (CAST(0.10 AS DOUBLE)), (CAST(0.20 AS DOUBLE))) t(top_frac)),
g AS (
  SELECT batch_id, model_name, c.scenario, top_frac,
         CAST(floor(n * top_frac) AS BIGINT) AS k,
         floor(n * top_frac) * (avg(churn_proba) * c.save_rate * c.customer_value - c.contact_cost) AS random_profit,
         coalesce(sum(churn_proba * c.save_rate * c.customer_value - c.contact_cost)
                  FILTER (WHERE rk <= floor(n * top_frac)), 0) AS targeted_profit
  FROM r, campaign_scenarios c, f
  GROUP BY batch_id, model_name, c.scenario, top_frac, n, c.save_rate, c.customer_value, c.contact_cost
)
SELECT *, targeted_profit - random_profit AS gain FROM g
