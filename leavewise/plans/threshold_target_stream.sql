-- Each distinct usable score, flagged when strictly above 0.5, with baseline expected value.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), b AS (SELECT * FROM campaign_scenarios WHERE scenario = 'baseline'),
t AS (SELECT s.*, CAST(churn_proba > 0.5 AS INTEGER) AS target FROM s)
SELECT score_id, batch_id, model_name, CustomerId, churn_proba, target,
       target * churn_proba * b.save_rate AS expected_saved,
       target * churn_proba * b.save_rate * b.customer_value AS expected_revenue,
       target * b.contact_cost AS cost
FROM t, b
