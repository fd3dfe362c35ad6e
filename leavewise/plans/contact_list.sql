-- Each run's top 10% contact list with expected value under the baseline scenario.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
), b AS (SELECT * FROM campaign_scenarios WHERE scenario = 'baseline'),
t AS (SELECT r.*, CAST(rk <= floor(n * CAST(0.1 AS DOUBLE)) AS INTEGER) AS target FROM r)
SELECT score_id, batch_id, model_name, CustomerId, churn_proba, target,
       target * churn_proba * b.save_rate AS expected_saved,
       target * churn_proba * b.save_rate * b.customer_value AS expected_revenue,
       target * b.contact_cost AS cost
FROM t, b
