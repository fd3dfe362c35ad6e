-- At most 1,000 highest scores of each run and model are targeted.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n
  FROM s
)
SELECT score_id, batch_id, model_name, churn_proba, CAST(rk <= 1000 AS INTEGER) AS target FROM r
