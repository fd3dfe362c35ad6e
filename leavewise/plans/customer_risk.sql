-- Each customer's latest usable score per model and its change from the one before.
WITH s AS (
  SELECT DISTINCT score_id, CustomerId, model_name, batch_id, scored_at, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), r AS (
  SELECT *, lag(churn_proba) OVER w AS previous_proba, row_number() OVER (PARTITION BY CustomerId, model_name ORDER BY scored_at DESC, score_id DESC) AS place
  FROM s WINDOW w AS (PARTITION BY CustomerId, model_name ORDER BY scored_at, score_id)
)
SELECT CustomerId, model_name, batch_id, scored_at, churn_proba, previous_proba, churn_proba - previous_proba AS change FROM r WHERE place = 1
