-- The grid threshold with the highest F1 per run and model, lowest index on ties.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), grid AS (
  SELECT CAST(i AS INTEGER) AS grid_index,
         CAST(i AS DOUBLE) * ((CAST(0.95 AS DOUBLE) - CAST(0.05 AS DOUBLE)) / CAST(180 AS DOUBLE)) + CAST(0.05 AS DOUBLE) AS threshold
  FROM range(181) t(i)
), g AS (
  SELECT l.batch_id, l.model_name, grid.grid_index, grid.threshold,
         count(*) FILTER (WHERE label = 1 AND churn_proba >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND churn_proba >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND churn_proba < threshold) AS fn,
         count(*) FILTER (WHERE label = 0 AND churn_proba < threshold) AS tn
  FROM l, grid GROUP BY ALL
), f AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM g
)
SELECT batch_id, model_name, grid_index, threshold, f1, tp, fp, fn, tn
FROM f QUALIFY row_number() OVER (PARTITION BY batch_id, model_name ORDER BY f1 DESC, grid_index) = 1
