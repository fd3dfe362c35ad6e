-- Label-by-prediction counts at threshold 0.5 per run and model, zero cells included.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), g AS (SELECT DISTINCT batch_id, model_name FROM l),
cells AS (SELECT * FROM g, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(label, pred))
SELECT cells.batch_id, cells.model_name, cells.label, cells.pred,
       CAST(count(l.score_id) AS BIGINT) AS n
FROM cells LEFT JOIN l
  ON l.batch_id = cells.batch_id AND l.model_name = cells.model_name AND l.label = cells.label
 AND CAST(l.churn_proba >= 0.5 AS INTEGER) = cells.pred
GROUP BY ALL
