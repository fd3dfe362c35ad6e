-- Confusion counts and accuracy, precision, recall, F1 at threshold 0.5 per run and model.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), g AS (
  SELECT batch_id, model_name,
         count(*) FILTER (WHERE label = 1 AND churn_proba >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND churn_proba >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND churn_proba < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND churn_proba < 0.5) AS tn
  FROM l GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM g
