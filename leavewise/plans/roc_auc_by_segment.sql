-- ROC-AUC per model and stored geography (null is its own segment), all runs pooled.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label, Geography FROM bank_customers
), l AS (
  SELECT s.*, c.label, c.Geography FROM s JOIN c USING (CustomerId)
), r AS (
  SELECT *, rank() OVER (PARTITION BY model_name, Geography ORDER BY churn_proba)
            + (count(*) OVER (PARTITION BY model_name, Geography, churn_proba) - 1) / 2.0 AS avg_rank
  FROM l
), g AS (
  SELECT model_name, Geography, count(*) AS n, sum(label) AS positives,
         sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM r GROUP BY model_name, Geography
)
SELECT model_name, Geography, n, CAST(positives AS BIGINT) AS positives,
       CASE WHEN positives > 0 AND n - positives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * (n - positives)) END AS roc_auc
FROM g
