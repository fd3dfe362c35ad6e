-- Per run, the model with the highest ROC-AUC; ties by the order logreg, random_forest, hgb, hgb_challenger.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), r AS (
  SELECT *, rank() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba)
            + (count(*) OVER (PARTITION BY batch_id, model_name, churn_proba) - 1) / 2.0 AS avg_rank
  FROM l
), g AS (
  SELECT batch_id, model_name, count(*) AS n, sum(label) AS P,
         sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM r GROUP BY ALL
), a AS (
  SELECT batch_id, model_name,
         CASE WHEN P > 0 AND n - P > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * (n - P)) END AS auc,
         list_position(['logreg', 'random_forest', 'hgb', 'hgb_challenger'], model_name) AS ord
  FROM g
)
SELECT batch_id, model_name AS best_model, auc AS best_roc_auc,
       CAST(count(*) OVER (PARTITION BY batch_id) AS INTEGER) AS models
FROM a QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY auc IS NULL, auc DESC, ord) = 1
